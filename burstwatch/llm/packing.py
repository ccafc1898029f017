"""Pack documents into token sequences of equal length by cutting-stock column generation.

Documents longer than a sequence are cut into whole sequences and a rest. The
lengths of all pieces are counted in units of 16 tokens. A linear program over
filling patterns (how many pieces of each length share a sequence) covers this
histogram with the fewest sequences; a knapsack recursion prices new patterns
until none helps. The patterns are rounded down, and the few pieces left over
are placed longest first. Only the histogram reaches the driver. Each piece gets
its rank among the pieces of its length, and the rank names its sequence.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstwatch.llm.storage import stored
from burstwatch.llm.tokenize import cached_tokenizer

SEQUENCE_TOKENS = 4096
UNITS = 256
END_ID = 2


def _best_pattern(prices: np.ndarray) -> np.ndarray:
    """The dearest set of pieces that fits into one sequence; ``prices[u - 1]`` is for a piece of ``u`` units."""
    worth, last = np.zeros(UNITS + 1), np.zeros(UNITS + 1, int)
    for room in range(1, UNITS + 1):
        options = worth[room - 1 :: -1][:room] + prices[:room]
        last[room] = options.argmax() + 1
        worth[room] = options[last[room] - 1]
    pattern, room = np.zeros(UNITS), UNITS
    while room:
        pattern[last[room] - 1] += 1
        room -= last[room]
    return pattern


def plan_patterns(demand: np.ndarray, rounds: int = 20_000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that together they hold ``demand[u - 1]`` pieces of ``u`` units.

    The simplex method keeps one pattern for each length in use. It stops when no
    pattern is worth more than one sequence; after ``rounds`` steps it would stop
    with a plan that holds everything but may need a few more sequences.
    """
    used = np.flatnonzero(demand)
    if not len(used):
        return []
    patterns = np.diag(UNITS // (used + 1)).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    amounts = inverse @ demand[used]
    for _ in range(rounds):
        prices = np.full(UNITS, -1.0)
        prices[used] = inverse.sum(axis=0)
        pattern = _best_pattern(np.maximum(prices, 0))[used] * (prices[used] > 0)
        if prices[used] @ pattern <= 1 + 1e-7:
            break
        change = inverse @ pattern
        ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        step = ratios[out]
        amounts = np.maximum(amounts - step * change, 0)
        amounts[out] = step
        patterns[:, out] = pattern
        inverse[out] /= change[out]
        others = np.arange(len(used)) != out
        inverse[others] -= np.outer(change[others], inverse[out])
    times = np.floor(amounts + 1e-6).astype(int)
    left = demand[used].astype(int) - (patterns @ times).astype(int)
    while (left < 0).any():  # rounding errors of the solver
        over = int(np.flatnonzero(left < 0)[0])
        column = int(np.flatnonzero((patterns[over] > 0) & (times > 0))[0])
        times[column] -= 1
        left += patterns[:, column].astype(int)
    plan = [(patterns[:, k].astype(int), int(times[k])) for k in np.flatnonzero(times)]
    while left.any():
        room, pattern = UNITS, np.zeros(len(used), int)
        for k in reversed(range(len(used))):
            pattern[k] = min(left[k], room // (used[k] + 1))
            room -= pattern[k] * (used[k] + 1)
        repeat = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, repeat))
        left -= repeat * pattern
    whole = np.zeros((len(plan), UNITS), int)
    whole[:, used] = [pattern for pattern, _ in plan]
    return [(row, repeat) for row, (_, repeat) in zip(whole, plan, strict=True)]


def _pieces(documents: DataFrame, tokenizer_file: str, with_ids: bool) -> DataFrame:
    """The pieces of every document, ranked among those of their length within their task."""
    unit = SEQUENCE_TOKENS // UNITS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = cached_tokenizer(tokenizer_file)
        part, seen = TaskContext.get().partitionId(), [0] * (UNITS + 1)
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            doc, rows, ids_of = [], [], []
            for i, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                ids = tokenizer.encode(text or b"") + end
                total = len(ids) // 4
                for start in range(0, total, SEQUENCE_TOKENS):
                    own = ids[4 * start : 4 * (start + SEQUENCE_TOKENS)]
                    units = -(-len(own) // (4 * unit))
                    doc.append(i)
                    rows.append((start, len(own) // 4, zlib.crc32(own), total, part, units, seen[units]))
                    seen[units] += 1
                    if with_ids:
                        ids_of.append(np.frombuffer(own, "<i4"))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 7
            if with_ids:
                bounds = np.cumsum([0, *map(len, ids_of)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.int32), *ids_of]))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(doc, pa.int64())), *columns], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "units", "rank", *["ids"] * with_ids]
    kinds = [documents.schema["doc_id"].dataType.simpleString(), *["bigint"] * 7, *["array<int>"] * with_ids]
    return documents.mapInArrow(cut, ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True)))


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, doc_id: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence of at most 4096 tokens.

    A document's tokens are those of its ``text`` and an end token, so a null or
    empty text still takes one. Every token is in exactly one piece. Returns the
    document id, ``start`` (tokens before the piece in its document), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (tokens before the piece in its
    sequence); ``with_ids`` adds the ``ids``. Rows that share an id, or have a null
    one, are separate documents. Other columns are ignored.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = documents.select(F.col(doc_id).alias("doc_id"), "text")
    pieces = stored(_pieces(texts, tokenizer_file, with_ids), "pieces")
    counts = stored(pieces.groupBy("part", "units").agg(F.count("*").alias("n")), "piece-counts")
    demand = np.zeros(UNITS)
    for row in counts.groupBy("units").agg(F.sum("n").alias("n")).collect():  # one row for each length
        demand[row.units - 1] = row.n

    places, first, taken = [], 0, np.zeros(UNITS, int)
    for pattern, repeat in plan_patterns(demand):
        for k in np.flatnonzero(pattern):
            n = int(pattern[k])
            places.append((int(k) + 1, int(taken[k]), int(taken[k]) + n * repeat, n, first))
            taken[k] += n * repeat
        first += repeat
    plan = documents.sparkSession.createDataFrame(places, "units long, low long, high long, each long, first long")

    earlier = Window.partitionBy("units").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "units", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "units"]).withColumn("rank", F.col("rank") + F.col("before"))
    # The plan has at most a few rows for each of the 256 lengths, whatever the size of the corpus.
    fits = (ranked.units == plan.units) & (ranked["rank"] >= plan.low) & (ranked["rank"] < plan.high)
    placed = ranked.join(F.broadcast(plan), fits).select(
        ranked["*"], (F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("each"))).alias("sequence_id")
    )
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("units"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        F.col("doc_id").alias(doc_id),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"),
        *["ids"] * with_ids,
    )
