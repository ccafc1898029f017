"""A corpus as token ids in compressed files, in the order of its document ids.

The documents are range-partitioned by id, so the files follow one another in
that order. Every task encodes its documents in turn and cuts them into shards of
about ``SHARD_IDS`` ids; a document is never cut. A shard is one row of a Parquet
table whose binary columns hold its ids as a grammar (see :mod:`.grammar`):

* ``part``, ``before``: the writing task's place in the order, and its ids before the shard;
* ``doc_ids``, ``doc_tokens``, ``doc_symbols``: for each document its id, its number of
  token ids, and where it starts among the symbols;
* ``tokens``, ``terminals``: the number of ids in the shard, and of the vocabulary;
* ``symbols``: unsigned 16-bit numbers if all symbols fit, else 32-bit ones;
* ``rules``, ``rule_lengths``: pairs of symbols, and the ids each rule expands to, 32-bit.

All numbers are little-endian.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.llm.byte_tokenizer import byte_tokenizer
from burstwatch.llm.grammar import Grammar, compress, symbol_type

END_ID = 2
SHARD_IDS = 1 << 19

_SHARD = (
    "part int, before bigint, tokens bigint, terminals int, doc_ids array<{doc_id}>, doc_tokens array<bigint>, "
    "doc_symbols array<bigint>, symbols binary, rules binary, rule_lengths binary"
)


def _shards(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row for each shard of the sorted documents of every partition."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_file)
        terminals = tokenizer.tokenizer.get_vocab_size()
        names, ids, sizes, waiting, before = [], [], [], 0, 0

        def shard() -> pa.RecordBatch:
            bounds = np.append(0, np.cumsum(np.concatenate(sizes)))
            grammar, starts = compress(np.concatenate(ids), bounds, terminals)
            documents = [pa.concat_arrays(names), pa.array(np.diff(bounds)), pa.array(starts[:-1])]
            numbers = [TaskContext.get().partitionId(), before, waiting, terminals]
            packed = [grammar.symbols, grammar.rules.astype("<u4"), grammar.lengths.astype("<u4")]
            return pa.RecordBatch.from_arrays(
                [pa.array([n], t) for n, t in zip(numbers, [pa.int32(), pa.int64(), pa.int64(), pa.int32()], strict=True)]
                + [pa.ListArray.from_arrays(pa.array([0, len(d)], pa.int32()), d) for d in documents]
                + [pa.array([p.tobytes()], pa.binary()) for p in packed],
                [field.split()[0] for field in _SHARD.split(", ")],
            )

        for batch in batches:
            for first, own, bounds in tokenizer.encode(batch["text"]):
                filled = bounds + np.arange(len(bounds))  # with the end ids
                start = 0
                while start < len(bounds) - 1:
                    full = int(np.searchsorted(filled, filled[start] + SHARD_IDS - waiting))
                    end = min(full, len(bounds) - 1)
                    names.append(batch["doc_id"].slice(first + start, end - start))
                    ids.append(np.insert(own[bounds[start] : bounds[end]], bounds[start + 1 : end + 1] - bounds[start], END_ID))
                    sizes.append(np.diff(filled[start : end + 1]))
                    waiting += len(ids[-1])
                    start = end
                    if waiting >= SHARD_IDS:
                        yield shard()
                        names, ids, sizes, waiting, before = [], [], [], 0, before + waiting
        if waiting:
            yield shard()

    return documents.mapInArrow(write, _SHARD.format(doc_id=documents.schema["doc_id"].dataType.simpleString()))


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str | None = None) -> None:
    """Write the token ids of every ``text`` to ``path``, each followed by an end id, in ascending ``doc_id`` order.

    ``tokenizer_file`` is a byte-level tokenizer. Null and empty texts have only the
    end id. Rows with a null id come first; rows that share an id are documents of
    their own, ordered by a hash of their texts. Other columns are ignored.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    _shards(ordered, tokenizer_file).write.parquet(path)


def shard_grammar(terminals: int, symbols: bytes, rules: bytes, rule_lengths: bytes) -> Grammar:
    """A shard's ids from the columns of these names; any range of them can be read on its own."""
    pairs = np.frombuffer(rules, "<u4").reshape(-1, 2).astype(np.int64)
    return Grammar(terminals, np.frombuffer(symbols, symbol_type(terminals)), pairs, np.frombuffer(rule_lengths, "<u4").astype(np.int64))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Every document in the files of ``path``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers);
    ``with_ids`` adds the ``ids``.
    """
    shards = spark.read.parquet(path)
    parts = sorted(map(tuple, shards.groupBy("part").agg(F.sum("tokens")).collect()))  # one row for each writing task
    first_of = dict(zip([part for part, _ in parts], np.cumsum([0] + [tokens for _, tokens in parts]).tolist(), strict=False))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                grammar = shard_grammar(*(batch[name][row].as_py() for name in ("terminals", "symbols", "rules", "rule_lengths")))
                ids, sizes = grammar.ids().astype("<u4"), batch["doc_tokens"][row].values.to_numpy()
                ends = np.cumsum(sizes)
                starts = ends - sizes + first_of[batch["part"][row].as_py()] + batch["before"][row].as_py()
                checks = [zlib.crc32(ids[end - size : end]) for size, end in zip(sizes, ends, strict=True)]
                columns = [batch["doc_ids"][row].values, pa.array(starts), pa.array(sizes), pa.array(checks, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    wanted = ["terminals", "symbols", "rules", "rule_lengths", "doc_ids", "doc_tokens", "part", "before"]
    return shards.select(wanted).mapInArrow(read, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids)
