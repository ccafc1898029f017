"""Find benchmark passages in a corpus with a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words, and a window is
seen as the set of its word shingles. A document that holds a window holds all
of its shingles, so one shingle is a sufficient prefix: the rarest one, by its
number of occurrences in the corpus. Documents send only the places of such
prefix shingles, with the words around them, to the join. Pairs must pass the
length and positional bounds and then agree word for word over the window.

What travels to the tasks is a bitmap of fixed size, however large the
benchmark. A fuller bitmap lets more places through to the join; it never
changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstwatch.llm.bitmap import key_bitmap, may_hold
from burstwatch.llm.storage import stored
from burstwatch.llm.words import ALPHANUMERIC, Words, lists, shingles, signed, words_of

WINDOW_WORDS = 10
SHINGLE_WORDS = 3


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Per document row: how much of it consists of benchmark passages, and of which items.

    Both tables need an id and a ``text`` column; other columns are ignored. A
    window is ``window_words`` consecutive words of an item, or all words of a
    shorter one. Returns the document id, ``n_words``, ``n_hit`` (words inside a
    window's occurrence), ``n_items``, ``items`` (sorted ids as text) and
    ``contaminated``. Null or empty texts have no words: such documents are
    clean and such items match nothing. Items with a null id mark words but are
    not counted or listed. Documents that share an id each keep their own row.
    """
    windows = _windows(benchmark, item_id, window_words)
    widths = [row.width for row in windows.select("width").distinct().collect()]
    texts = documents.select(F.col(doc_id).alias("doc_id"), "text")
    counts = _corpus_counts(texts, key_bitmap(windows.select(F.explode("keys").alias("key"))), widths)
    prefixes = stored(_rarest_shingle(windows, counts), "benchmark-windows")
    scanned = stored(_prefix_places(texts, key_bitmap(prefixes), widths, window_words), "benchmark-places")

    place = F.explode(F.arrays_zip("keys", "positions", "around")).alias("place")
    places = scanned.select("row", "n_words", place).select(
        "row", "n_words", F.col("place.keys").alias("key"), F.col("place.positions").alias("position"), "place.around"
    )
    start = F.col("position") - F.col("offset")
    end = start + F.size("words")
    agrees = F.slice("around", F.lit(window_words) - F.col("offset"), F.size("words")) == F.col("words")
    hits = (
        places.join(prefixes, "key")
        .where((start >= 0) & (end <= F.col("n_words")) & agrees)
        .select("row", start.alias("start"), end.alias("end"), "item")
    )
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(before), F.lit(0))
    found = (
        hits.select("row", "item", F.greatest(F.lit(0), F.col("end") - F.greatest("start", covered)).alias("new_words"))
        .groupBy("row")
        .agg(F.sum("new_words").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    )
    items = F.coalesce("items", F.array().cast("array<string>"))
    return scanned.join(found, "row", "left").select(
        F.col("doc_id").alias(doc_id),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        items.alias("items"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def _windows(benchmark: DataFrame, item_id: str, window_words: int) -> DataFrame:
    """One row per window of an item: its words and shingles as fingerprints."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[dict] = []
            for run in words_of(batch["text"], ALPHANUMERIC):
                for i in range(len(run.bounds) - 1):
                    item = batch["item"][run.first_doc + i].as_py()
                    own = run.hashes[run.bounds[i] : run.bounds[i + 1]]
                    width = min(SHINGLE_WORDS, len(own))
                    for at in range(max(1, len(own) - window_words + 1) if len(own) else 0):
                        words = own[at : at + window_words]
                        keys = signed(shingles(words, width))
                        rows.append({"item": item, "width": width, "words": signed(words), "keys": keys})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("item", pa.string()), ("width", pa.int32()), ("words", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))])
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), "text")
    return items.mapInArrow(cut, "item string, width int, words array<bigint>, keys array<bigint>")


def _places(run: Words, width: int, bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of a run of documents that pass the bitmap, and the words they start at."""
    keys = shingles(run.hashes, width)
    at = np.flatnonzero(may_hold(bitmap, keys))
    doc = np.searchsorted(run.bounds, at, side="right") - 1
    at = at[at + width <= run.bounds[doc + 1]]
    return keys[at], at


def _corpus_counts(texts: DataFrame, bitmap: np.ndarray, widths: list[int]) -> DataFrame:
    """How often each benchmark shingle occurs in the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_places(run, w, bitmap)[0] for run in words_of(batch["text"], ALPHANUMERIC) for w in widths]
            keys, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(signed(keys)), pa.array(n.astype(np.int64))], ["key", "n"])

    return texts.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _rarest_shingle(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Each window with its rarest shingle as ``key`` and that shingle's place in it as ``offset``."""
    ordered = windows.select("item", "words", F.posexplode("keys").alias("offset", "key")).join(counts, "key", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "offset"))
    return ordered.groupBy("item", "words").agg(rarest.alias("rarest")).select("item", "words", "rarest.key", "rarest.offset")


def _prefix_places(texts: DataFrame, bitmap: np.ndarray, widths: list[int], window_words: int) -> DataFrame:
    """Per document its number of words and every place of a prefix shingle, with the words around it.

    ``around`` starts ``window_words - 1`` words before the place; 0 stands for a
    word outside the document.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        reach = np.arange(1 - window_words, window_words)
        for batch in batches:
            for run in words_of(batch["text"], ALPHANUMERIC):
                n_docs = len(run.bounds) - 1
                found = [_places(run, w, bitmap) for w in widths]
                keys, at = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (0, 1))
                order = np.argsort(at, kind="stable")
                keys, at = keys[order], at[order].astype(np.int64)
                doc = np.searchsorted(run.bounds, at, side="right") - 1
                near = at[:, None] + reach
                outside = (near < run.bounds[doc][:, None]) | (near >= run.bounds[doc + 1][:, None])
                around = np.zeros(near.shape, np.uint64)
                around[~outside] = run.hashes[near[~outside]]
                n_places = np.bincount(doc, minlength=n_docs)
                contexts = lists(signed(around.ravel()), np.full(len(at), len(reach)), pa.int64())
                bounds = pa.array(np.concatenate([[0], np.cumsum(n_places)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + n_docs)),
                        batch["doc_id"].slice(run.first_doc, n_docs),
                        pa.array(np.diff(run.bounds).astype(np.int64)),
                        lists(signed(keys), n_places, pa.int64()),
                        lists(at - run.bounds[doc], n_places, pa.int64()),
                        pa.ListArray.from_arrays(bounds, contexts),
                    ],
                    ["row", "doc_id", "n_words", "keys", "positions", "around"],
                )
                row += n_docs

    kind = texts.schema["doc_id"].dataType.simpleString()
    columns = "n_words bigint, keys array<bigint>, positions array<bigint>, around array<array<bigint>>"
    return texts.mapInArrow(scan, f"row bigint, doc_id {kind}, {columns}")
