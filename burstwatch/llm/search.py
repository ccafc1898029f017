"""Rank all documents for each item of a query set, by streaming the documents past an index of the items.

The search is reversed: the index holds the items' terms, not the documents'. It is
broadcast in blocks of bounded size, and every task streams its documents' term
counts through it, keeping for each item only the best documents so far. These short
lists are merged at the end, so neither a common term nor a large corpus makes a task
large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstwatch.llm.storage import stored
from burstwatch.llm.words import ALPHANUMERIC, words_of

#: Bytes of item texts in one block; the index of a block takes about ten times as much.
BLOCK_BYTES = 8 << 20
#: Weight of a document's length in its score, in hundredths.
LENGTH_SHARE = 75
#: Documents and items whose scores a task holds at once.
SCORES = 1 << 21


class ItemIndex:
    """For every term of a set of items, the items that hold it and how often.

    ``terms`` are sorted word fingerprints; term ``t`` has the postings
    ``first[t]:first[t + 1]`` of ``items`` and ``repeats``.
    """

    def __init__(self, texts: pa.Array):
        hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for words in words_of(texts, ALPHANUMERIC):
            hashes.append(words.hashes)
            owners.append(words.doc_of_word + words.first_doc)
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.lexsort([owners, hashes])
        hashes, owners = hashes[order], owners[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))[: len(hashes)]
        at = np.flatnonzero(new)
        self.items, self.repeats = owners[at], np.diff(np.append(at, len(hashes)))
        self.terms, first = np.unique(hashes[at], return_index=True)
        self.first = np.append(first, len(at))
        self.n_items = len(texts)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The term of each fingerprint, or -1."""
        if not len(self.terms):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)


def _term_counts(column: pa.Array, index: ItemIndex) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of documents: the first one's place, their lengths, and (document, term, count) for terms of the index."""
    for words in words_of(column, ALPHANUMERIC):
        term = index.find(words.hashes)
        known = term >= 0
        keys, counts = np.unique(words.doc_of_word[known] * len(index.terms) + term[known], return_counts=True)
        yield words.first_doc, np.diff(words.bounds), *np.divmod(keys, max(1, len(index.terms))), counts


def _statistics(texts: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and for every term of the index the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.terms) + 2, np.int64)
        for batch in batches:
            for _, lengths, _, terms, _ in _term_counts(batch["text"], index):
                total[:2] += (lengths > 0).sum(), lengths.sum()
                total[2:] += np.bincount(terms, minlength=len(index.terms))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["place", "value"])

    sums = texts.mapInArrow(count, "place bigint, value bigint").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros(len(index.terms) + 2, np.int64)
    for row in sums.collect():  # one row for each term of a block of items
        total[row.place] = row.value
    return int(total[0]), int(total[1]), total[2:]


class _Best:
    """The best documents of every item so far: highest scores first, then smallest ids."""

    def __init__(self, n_items: int, keep: int):
        self.keep, self.least = keep, np.ones(n_items, np.int64)
        self.rows = [np.zeros((3, 0), np.int64)]
        self.waiting = 0

    def add(self, documents: np.ndarray, scores: np.ndarray) -> None:
        """Scores of ``documents`` (rows) for all items (columns); those that can't be among the best are dropped."""
        doc, item = np.nonzero(scores >= self.least)
        self.rows.append(np.stack([item, -scores[doc, item], documents[doc]]))
        self.waiting += len(doc)
        if self.waiting > 4 * self.keep * len(self.least):
            self.trim()

    def trim(self) -> np.ndarray:
        """Item, negative score and document of the best rows, by item."""
        rows = np.concatenate(self.rows, axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        starts = np.searchsorted(rows[0], np.arange(len(self.least) + 1))
        rank = np.arange(rows.shape[1]) - starts[rows[0]]
        full = np.flatnonzero(np.diff(starts) >= self.keep)
        self.least[full] = -rows[1, starts[full] + self.keep - 1]
        self.rows, self.waiting = [rows[:, rank < self.keep]], 0
        return self.rows[0]


def _search_block(texts: DataFrame, items: DataFrame, keep: int) -> DataFrame:
    """The best documents of each task for the items of one block."""
    table = items.select("item", "text").toArrow().combine_chunks()  # at most about BLOCK_BYTES of text
    index = ItemIndex(table["text"].combine_chunks() if len(table) else pa.array([], pa.string()))
    numbers = table["item"].to_numpy()
    n, length, holders = _statistics(texts, index)
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    shared = texts.sparkSession.sparkContext.broadcast((index, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = shared.value
        best = _Best(index.n_items, keep)
        step = max(1, SCORES // max(1, index.n_items))
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, lengths, docs, terms, counts in _term_counts(batch["text"], index):
                norm = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * own * n // max(1, length) for own in lengths.tolist()], np.int64)
                gain = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[docs]))
                for low in range(0, len(lengths), step):
                    a, b = np.searchsorted(docs, [low, low + step])
                    postings = index.first[terms[a:b] + 1] - index.first[terms[a:b]]
                    ends = np.cumsum(postings)
                    at = np.repeat(index.first[terms[a:b]] - ends + postings, postings) + np.arange(int(postings.sum()))
                    size = min(step, len(lengths) - low)
                    scores = np.zeros(size * index.n_items, np.int64)
                    np.add.at(scores, np.repeat((docs[a:b] - low) * index.n_items, postings) + index.items[at], np.repeat(gain[a:b], postings) * index.repeats[at])
                    best.add(ids[first + low : first + low + size], scores.reshape(size, -1))
        item, score, doc = best.trim()
        task = pa.repeat(TaskContext.get().partitionId(), len(item))
        yield pa.RecordBatch.from_arrays([pa.array(numbers[item]), pa.array(doc), pa.array(-score), task], ["item", "doc_id", "score", "task"])

    return texts.where("doc_id is not null").mapInArrow(search, "item bigint, doc_id bigint, score bigint, task bigint")


def rank_documents(documents: DataFrame, items: DataFrame, keep: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``keep`` documents with the highest score for each item, and their ``rank`` from 1.

    ``documents`` has a whole-number ``doc_id``, ``items`` an ``item_id``; both have a
    ``text``, whose terms are its runs of letters, digits and characters outside
    ASCII, lower-cased within ASCII. A term counts as often as the item repeats it.
    It is worth more if few documents hold it, and if a document repeats it and is
    short; all arithmetic is on whole numbers. Equal scores are ranked by ascending
    ``doc_id``. Only scores above 0 are returned, so an item that shares no term with
    any document has no row, nor has a null or empty one. Items that share an id are
    searched one by one and each has its own ranks. Documents with a null id are
    counted but never returned. Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    held = stored(items.select("item_id", "text", F.monotonically_increasing_id().alias("item")), "search-items")
    size = held.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    found = None
    for block in range(blocks):
        own = _search_block(texts, held.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block), keep)
        found = own if found is None else found.unionByName(own)
    # First within groups of tasks, so that no task has to sort the lists of all others.
    for group in ([F.floor(F.sqrt("task"))], []):
        best = Window.partitionBy("item", *group).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
    return found.join(held.select("item", "item_id"), "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
