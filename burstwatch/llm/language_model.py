"""Score whole documents with a word model learned from the corpus.

Words are counted over the whole training part. The 1023 most frequent ones are
symbols of a recurrent model, all others share one symbol, and their own
probability within it comes from the counts. The recurrent model is trained in
every task on all of the task's text, and the tasks' weights are averaged, so
training grows with the corpus. Frequent words find their counts in
a table of bounded size; the places of rare words, none of which is common, are
joined with theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstwatch.llm.recurrent import SYMBOLS, WINDOW, RecurrentModel
from burstwatch.llm.storage import stored
from burstwatch.llm.words import NON_SPACE, Words, lists, signed, words_of

#: The fingerprint that stands for the end of a document.
END = np.uint64(1)
OTHER = SYMBOLS - 1
TABLE_WORDS = 1 << 18
SEGMENT_WINDOWS = 4


@dataclass
class WordTable:
    """The most frequent words by fingerprint, with their counts and symbols."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word stands in the table, and whether it is there."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes


def _with_ends(run: Words) -> tuple[np.ndarray, np.ndarray]:
    """The run's words with an end after every document, and the new bounds."""
    return np.insert(run.hashes, run.bounds[1:], END), run.bounds + np.arange(len(run.bounds))


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of every word in a ``text`` column, with one end for each row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_with_ends(run)[0] for run in words_of(batch["text"], NON_SPACE)]
            words, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(signed(words)), pa.array(n.astype(np.int64))], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> tuple[WordTable, int]:
    """The table of frequent words and the count from which a word is in it.

    The limit is found on a histogram by powers of two to the eighth part, so that
    at most ``TABLE_WORDS`` words pass.
    """
    level = F.ceil(F.log2("n") * 8).cast("int")
    histogram = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    passed, least = 0, None
    for row in histogram:
        passed += row["count"]
        if passed > TABLE_WORDS:
            break
        least = row.level
    chosen = counts.where(level >= least) if least is not None else counts.limit(0)
    rows = chosen.select("word", "n").toArrow()
    words, n = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.lexsort((words, -n))
    rank = np.full(len(words), OTHER)
    rank[order[:OTHER]] = np.arange(min(OTHER, len(order)))
    by_hash = np.argsort(words)
    table = WordTable(words[by_hash], n[by_hash], rank[by_hash])
    if not len(words):
        table = WordTable(np.zeros(1, np.uint64), np.zeros(1, np.int64), np.full(1, OTHER))
    return table, least if least is not None else 1 << 30


def _symbol_counts(table: WordTable, total: int) -> np.ndarray:
    """Occurrences of each symbol in the training text."""
    counts = np.zeros(SYMBOLS)
    inside = table.symbols != OTHER
    counts[table.symbols[inside]] = table.counts[inside]
    counts[OTHER] = total - counts.sum()
    return counts


def _train(texts: DataFrame, shared) -> RecurrentModel:
    """The mean of the models that the tasks train on all of their text."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (table, start), length = shared.value, SEGMENT_WINDOWS * WINDOW
        model = RecurrentModel.start(start)
        used, left = 0, np.zeros(0, np.int64)
        for batch in batches:
            segments = [np.zeros((0, length + 1), np.int64)]
            for run in words_of(batch["text"], NON_SPACE):
                at, known = table.find(_with_ends(run)[0])
                left = np.concatenate([left, np.where(known, table.symbols[at], OTHER)])
                n = max(0, len(left) - 1) // length
                if n:  # each segment starts with the last symbol of the one before
                    segments.append(np.lib.stride_tricks.sliding_window_view(left, length + 1)[: n * length : length])
                    left = left[n * length :]
            segments = np.concatenate(segments)
            model.train(segments)
            used += len(segments) * length
        if len(left) > 1:
            model.train(left[None])
            used += len(left) - 1
        if used:
            weights = model.pack().astype(float)
            place = pa.array(np.arange(len(weights)))
            yield pa.RecordBatch.from_arrays([place, pa.array(weights * used), pa.array(np.full(len(weights), float(used)))], ["place", "weight", "used"])

    trained = texts.select("text").mapInArrow(train, "place bigint, weight double, used double")
    rows = trained.groupBy("place").agg((F.sum("weight") / F.sum("used")).alias("weight")).toArrow()
    if not len(rows):
        return RecurrentModel.start(shared.value[1])
    weights = np.zeros(len(rows))
    weights[rows["place"].to_numpy()] = rows["weight"].to_numpy()
    return RecurrentModel.unpack(weights)


def _partial_scores(texts: DataFrame, shared) -> DataFrame:
    """Per document all that its task knows, and the words whose counts it doesn't know."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, model = shared.value
        logs = np.log10(table.counts + 0.1)
        end = table.symbols[table.find(np.array([END]))[0]][0]
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            symbols, lengths, rare, columns = [], [], [], [[], [], [], [], []]
            for run in words_of(batch["text"], NON_SPACE):
                words, bounds = _with_ends(run)
                at, known = table.find(words)
                own = np.where(known, table.symbols[at], OTHER)
                outside = own == OTHER
                worth = np.where(known, logs[at], 0.0)
                sums = (known, worth, outside, np.where(outside, worth, 0.0), ~known)
                for column, values in zip(columns, sums, strict=True):
                    column.append(np.add.reduceat(values.astype(float), bounds[:-1]))
                symbols.append(own.astype(np.int32))
                lengths.append(np.diff(bounds))
                rare.append(words[~known])
            if not symbols:
                continue
            lengths = np.concatenate(lengths)
            known, worth, outside, outside_worth, n_rare = map(np.concatenate, columns)
            model_score = model.score_texts(np.concatenate(symbols), np.concatenate([[0], np.cumsum(lengths)]), int(end)) / np.log(10)
            numbers = [pa.array(x.astype(np.int64)) for x in (lengths, known, outside)]
            sums = [pa.array(x) for x in (worth, outside_worth, model_score)]
            rare = lists(signed(np.concatenate(rare)), n_rare.astype(np.int64), pa.int64())
            ids = [pa.array(np.arange(row, row + len(batch))), *(batch[c] for c in kept)]
            yield pa.RecordBatch.from_arrays([*ids, *numbers, *sums, rare], ["row", *kept, *names, "rare"])
            row += len(batch)

    kept = [c for c in texts.columns if c != "text"]
    names = ["n_tokens", "known", "outside", "worth", "outside_worth", "model_score"]
    kinds = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in kept)
    return texts.select(*kept, "text").mapInArrow(
        score, f"row bigint, {kinds}, n_tokens bigint, known bigint, outside bigint, worth double, outside_worth double, model_score double, rare array<bigint>"
    )


def score_documents(documents: DataFrame, usable: Column, doc_id: str = "doc_id") -> DataFrame:
    """Log10 probabilities of whole texts, learned from the rows where ``usable`` holds.

    Tokens are runs of non-space characters with A-Z in lower case, and one end for
    each document, so a null or empty text still has one token. Returns the id,
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` from smoothed word counts alone and ``score`` from the recurrent
    model. Rows that share an id or have a null one are scored one by one; a null
    ``usable`` counts as false. Other columns are ignored. Without training text
    every token is equally unlikely.
    """
    session = documents.sparkSession
    texts = documents.select(F.col(doc_id).alias("doc_id"), "text")
    training = documents.where(usable).select("text")
    counts = stored(count_words(training), "word-counts")
    table, least = _frequent(counts)
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    symbol_counts = _symbol_counts(table, totals.n)
    model = _train(training, session.sparkContext.broadcast((table, symbol_counts)))
    partial = stored(_partial_scores(texts, session.sparkContext.broadcast((table, model))), "partial-scores")

    n_outside, words_outside = float(symbol_counts[OTHER]), totals.words - int((table.symbols != OTHER).sum())
    rare_counts = counts.where(F.ceil(F.log2("n") * 8).cast("int") < least)
    worth = F.log10(F.coalesce("n", F.lit(0)) + 0.1)
    rare = partial.select("row", F.explode("rare").alias("word")).join(rare_counts, "word", "left").groupBy("row")
    rare = rare.agg(F.sum(worth).alias("rare_worth"), F.count("n").alias("rare_known"))

    rare_worth = F.coalesce("rare_worth", F.lit(0.0))
    base = F.col("worth") + rare_worth - F.col("n_tokens") * float(np.log10(totals.n + 0.1 * (totals.words + 1)))
    score = F.col("model_score") + F.col("outside_worth") + rare_worth - F.col("outside") * float(np.log10(n_outside + 0.1 * (words_outside + 1)))
    return partial.drop("rare").join(rare, "row", "left").select(
        F.col("doc_id").alias(doc_id),
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(totals.n).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        score.alias("score"),
    )
