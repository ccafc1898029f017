"""Score texts for toxicity with a convolutional classifier over hashed words.

Every word is embedded twice: as a whole, and by its first letters, so that
unseen forms of a known stem still count. Filters over one, two and three words
slide over the whole text and keep their largest response. Training starts from
the words' log odds in all labelled documents. Copies of the network then learn
from one part of these documents each, and their mean is the result. A threshold
for each language is calibrated on labelled documents that the training did not
see.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstwatch.llm.bitmap import likely_in
from burstwatch.llm.convnet import MaxPoolNet
from burstwatch.llm.storage import stored
from burstwatch.llm.words import ALPHANUMERIC, Words, in_slices, lists, mix, shingles, signed, words_of

PART_DOCUMENTS = 6000
WORD_BUCKETS = 7 << 15
STEM_BUCKETS = 1 << 15
N_SYMBOLS = WORD_BUCKETS + STEM_BUCKETS
STEM_BYTES = 4
LEAST_DOCUMENTS = 3
MARKS = 3


@dataclass
class ToxicityModel:
    """A fitted network (None without labels of both kinds) and its thresholds by language."""

    net: MaxPoolNet | None
    base_rate: float
    thresholds: dict[str, float]
    default_threshold: float = 0.5


def _symbols(run: Words) -> np.ndarray:
    """Two symbols for each word: its own and its stem's."""
    data = np.concatenate([run.data, np.zeros(STEM_BYTES, np.uint8)])
    stem = np.zeros(len(run.starts), np.uint64)
    for k in range(STEM_BYTES):
        stem = stem * np.uint64(256) + np.where(run.ends - run.starts > k, data[run.starts + k], 0)
    words = run.hashes % np.uint64(WORD_BUCKETS)
    return np.stack([words, mix(stem) % np.uint64(STEM_BUCKETS) + np.uint64(WORD_BUCKETS)], axis=1).astype(np.int32).ravel()


def _symbols_by_text(texts: pa.Array) -> Iterator[np.ndarray]:
    for run in words_of(texts, ALPHANUMERIC):
        symbols = _symbols(run)
        yield from (symbols[2 * a : 2 * b] for a, b in zip(run.bounds, run.bounds[1:], strict=False))


def _mark_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Minima of each text's shingles under a few hash functions; near copies agree in some."""
    for batch in batches:
        marks = []
        for run in words_of(batch["text"], ALPHANUMERIC):
            for a, b in zip(run.bounds, run.bounds[1:], strict=False):
                keys = shingles(run.hashes[a:b], int(min(3, max(1, b - a))))
                marks += [mix(keys * np.uint64(2 * k + 3)).min() if len(keys) else 0 for k in range(MARKS)]
        marks = lists(signed(np.array(marks, np.uint64)), np.full(len(batch), MARKS), pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], marks], ["doc_id", "key", "marks"])


def _labelled_keys(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``key``, ``label`` and number of ``rows`` of all labelled texts but near copies of another one.

    A text stays if it is the first, by ``key``, with each of its marks.
    """
    labelled = likely_in(texts.select("doc_id", "text", F.xxhash64("doc_id").alias("key")), known.select(F.xxhash64("doc_id").alias("key")))
    labelled = labelled.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    marked = labelled.mapInArrow(_mark_texts, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, key long, marks array<long>")
    marked = marked.join(known, "doc_id").groupBy("doc_id", "key", "label", "marks").agg(F.count("*").alias("rows"))
    marks = marked.select("key", "label", "rows", F.posexplode("marks").alias("place", "mark"))
    firsts = marks.groupBy("place", "mark").agg(F.min("key").alias("key"), F.min_by("label", "key").alias("label"), F.min_by("rows", "key").alias("rows"))
    kept = firsts.groupBy("key").agg(F.count("*").alias("places"), F.max("label").alias("label"), F.max("rows").alias("rows"))
    return stored(kept.where(F.col("places") == MARKS).select("key", "label", "rows"), "labelled-keys")


def _dealt_texts(texts: DataFrame, kept: DataFrame, parts: int) -> DataFrame:
    """``key``, ``text``, ``language`` and ``label`` of the ``kept`` keys' texts, dealt into ``parts``.

    A join would deal the texts by ``key``, and the training once more by ``part``.
    So the labels travel as rows among the texts, and each text moves only once.
    """
    keyed = texts.select(F.xxhash64("doc_id", "text").alias("key"), "text", "language")
    rows = likely_in(keyed, kept).unionByName(kept.select("key", F.col("label").alias("own_label")), allowMissingColumns=True)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))
    dealt = rows.repartition(4 * parts, "part")  # more tasks than parts, so that few parts share one
    labelled = dealt.withColumn("label", F.max("own_label").over(Window.partitionBy("part", "key")))
    return labelled.where("text is not null and label is not null").drop("own_label")


def _count_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each symbol, the number of texts of either label that hold it."""
    seen = np.zeros((2, N_SYMBOLS), np.int64)
    for batch in batches:
        for label, symbols in zip(batch["label"].to_pylist(), _symbols_by_text(batch["text"]), strict=True):
            seen[label, np.unique(symbols)] += 1
    found = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(own[found]) for own in seen)], ["symbol", "clean", "toxic"])


def _log_odds_start(train: DataFrame, totals: np.ndarray) -> tuple[MaxPoolNet, np.ndarray]:
    """A network that judges texts by their words' log odds, and which symbols are too rare to learn."""
    counts = train.select("text", "label").mapInArrow(_count_symbols, "symbol long, clean long, toxic long")
    counts = counts.groupBy("symbol").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    seen = np.zeros((2, N_SYMBOLS))
    seen[:, counts["symbol"].to_numpy()] = counts["clean"].to_numpy(), counts["toxic"].to_numpy()
    odds = np.log((seen + 0.1) / (totals[:, None] + 0.2))
    rare = seen.sum(axis=0) < LEAST_DOCUMENTS
    net = MaxPoolNet(N_SYMBOLS, 4, (2, 4, 6), 8, stride=2)
    net.table[:-1, 1:] *= 0.2
    net.table[:-1, 0] = (odds[1] - odds[0]) * np.minimum(1, seen.sum(axis=0) / 4) / 4
    net.table[:-1][rare] = 0  # a word of one or two documents would only be learned by heart
    net.kernel[:, 0] = 0
    net.kernel[[0, 4], 0] = 0.7
    net.weights[0], net.bias = 4, -4
    return net, rare


def _train_in_parts(start: MaxPoolNet, rare: np.ndarray, train: DataFrame, epochs: int) -> MaxPoolNet:
    """The mean of copies of ``start``, each fitted to one ``part`` of the texts.

    An embedding's mean is taken over the copies that changed it.
    """

    def fit(part: pa.Table) -> pa.Table:
        texts = [symbols for chunk in part["text"].chunks for symbols in _symbols_by_text(chunk)]
        order, labels = np.argsort(part["key"].to_numpy(), kind="stable"), part["label"].to_numpy()
        net = copy.deepcopy(start)
        net.fit([texts[i] for i in order], labels[order], 1.0 + labels[order], epochs, rare, table_rate=0.2)
        after = net.to_rows()
        changed = np.flatnonzero((after != start.to_rows()).any(axis=1))
        return pa.table([pa.array(changed), *(pa.array(v) for v in after[changed].T.astype(float))], names=["row", *values])

    values = [f"v{k}" for k in range(start.dims)]
    fitted = train.select("key", "text", "label", "part").groupBy("part").applyInArrow(fit, ", ".join(["row long", *(f"{v} double" for v in values)]))
    means = fitted.groupBy("row").agg(*(F.avg(v).alias(v) for v in values)).toArrow()
    rows = start.to_rows()
    rows[means["row"].to_numpy()] = np.stack([means[v].to_numpy() for v in values], axis=1)
    return copy.deepcopy(start).from_rows(rows)


def _f1_threshold(steps: pa.Table, default: float) -> float:
    """The middle of the gap between two steps of the score at which the F1 value is largest.

    At least half of the texts above it must be toxic. Scores that allow no such gap
    tell nothing, and no text is above the threshold then.
    """
    steps = steps.group_by("step").aggregate([("toxic", "sum"), ("texts", "sum"), ("low", "min"), ("high", "max")]).sort_by([("step", "descending")])
    hits, above = np.cumsum(steps["toxic_sum"].to_numpy()), np.cumsum(steps["texts_sum"].to_numpy())
    if not len(steps) or hits[-1] in (0, above[-1]):
        return default
    f1 = np.where(2 * hits >= above, 2 * hits / (above + hits[-1]), 0)
    best = int(f1.argmax())
    if not f1[best]:
        return float("inf")
    below = steps["high_max"][best + 1].as_py() if best + 1 < len(steps) else 0.0
    return (steps["low_min"][best].as_py() + below) / 2


def _calibrate(net: MaxPoolNet, check: DataFrame) -> tuple[dict[str, float], float]:
    """Thresholds by language and the common one, from the scores of all texts of ``check``.

    Scores are counted in steps of a hundredth of their log odds.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One text at a time: the responses to all of them would take hundreds of megabytes.
            scores = np.concatenate([np.zeros(0), *(net.score(s, np.array([0, len(s)])) for s in _symbols_by_text(batch["text"]))])
            inner = np.clip(scores, 1e-12, 1 - 1e-12)
            steps = np.floor(100 * np.log(inner / (1 - inner))).astype(int)
            yield pa.RecordBatch.from_arrays([batch["language"], batch["label"], pa.array(scores), pa.array(steps)], ["language", "label", "score", "step"])

    scored = check.select("text", "language", "label").mapInArrow(score, "language string, label int, score double, step long")
    sums = [F.sum("label").alias("toxic"), F.count("*").alias("texts"), F.min("score").alias("low"), F.max("score").alias("high")]
    steps = scored.groupBy("language", "step").agg(*sums).toArrow()
    default = _f1_threshold(steps, 0.5)
    toxic = steps.group_by("language").aggregate([("toxic", "sum")]).filter(pc.field("toxic_sum") >= 5)
    languages = sorted(toxic["language"].drop_null().to_pylist())
    return {own: _f1_threshold(steps.filter(pc.field("language") == own), default) for own in languages}, default


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, usable: Column | None = None, size: int = PART_DOCUMENTS, epochs: int = 1
) -> ToxicityModel:
    """Fit on all documents that ``labels.toxic`` marks and ``usable`` allows, except near copies.

    Each copy of the network learns from about ``size`` of them, so more labels
    make more tasks and not longer ones. A document marked both ways counts as toxic.
    """
    usable = F.lit(True) if usable is None else usable
    known = labels.where(usable & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy(F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id")).agg(F.max("toxic").cast("int").alias("label"))
    base_rate = known.agg(F.avg("label")).first()[0] or 0.0
    language = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None).cast("string")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), language.alias("language"))
    kept = _labelled_keys(texts, known)

    for_check = F.pmod("key", F.lit(6)) == 0
    totals, labels_found = np.zeros(2), set()
    for row in kept.groupBy("label", for_check.alias("for_check")).agg(F.sum("rows").alias("rows")).collect():
        labels_found.add(row["label"])
        totals[row["label"]] += 0 if row["for_check"] else row["rows"]
    if len(labels_found) < 2:
        return ToxicityModel(None, base_rate, {})
    dealt = _dealt_texts(texts, kept, max(1, round(totals.sum() / size))).persist(StorageLevel.DISK_ONLY)
    try:
        train, check = dealt.where(~for_check), dealt.where(for_check)
        start, rare = _log_odds_start(train, totals)
        net = _train_in_parts(start, rare, train, epochs)
        return ToxicityModel(net, base_rate, *_calibrate(net, check))
    finally:
        dealt.unpersist()


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with a ``toxicity`` from 0 to 1 for each whole ``text``, and the ``threshold`` of its language.

    Null and empty texts get the score of a text without words. Without labels of
    both kinds every text gets the labels' mean. Languages with few labelled toxic
    texts, a null one or a missing column take the common threshold. Columns of
    these names in the input are replaced.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in in_slices(batches):
            runs = words_of(batch["text"], ALPHANUMERIC)
            scores = [np.full(len(r.bounds) - 1, base_rate) if net is None else net.score(_symbols(r), 2 * r.bounds) for r in runs]
            columns = [*(batch[c] for c in kept), pa.array(np.concatenate([np.zeros(0), *scores]))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "toxicity"])

    shared, base_rate = documents.sparkSession.sparkContext.broadcast(model.net), model.base_rate
    kept = [c for c in documents.columns if c not in ("toxicity", "threshold")]
    kinds = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in kept)
    scored = documents.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(score, f"{kinds}, toxicity double")
    threshold = F.lit(model.default_threshold)
    if "lang" in kept:
        for language, own in model.thresholds.items():
            threshold = F.when(F.col("lang") == language, own).otherwise(threshold)
    return scored.withColumn("threshold", threshold)
