"""Classifiers on held-out labels, the language model's gradients and counts, and packing round trips."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from burstwatch.llm import language_model, packing, quality, queries, toxicity
from burstwatch.llm.bitmap import likely_in
from burstwatch.llm.recurrent import HIDDEN, RecurrentModel
from tests.llm.brute_force import spaced_words


def _auc(labels, scores):
    good, bad = ([s for s, y in zip(scores, labels, strict=True) if y == v] for v in (1, 0))
    return np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])


def test_held_out_labels_are_predicted(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r for r in spark.read.parquet(os.path.join(tables, "labels.parquet")).collect()}
    for job, name in ((queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")):
        rows = [r for r in job(spark, tables).collect() if r.held_out and r.doc_id in labels]
        assert _auc([labels[r.doc_id][name] for r in rows], [r.score for r in rows]) > 0.95


def test_ambiguous_texts_pass_when_toxic_ones_are_rare(spark):
    draw, rows = np.random.default_rng(5), []
    for i in range(2200):  # made-up texts: "mixed" stands in half of the toxic ones and a fifth of the others
        toxic = i < 200
        mark = ("mixed" if i % 2 else "awful") if toxic else "mixed" if i % 5 == 0 else "plain"
        rows.append((i, " ".join(["".join(draw.choice(list("bcdfghjklmnpqrstvwxz"), 6)) for _ in range(8)] + [mark]), int(toxic)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(documents.drop("toxic"), documents.select("doc_id", "toxic"), size=400, epochs=4)
    dropped = toxicity.score_toxicity(documents, model).where("toxicity >= threshold")
    assert dropped.where("toxic = 0").count() < 60 and dropped.where("toxic = 1").count() > 80


def test_thresholds_are_calibrated_one_text_at_a_time(spark, monkeypatch, tmp_path):
    scored = tmp_path / "scored"

    class NotedNet(toxicity.MaxPoolNet):
        def score(self, symbols, bounds):
            with scored.open("a") as lines:
                lines.write(f"{len(symbols)}\n")
            return super().score(symbols, bounds)

    monkeypatch.setattr(toxicity, "MaxPoolNet", NotedNet)
    draw = np.random.default_rng(1)
    rows = [(i, " ".join(["".join(draw.choice(list("bcdfghjk"), 6)) for _ in range(9)] + ["awful" if i % 2 else "plain"]), i % 2) for i in range(120)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    toxicity.fit_toxicity(documents.drop("toxic"), documents.select("doc_id", "toxic"))
    held_back = documents.where("pmod(xxhash64(doc_id, text), 6) = 0").count()
    assert held_back > 10 and [int(n) for n in scored.read_text().split()] == [20] * held_back  # two symbols for each of ten words


def test_toxicity_is_learned_from_every_label(spark):
    draw, rows = np.random.default_rng(2), []
    for i in range(1200):  # made-up texts: each of 60 toxic words stands in ten of them only
        mark = f"{chr(97 + i // 2 % 60 // 26)}{chr(97 + i // 2 % 60 % 26)}{'awful' if i % 2 else 'plain'}"
        rows.append((i, " ".join(["".join(draw.choice(list("bcdfghjklmnpqrstvwxz"), 6)) for _ in range(8)] + [mark]), i % 2))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(documents.drop("toxic"), documents.select("doc_id", "toxic"), size=100)
    wrong = toxicity.score_toxicity(documents, model).where("(toxicity >= threshold) != (toxic = 1)")
    assert wrong.count() < 12


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_wanted_texts_are_found_without_python(spark):
    documents = spark.range(5000).select("id", F.xxhash64("id").alias("key"), F.lit("text").alias("text"))
    found = likely_in(documents, documents.where("id % 50 = 7"))
    assert "Arrow" not in _plan(found) and found.columns == documents.columns
    assert found.where("id % 50 = 7").count() == 100 and found.count() < 110


def test_labelled_texts_are_dealt_once(spark, monkeypatch):
    plans, train_in_parts = [], toxicity._train_in_parts

    def noted(start, rare, train, *more):
        plans.append(_plan(train.groupBy("part").applyInArrow(lambda part: part, train.schema)))
        return train_in_parts(start, rare, train, *more)

    monkeypatch.setattr(toxicity, "_train_in_parts", noted)
    rows = [(i, f"{i} {'awful' if i % 2 else 'plain'} {i * i}", i % 2) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    toxicity.fit_toxicity(documents.drop("toxic"), documents.select("doc_id", "toxic"), size=50)
    above_stored_texts, stored_texts = plans[0].split("InMemoryRelation")
    assert "Exchange" not in above_stored_texts and "Exchange" in stored_texts


def test_classifiers_without_labels_or_texts(spark):
    texts = spark.createDataFrame([(1, None, "x"), (2, "", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert [r.toxicity for r in toxicity.score_toxicity(texts, toxicity.fit_toxicity(texts, labels)).collect()] == [0, 0]
    assert [r.quality for r in quality.score_quality(texts, quality.fit_quality(texts, labels)).collect()] == [0.5, 0.5]


def test_gradients_of_the_recurrent_model():
    model = RecurrentModel(*(part.astype(float) for part in RecurrentModel.start().parts))
    symbols, hidden = np.random.default_rng(0).integers(0, 1024, (5, 3)), np.zeros((3, HIDDEN))

    def loss():
        return -model.log_probabilities(model.run(symbols[:-1], hidden).reshape(-1, HIDDEN), symbols[1:].ravel()).mean()

    trace, gradients = [], [np.zeros_like(part) for part in model.parts]
    states = model.run(symbols[:-1], hidden, trace)
    model.log_probabilities(states.reshape(-1, HIDDEN), symbols[1:].ravel(), gradients)
    model._back(symbols[:-1], trace, gradients.pop().reshape(states.shape), gradients)
    for part, gradient in zip(model.parts, gradients, strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), part.shape)
        part[at] += 0.01
        above = loss()
        part[at] -= 0.02
        assert math.isclose((above - loss()) / 0.02, gradient[at], rel_tol=0.01)
        part[at] += 0.01


def test_word_counts_and_scores_of_whole_texts(spark, odd_dir):
    texts = {r.doc_id: [*spaced_words(r.text), None] for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).collect()}
    counts = Counter(w for doc, words in texts.items() if zlib.crc32(str(doc).encode()) % 10 for w in words)
    total, scale = counts.total(), counts.total() + 0.1 * (len(counts) + 1)
    rows = queries.language_model_scores(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / scale) for w in words), rel_tol=1e-6)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_documents(spark.createDataFrame([], "doc_id long, text string"), language_model.F.lit(True)).count() == 0


def test_language_model_learns_from_all_text(spark):
    text = " ".join(["x"] * 65 + ["a", "b"] * 500)  # the order of a and b shows only after the first words
    documents = spark.createDataFrame([(i, text) for i in range(20)] + [(20, "a b " * 100)], "doc_id long, text string").coalesce(1)
    scored = language_model.score_documents(documents, language_model.F.col("doc_id") < 20)
    held_out = scored.where("doc_id = 20").first()
    assert held_out.score > 0.5 * held_out.base_score


def test_packed_pieces_give_back_every_token(spark, odd_dir):
    documents = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text")
    odd = ["It's we'll 'd", "a—, b", "x<|endoftext|>Y", "É İstanbul ß", "A.İ.", "İ.Ö. 300", "éa ≠ ×,÷", "...,!a1b22c\x1fe", "\xa0nb", "日本語", "", None]
    draw = random.Random(6)
    odd += ["".join(draw.choice("aB1.,'!İiéÖß÷× \n—İ̇") for _ in range(draw.randrange(400))) for _ in range(60)]
    documents = documents.unionByName(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(odd)], documents.schema))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents, with_ids=True).collect():
        pieces[r.doc_id].append((r.start, r.ids, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in documents.collect():
        ids = [i for _, own, _ in sorted(pieces[doc]) for i in own]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert all(zlib.crc32(np.array(own, "<u4").tobytes()) == crc for _, own, crc in pieces[doc])
    for own in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= packing.SEQUENCE_TOKENS
    assert sum(length for own in sequences.values() for _, length in own) > 0.97 * packing.SEQUENCE_TOKENS * len(sequences)
