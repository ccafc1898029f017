"""Whitened embeddings, token files and ranked search against plain versions. All texts and vectors are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from burstwatch.llm import grammar, search, token_files, whitening
from burstwatch.llm.storage import new_path
from tests.llm import brute_force

VECTORS = "vec_id long, embedding array<double>, x string"


def _plain_whitening(vectors, k=16):
    """Per vector: deviation and absolute whitened values; and the explained shares."""
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in v] for v in vectors], object)
    fit = np.array(sorted({tuple(v) for v in x}), object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums).astype(float) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    away = n * x - sums
    projected = (away.astype(float) / n) @ directions[:, :k] / np.sqrt(values[:k])
    return n, (away * away).sum(axis=1).tolist(), np.abs(projected), (values / values.sum())[:k]


def _check_whitening(rows, vectors, k=16):
    n, deviations, whitened, explained = _plain_whitening(vectors, k)
    k = whitened.shape[1]
    rows = sorted(rows)
    assert [r.component for r in rows] == [*range(1, k + 1)] * len(vectors) and {r.n for r in rows} == {n}
    assert [r.deviation for r in rows[::k]] == [d if d < 1 << 63 else None for d in deviations]
    assert np.allclose(np.abs([r.whitened for r in rows]).reshape(-1, k), whitened, atol=1e-5)
    assert np.allclose([r.explained for r in rows[:k]], explained) and rows[0].identity_error < 1e-4


def test_whitening_of_the_stored_embeddings(spark, small_dir):
    table = spark.read.parquet(os.path.join(small_dir, "embeddings.parquet"))
    vectors = [r.embedding for r in table.orderBy("vec_id").collect()]
    _check_whitening(whitening.whiten(table).collect(), vectors)


def test_whitening_with_copies_odd_rows_and_large_values(spark):
    draw = np.random.default_rng(1)
    good = (draw.normal(size=(40, 5)) * [1, 2, 3, 4, 1e6]).tolist()
    good += [good[0]] * 30
    odd = [None, [], [1.0], [None] * 5, [float("nan")] * 5, [float("inf")] + [0.0] * 4]
    rows = [(i, v, "x") for i, v in enumerate(good)] + [(100 + i, v, None) for i, v in enumerate(odd)]
    _check_whitening(whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(7)).collect(), good)


def test_whitening_without_variance_or_rows(spark):
    flat = spark.createDataFrame([(1, [1.0, 2.0], "x"), (1, [1.0, 2.0], "x"), (None, [1.0, 3.0], "x")], VECTORS)
    rows = whitening.whiten(flat).collect()
    assert sorted((r.component, r.deviation, r.whitened is None, r.explained) for r in rows) == [(1, 4096, False, 1.0)] * 3 + [(2, 4096, True, 0.0)] * 3
    assert {r.whitened for r in whitening.whiten(flat.limit(1)).collect()} == {None}
    assert whitening.whiten(flat.limit(0)).columns == whitening.whiten(flat).columns and whitening.whiten(flat.limit(0)).count() == 0


@pytest.mark.parametrize("terminals", [5, 100_000])
def test_any_part_of_a_grammar_gives_back_its_ids(terminals):
    draw = np.random.default_rng(terminals)
    for _ in range(200):
        n = int(draw.integers(0, 400))
        ids, bounds = draw.integers(0, 3, n).astype(np.uint32), np.sort([0, n, *draw.integers(0, n + 1, 3)])
        packed, starts = grammar.compress(ids, bounds, terminals)
        start, end = sorted(draw.integers(0, n + 1, 2))
        assert packed.ids().tolist() == ids.tolist() and packed.ids(start, end).tolist() == ids[start:end].tolist()
        for i in range(4):
            assert packed.expand(packed.symbols[starts[i] : starts[i + 1]]).tolist() == ids[bounds[i] : bounds[i + 1]].tolist()
    packed, _ = grammar.compress(np.zeros(1000, np.uint32), np.array([0, 1000]), terminals)
    assert len(packed.symbols) < 50


def test_token_files_give_back_every_document_in_order(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", 5000)
    draw = random.Random(3)
    pieces = [*"aB1 \n\t'.,!é×÷İà—“　日щ🙂\x1f\x00", "'s", "'re", "  ", "<|endoftext|>", "the", " of"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(12))) for _ in range(3000)] + ["", None, "word " * 100_000]
    rows = [(-i, text) for i, text in enumerate(texts)] + [(None, "a"), (7, "b"), (7, "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    documents = documents.unionByName(spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").where("doc_id > 7"))
    path = new_path(spark, "token-files-test")
    token_files.write_token_files(documents.withColumn("part", documents.text), path)
    found = token_files.read_token_files(spark, path, with_ids=True).orderBy("start").collect()
    assert spark.read.parquet(path).count() > 20
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, start = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0)), 0
    assert len(found) == len(expected)
    for own, document in zip(found, expected, strict=True):
        ids = [*tokenizer.encode(document.text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (own.doc_id, own.start, own.n_tokens, own.ids) == (document.doc_id, start, len(ids), ids)
        assert own.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_without_documents(spark):
    path = new_path(spark, "token-files-test")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path)
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_ranked_documents(spark, small_dir, block_bytes):
    documents, items = (spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")) for t in ("documents", "benchmark"))
    odd = [(None, "the of and"), (-5, None), (-4, ""), (-3, "... \n"), (-2, "zebra zebra ÉTÉ"), (-1, "Zebra zebra ÉTÉ"), (-1, "a" * 100_000)]
    documents = documents.select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    more = [(None, "zebra"), (-1, None), (-1, ""), (-2, "ZEBRA ÉTÉ zebra"), (-2, "zebra"), (-3, "unheard-of9")]
    items = items.unionByName(spark.createDataFrame(more, "item_id long, text string"))
    found = search.rank_documents(documents.withColumn("score", documents.text), items, block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force.ranked_documents(documents.collect(), items.collect())
    assert search.rank_documents(documents.limit(0), items).count() == search.rank_documents(documents, items.limit(0)).count() == 0
