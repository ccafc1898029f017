"""Similar documents and embeddings against brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from burstwatch.llm.embedding_links import link_embeddings
from burstwatch.llm.jaccard_join import link_similar_documents
from tests.llm import brute_force

DOCUMENTS = "doc_id long, text string"


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 20_000), (5, 80, 1 << 22)])
def test_components_of_near_copies_and_short_texts(spark, width, percent, block):
    draw, base = random.Random(4), [f"w{i}" for i in range(150)]
    documents = [(i, " ".join(draw.choice("abcd") for _ in range(draw.randrange(14)))) for i in range(300)]
    for i in range(200):  # a family of near copies whose members are linked only in part
        words = list(base)
        for _ in range(draw.randrange(9)):
            words[draw.randrange(150)] = f"z{draw.randrange(10**6)}"
        documents.append((1000 + i * 7 % 307, "  ".join(words)))
    got = link_similar_documents(spark.createDataFrame(documents, DOCUMENTS), width=width, percent=percent, block_shingles=block)
    assert sorted(map(tuple, got.collect())) == brute_force.similar_documents(documents, width, percent)


def test_documents_with_null_or_repeated_ids(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "x y z q"), (2, "X y z q"), (3, None), (5, " ")]
    got = link_similar_documents(spark.createDataFrame(rows, DOCUMENTS))
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3), (5, 0, 5), (None, 1, None)]


def test_odd_embeddings_and_a_large_family(spark):
    draw = random.Random(1)
    schema = "vec_id long, embedding array<double>, label int"
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, None, 1), (6, [0.0, 0.0], 1)]
    rows += [(7, [], 1), (8, [1.0, None], 1), (9, [1.0, float("nan")], 1), (10, [1.0, 0.0], None), (11, [1.0, 0.01], 1)]
    rows += [(100 + i, [10 + draw.random() / 9 for _ in range(16)], 3) for i in range(150)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_embeddings(spark.createDataFrame(rows, schema)).collect()}
    assert got[1] == (3, 1, True) and got[2] == got[11] == (3, 1, False)
    assert all(got[i] == (0, i, True) for i in range(3, 11))
    assert all(got[100 + i] == (149, 100, i == 0) for i in range(150))


def _linked(spark, vectors):
    """Sorted rows for unit vectors of one label, numbered from 0."""
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors), "label": np.zeros(len(vectors), np.int32)})
    return sorted(map(tuple, link_embeddings(spark.createDataFrame(table)).collect()))


def test_links_between_dense_families_join_them(spark):
    draw = np.random.default_rng(2)
    centres = np.zeros((2, 64))
    centres[:, 0], centres[1, 1] = 1, 0.16
    vectors = np.repeat(centres, 150, axis=0) + draw.normal(0, 0.003, (300, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = vectors @ vectors.T
    assert cosine[:150, :150].min() > 0.997 and (cosine[:150, 150:] >= 0.98).mean() > 0.9
    n_links = (cosine >= 0.98).sum(axis=1) - 1
    assert _linked(spark, vectors) == [(i, n, 0, i == 0) for i, n in enumerate(n_links)]


def test_isolated_pairs_are_found_among_many_vectors(spark):
    draw, n, pairs = np.random.default_rng(3), 20_000, 400
    vectors = draw.normal(size=(n, 64))
    vectors[n - pairs :] = vectors[:pairs] + draw.normal(0, 0.17, (pairs, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (vectors[:pairs] * vectors[n - pairs :]).sum(axis=1) >= 0.98
    assert linked.sum() > 300
    expected = [(i, 0, i, True) for i in range(n)]
    for i in np.flatnonzero(linked):
        expected[i], expected[n - pairs + i] = (i, 1, i, True), (n - pairs + i, 1, i, False)
    assert _linked(spark, vectors) == expected


def test_no_rows_give_no_rows(spark, odd_dir):
    documents = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).limit(0)
    embeddings = spark.read.parquet(os.path.join(odd_dir, "embeddings.parquet")).limit(0)
    assert link_similar_documents(documents).count() == link_embeddings(embeddings).count() == 0


def test_similar_documents_are_joined_without_broadcasts(spark):
    documents = spark.createDataFrame([(i, f"one two three four five {i // 2}") for i in range(8)], "doc_id long, text string")
    linked = link_similar_documents(documents)
    assert {r.doc_id: r.component_id for r in linked.collect()} == {i: i // 2 * 2 for i in range(8)}
    assert "Broadcast" not in linked._jdf.queryExecution().executedPlan().toString()
