"""Whiten embeddings with a covariance that is computed exactly, by polarisation.

Components become whole numbers, so sums over any number of vectors are exact and
do not depend on how the table is split. The covariance needs no products of two
dimensions: the variance of the sum of two dimensions is the sum of their variances
and twice their covariance. Every task therefore adds up squared centred values, for
each dimension and for each sum of two dimensions, and the differences of these
variances are the covariances. Only their matrix reaches the driver, which finds its
components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstwatch.llm.storage import stored

#: Whole numbers for a unit of a component, and the number for a component of 0.
STEPS = 64
OFFSET = 1_000_000
#: Larger components count as this, so that no sum over vectors leaves Spark's decimals.
LARGEST = float(1 << 34)
#: Numbers that a task works on at once.
BLOCK = 1 << 20


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _wide_sum(values: np.ndarray) -> np.ndarray:
    """Column sums, exact also where they exceed 64 bits."""
    largest = int(np.abs(values).max(initial=0))
    return values.sum(axis=0) if largest * len(values) < 1 << 62 else values.astype(object).sum(axis=0)


def _squares(values: np.ndarray) -> np.ndarray:
    """Column sums of squares, exact also where they exceed 64 bits."""
    largest = int(np.abs(values).max(initial=0))
    wide = values if largest * largest * len(values) < 1 << 62 else values.astype(object)
    return (wide * wide).sum(axis=0)


def _totals(vectors: DataFrame, parts: Callable[[np.ndarray], Iterator[np.ndarray]]) -> list[int]:
    """Exact totals over all ``x`` vectors of the column sums that ``parts`` yields for a block of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = _rows(batch["x"])
            step = max(1, BLOCK // x.shape[1])
            for at in range(0, len(x), step):
                own = np.concatenate([np.asarray(p, object) for p in parts(x[at : at + step])])
                total = own if total is None else total + own
        if total is not None:
            values = pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], ["place", "value"])

    sums = vectors.select("x").mapInArrow(add, "place bigint, value decimal(38, 0)").groupBy("place").agg(F.sum("value").alias("value"))
    return [int(row.value) for row in sorted(sums.collect())]  # one row for each pair of dimensions


def _pair_squares(x: np.ndarray, centre: np.ndarray) -> Iterator[np.ndarray]:
    """Sums of squares of each centred dimension, and of its sums with all later ones."""
    centred = np.ascontiguousarray((x - centre).T)
    for i in range(len(centred)):
        yield _squares(centred[i][:, None])
        if i + 1 < len(centred):
            yield _squares((centred[i] + centred[i + 1 :]).T)


def exact_covariance(vectors: DataFrame, n: int, sums: list[int]) -> list[list[int]]:
    """``n * n`` times the covariance matrix (divisor ``n``) of the whole-number vectors ``x``.

    Values are centred on the whole part of their mean before they are squared; the
    rest of the mean, the same for every vector, is taken off exactly afterwards.
    """
    dims = len(sums)
    centre, rest = np.array([s // n for s in sums], np.int64), [s % n for s in sums]
    squares = iter(_totals(vectors, lambda x: _pair_squares(x, centre)))
    spread = [[0] * dims for _ in range(dims)]  # n * n times the variance of each dimension, and of each sum of two
    for i in range(dims):
        for j in range(i, dims):
            shift = rest[i] + (rest[j] if j > i else 0)
            spread[i][j] = n * next(squares) - shift * shift
    covariance = [[0] * dims for _ in range(dims)]
    for i in range(dims):
        covariance[i][i] = spread[i][i]
        for j in range(i + 1, dims):
            covariance[i][j] = covariance[j][i] = (spread[i][j] - spread[i][i] - spread[j][j]) // 2
    return covariance


def whiten(vectors: DataFrame, vec_id: str = "vec_id", components: int = 16) -> DataFrame:
    """Each vector on the ``components`` directions of largest variance, scaled to variance 1.

    A component ``c`` counts as the whole number ``floor(64 c) + 1,000,000``. Equal
    vectors of whole numbers count once in the mean and the covariance, so copies do
    not weigh in. Returns, for each vector and component: the id, ``component`` (from
    1, by falling variance), ``n`` (different vectors), ``deviation`` (the squared
    distance from the mean times ``n * n``; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``
    (how far the covariance of the results is from the identity, at most).

    Vectors that are null or hold null or non-finite components are left out, and so
    are those whose length is not the most frequent one (the larger of equally
    frequent ones) and those of length 0. A component without variance has null in
    ``whitened``. Vectors that share an id keep their rows. Other columns are ignored.
    Components of more than 2^34 count as 2^34.
    """
    given = vectors.select(F.col(vec_id).alias("vec_id"), F.col("embedding").cast("array<double>").alias("c"))
    finite = F.forall("c", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    given = given.where(finite & (F.size("c") > 0))
    whole = F.transform("c", lambda v: F.floor(F.least(F.greatest(v, F.lit(-LARGEST)), F.lit(LARGEST)) * STEPS) + OFFSET)
    given = given.select("vec_id", whole.alias("x"))
    out = "vec_id {}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    out = out.format(given.schema["vec_id"].dataType.simpleString())
    lengths = given.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], out).withColumnRenamed("vec_id", vec_id)
    given = given.where(F.size("x") == lengths.dims)
    distinct = stored(given.select("x").distinct(), "distinct-vectors")
    n, *sums = _totals(distinct, lambda x: iter([[len(x)], _wide_sum(x)]))
    covariance = exact_covariance(distinct, n, sums)

    trace = sum(covariance[i][i] for i in range(len(sums)))
    values, directions = np.linalg.eigh(np.array([[v / (n * n) for v in row] for row in covariance]))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    real = values > max(values[0], 0) * len(sums) * np.finfo(float).eps
    scaled = directions[:, real] / np.sqrt(values[real])
    centre, rest = np.array([s // n for s in sums], np.int64), np.array([s % n for s in sums], np.int64)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest / n) @ scaled

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((int(real.sum()) + 1, int(real.sum()) + 1))
        for batch in batches:
            own = project(_rows(batch["x"]))
            own = np.column_stack([own, np.ones(len(own))])
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    found = distinct.mapInArrow(moments, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    second = np.array([row.value for row in sorted(found)]).reshape(int(real.sum()) + 1, -1) / n
    means = second[-1, :-1]
    error = float(np.abs(second[:-1, :-1] - np.outer(means, means) - np.eye(len(means))).max(initial=0))
    explained = values / (trace / (n * n)) if trace else np.zeros(len(values))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = _rows(batch["x"])
            whitened = np.full((len(x), k), np.nan)
            whitened[:, real] = project(x)
            away = x - centre
            largest = n * (int(np.abs(away).max(initial=0)) + 1)
            away = (away if largest**2 * len(sums) < 1 << 63 else away.astype(object)) * n - rest
            deviation = pa.array([d if d < 1 << 63 else None for d in (away * away).sum(axis=1).tolist()], pa.int64())
            index = pa.array(np.repeat(np.arange(len(x)), k))
            numbers = np.tile(np.arange(1, k + 1), len(x))
            columns = [batch["vec_id"].take(index), pa.array(numbers, pa.int32()), pa.repeat(pa.scalar(n, pa.int64()), len(numbers)), deviation.take(index)]
            columns += [pa.array(whitened.ravel(), from_pandas=True), pa.array(np.tile(explained, len(x))), pa.repeat(pa.scalar(error), len(numbers))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return given.mapInArrow(rows, out).withColumnRenamed("vec_id", vec_id)

