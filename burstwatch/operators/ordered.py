"""Looking back along ordered rows without putting a whole key into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def with_latest_earlier(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str, span_seconds: int = HOUR
) -> DataFrame:
    """Add ``name``: the last ``value`` that is not null among the earlier rows with the same keys.

    ``order`` sorts the rows of a key; its first column is a timestamp. Keys and
    timestamps must not be null. Rows are sorted within spans of time, and only one
    row per key and span is carried on to later spans, so a key that holds a third
    of all rows is still spread over as many tasks as it has spans. ``rows`` is
    read twice: pass narrow rows that are stored or cheap to compute.
    """
    start, span = Window.unboundedPreceding, "_span"
    rows = rows.withColumn(span, F.floor(F.unix_micros(order[0]) / (span_seconds * 1_000_000))).withColumn("_value", value)
    latest = F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_latest")
    spans = Window.partitionBy(*keys).orderBy(span).rowsBetween(start, -1)
    carried = rows.groupBy(*keys, span).agg(latest).select(*keys, span, F.last("_latest", ignorenulls=True).over(spans).alias("_carried"))
    near = F.last("_value", ignorenulls=True).over(Window.partitionBy(*keys, span).orderBy(*order).rowsBetween(start, -1))
    return rows.withColumn("_near", near).join(carried, [*keys, span]).withColumn(name, F.coalesce("_near", "_carried")).drop(
        span, "_value", "_near", "_carried"
    )
