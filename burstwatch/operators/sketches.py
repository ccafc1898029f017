"""Approximate answers with bounded error and bounded memory per group.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), quantiles
use its Greenwald-Khanna summaries (``percentile_approx``). Both are mergeable
aggregates, so they are computed partially in every task and merged after the
shuffle, whatever the size of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstwatch.functions.timecols import utc_minute
from burstwatch.operators import windows as win
from burstwatch.session import checkpointed

# 1% relative standard error: 5% is five standard errors away.
DISTINCT_RSD = 0.01
# Rank error of percentile_approx is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_ips_per_minute(valid: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct source addresses per UTC arrival minute."""
    return valid.groupBy(utc_minute("arrival_ts").alias("minute_start")).agg(
        F.approx_count_distinct("source_ip", rsd).cast("bigint").alias("distinct_ips")
    )


def heavy_hitters(valid: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Addresses with at least ``min_share`` of all valid events, with their event counts.

    Counting per address is a partial-then-final aggregate whose state spills,
    so no task has to hold all addresses. The counts are written once, and the total
    is their sum. They are exact, which is within any error bound.
    """
    counts = checkpointed(valid.groupBy("source_ip").agg(F.count(F.lit(1)).alias("est_hits")))
    total = counts.select(F.sum("est_hits")).scalar()
    return counts.where(F.col("est_hits") >= F.lit(min_share) * total)


def approx_hits_quantiles(
    valid: DataFrame, min_windows: int = 20, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median, 90th and 99th percentile of per-window hits for addresses with enough windows."""
    groups = win.count_by_ip_window(valid)
    q = F.percentile_approx("hits", [0.5, 0.9, 0.99], accuracy)
    per_ip = groups.groupBy("source_ip").agg(F.count(F.lit(1)).alias("windows"), q.alias("_q"))
    return per_ip.where(F.col("windows") >= min_windows).select(
        "source_ip",
        "windows",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )
