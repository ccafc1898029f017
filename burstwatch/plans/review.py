"""Analyst verdicts on (address, window) pairs and how the detector agrees with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.functions import events as ev
from burstwatch.operators import windows as win
from burstwatch.sources.tables import read_table

VERDICTS = ("malicious", "benign", "unsure")

# Reference SQL (DuckDB) for the current verdicts, over a view named analyst_verdicts.
LATEST_VERDICTS_SQL = """
SELECT source_ip, window_start, v AS verdict, reviewed_at, reviews
FROM (
  SELECT source_ip, window_start, v, reviewed_at,
         count(*) OVER (PARTITION BY source_ip, window_start) AS reviews,
         row_number() OVER (PARTITION BY source_ip, window_start ORDER BY reviewed_at DESC, verdict_id DESC) AS rn
  FROM (SELECT *, lower(trim(verdict, ' ')) AS v FROM analyst_verdicts)
  WHERE v IN ('malicious', 'benign', 'unsure')
)
WHERE rn = 1
"""


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """One current verdict per reviewed (address, window).

    Verdicts are trimmed and lower-cased; anything but the three known verdicts
    is ignored. The latest review counts (ties: larger ``verdict_id``), and
    ``reviews`` counts every usable review of the pair.
    """
    norm = verdicts.withColumn("_v", F.lower(F.regexp_replace("verdict", r"^\s+|\s+\z", ""))).where(F.col("_v").isin(*VERDICTS))
    best = norm.groupBy("source_ip", "window_start").agg(
        F.max(F.struct("reviewed_at", "verdict_id", "_v")).alias("_best"), F.count(F.lit(1)).alias("reviews")
    )
    return best.select(
        "source_ip",
        "window_start",
        F.col("_best._v").alias("verdict"),
        F.col("_best.reviewed_at").alias("reviewed_at"),
        "reviews",
    )


def label_pairs(verdicts: DataFrame) -> DataFrame:
    """Current verdicts as 0/1 labels: malicious is 1, benign 0, other verdicts are dropped."""
    cur = latest_verdicts(verdicts).where(F.col("verdict").isin("malicious", "benign"))
    return cur.select("source_ip", "window_start", "verdict", (F.col("verdict") == "malicious").cast("int").alias("label"))


def detector_agreement(raw: DataFrame, verdicts: DataFrame, threshold: int = win.DEFAULT_THRESHOLD) -> DataFrame:
    """Reviewed pairs per (verdict, detector score); a reviewed pair with no events scores 0.

    Only events of reviewed pairs are counted.
    """
    labels = label_pairs(verdicts)
    events = win.assign_tumbling_window(ev.extract_source_ip(raw).select("arrival_ts", "source_ip"))
    reviewed = events.join(labels.select("source_ip", "window_start"), ["source_ip", "window_start"], "left_semi")
    groups = win.count_by_ip_window(reviewed.select("arrival_ts", "source_ip")).select(
        "window_start", "source_ip", (F.col("hits") > threshold).cast("int").alias("score")
    )
    joined = labels.join(groups, ["source_ip", "window_start"], "left")
    return joined.groupBy("verdict", F.coalesce(F.col("score"), F.lit(0)).cast("int").alias("score")).agg(
        F.count(F.lit(1)).alias("pairs")
    )


def run_latest_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current analyst verdict per reviewed window."""
    return latest_verdicts(read_table(spark, tables_dir, "analyst_verdicts"))


def run_detector_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector scores against analysts' current verdicts."""
    return detector_agreement(
        read_table(spark, tables_dir, "audit_stream"), read_table(spark, tables_dir, "analyst_verdicts")
    )
