"""The address detectors: raw audit records to scored per-window counts.

``detect_anomalies`` is the live detector: every source address seen in a
30-second arrival window gets one row with its hit count and a 0/1 score. It
flags and never filters: score-0 rows are published too. ``detect_anomalies_sql``
is the SQL detector over the flat event stream: it keeps only the groups above
its own, lower threshold. Both are plain ``DataFrame -> DataFrame`` functions, so
the same code runs over a stored table and inside a streaming query.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.functions import events as ev
from burstwatch.operators import windows as win
from burstwatch.sources.tables import read_table

# The SQL detector's statements, run against a view of parsed flat events.
# ``{view}`` is replaced by a session-unique view name; ``:threshold`` is bound.
SQL_WINDOW_DETECTOR = """
SELECT window.start AS window_start,
       window.end AS window_end,
       sourceIPAddress AS source_ip,
       count(*) AS total,
       CAST(1 AS INT) AS score
FROM {view}
GROUP BY window(arrival_ts, '30 seconds'), sourceIPAddress
HAVING count(*) > :threshold
"""

SQL_TOTAL_DETECTOR = """
SELECT sourceIPAddress, count(*) AS total
FROM {view}
GROUP BY sourceIPAddress
HAVING count(*) > :threshold
"""


def detect_anomalies(
    raw: DataFrame,
    threshold: int = win.DEFAULT_THRESHOLD,
    window_seconds: int = win.DEFAULT_WINDOW_SECONDS,
    time_col: str = "arrival_ts",
) -> DataFrame:
    """Scored counts: ``window_start, window_end, source_ip, hits, score`` for every seen address."""
    valid = ev.extract_source_ip(raw).select(time_col, "source_ip")
    counts = win.count_by_ip_window(valid, window_seconds, time_col)
    return win.score_threshold(counts, threshold)


def detect_with_rejects(
    raw: DataFrame,
    threshold: int = win.DEFAULT_THRESHOLD,
    window_seconds: int = win.DEFAULT_WINDOW_SECONDS,
    time_col: str = "arrival_ts",
) -> tuple[DataFrame, DataFrame]:
    """The detector plus its quarantine output: rejected raw rows with ``reject_reason``."""
    classified = ev.classify_events(raw)
    valid, rejected = ev.split_valid_and_rejected(classified)
    counts = win.count_by_ip_window(valid.select(time_col, "source_ip"), window_seconds, time_col)
    return win.score_threshold(counts, threshold), rejected.drop("source_ip")


def unique_view_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


def register_flat_events_view(
    flat_raw: DataFrame, columns: tuple[str, ...] = ("sourceIPAddress", "awsRegion"), prefix: str = "flat_events"
) -> str:
    """Expose valid flat events as a temporary view under a session-unique name.

    The view has ``columns``, by default ``sourceIPAddress`` and ``awsRegion``
    (``arrival_ts`` can be added); a fresh name means it can never replace a table
    someone else registered. Drop it once the statement over it is made.
    """
    parsed = ev.project_ip_region(flat_raw).select(
        "arrival_ts",
        F.col("source_ip").alias("sourceIPAddress"),
        F.col("aws_region").alias("awsRegion"),
    )
    name = unique_view_name(prefix)
    parsed.select(*columns).createOrReplaceTempView(name)
    return name


def detect_anomalies_sql(spark: SparkSession, flat_raw: DataFrame, threshold: int = win.SQL_THRESHOLD) -> DataFrame:
    """SQL detector: per 30 s arrival window, addresses with more than ``threshold`` flat events."""
    view = register_flat_events_view(flat_raw, ("arrival_ts", "sourceIPAddress", "awsRegion"))
    result = spark.sql(SQL_WINDOW_DETECTOR.format(view=view), args={"threshold": int(threshold)})
    spark.catalog.dropTempView(view)
    return result


def sql_over_events(spark: SparkSession, flat_raw: DataFrame, threshold: int = win.SQL_THRESHOLD) -> DataFrame:
    """The SQL path's whole-input statement: addresses with more than ``threshold`` events."""
    view = register_flat_events_view(flat_raw)
    result = spark.sql(SQL_TOTAL_DETECTOR.format(view=view), args={"threshold": int(threshold)})
    spark.catalog.dropTempView(view)
    return result


def preview(scored: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` scored rows by window and address, for a quick look."""
    return scored.orderBy("window_start", "source_ip").limit(rows)


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables
# ---------------------------------------------------------------------------


def run_detect_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit count and 0/1 score for every address in every 30 s arrival window of the raw stream."""
    return detect_anomalies(read_table(spark, tables_dir, "audit_stream"))


def run_filter_valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its address or its reject reason (``malformed``, ``missing_ip``)."""
    raw = read_table(spark, tables_dir, "audit_stream")
    return ev.filter_valid_events(raw).select("shard_id", "seq", "arrival_ts", "source_ip", "reject_reason")


def run_parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record with its full nested event; null where the text is not one JSON object."""
    return ev.parse_events(read_table(spark, tables_dir, "audit_stream")).select("shard_id", "seq", "arrival_ts", "event")


def run_extract_source_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with their exact-text address."""
    raw = read_table(spark, tables_dir, "audit_stream")
    return ev.extract_source_ip(raw).select("shard_id", "seq", "arrival_ts", "source_ip")


def run_count_by_ip_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows per address and 30 s window."""
    raw = read_table(spark, tables_dir, "audit_stream")
    return win.count_by_ip_window(ev.extract_source_ip(raw))


def run_score_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-window counts with the 0/1 score."""
    raw = read_table(spark, tables_dir, "audit_stream")
    return win.score_threshold(win.count_by_ip_window(ev.extract_source_ip(raw)), win.DEFAULT_THRESHOLD)


def run_assign_tumbling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows tagged with their 30 s window."""
    raw = read_table(spark, tables_dir, "audit_stream")
    valid = ev.extract_source_ip(raw).select("shard_id", "seq", "arrival_ts", "source_ip")
    return win.assign_tumbling_window(valid)


def run_sliding_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts in overlapping windows (length and slide are separate settings)."""
    raw = read_table(spark, tables_dir, "audit_stream")
    return win.sliding_window_count(ev.extract_source_ip(raw), 30, 10)


def run_having_min_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-window groups above a minimum count."""
    raw = read_table(spark, tables_dir, "audit_stream")
    counts = win.count_per_window(ev.extract_source_ip(raw), count_name="total")
    return win.having_min_hits(counts, win.SQL_THRESHOLD, "total")


def run_count_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat events per address over the whole input."""
    flat = read_table(spark, tables_dir, "flat_audit_stream")
    return win.count_by_key(ev.project_ip_region(flat), "source_ip", "total")


def run_project_ip_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address and region of each valid flat event."""
    flat = read_table(spark, tables_dir, "flat_audit_stream")
    return ev.project_ip_region(flat).select("seq", "arrival_ts", "source_ip", "aws_region")


def run_sql_over_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL path's whole-input statement over a session-unique view: addresses with more than 10 flat events."""
    return sql_over_events(spark, read_table(spark, tables_dir, "flat_audit_stream"))


def run_detect_anomalies_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL detector over flat events: addresses with more than 10 records in a 30 s window, published with score 1."""
    return detect_anomalies_sql(spark, read_table(spark, tables_dir, "flat_audit_stream"))


def run_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten scored rows by window and address, for a quick look."""
    return preview(run_detect_anomalies(spark, tables_dir))
