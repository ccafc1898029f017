"""Jobs over a folder of stored tables that produce the profiling and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.functions import events as ev
from burstwatch.functions.timecols import parse_iso_instant, utc_date
from burstwatch.operators import baselines, profiles, sketches
from burstwatch.operators import windows as win
from burstwatch.sources.tables import read_table


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.extract_source_ip(read_table(spark, tables_dir, "audit_stream"))


def _profiled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.profile_events(read_table(spark, tables_dir, "audit_stream"))


def run_top_talkers_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest addresses per hour."""
    return profiles.top_talkers_per_hour(_valid(spark, tables_dir))


def run_ip_window_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address: events, active windows, peak, flagged windows, first and last arrival."""
    return profiles.ip_window_profile(_valid(spark, tables_dir))


def run_burst_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-to-back flagged windows merged into episodes."""
    return profiles.burst_episodes(_valid(spark, tables_dir))


def run_first_seen_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and first-seen addresses per day."""
    return profiles.first_seen_ips(_valid(spark, tables_dir))


def run_distinct_ips_per_access_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct addresses per access key and hour (shared or stolen credentials)."""
    return profiles.distinct_ips_per_access_key(ev.access_key_events(read_table(spark, tables_dir, "audit_stream")))


def run_approx_distinct_ips_per_access_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ distinct addresses per access key and day."""
    events = ev.access_key_events(read_table(spark, tables_dir, "audit_stream"))
    out = profiles.distinct_ips_per_access_key(events, approximate=True, per="day")
    return out.select("access_key_id", "day", "events", "distinct_ips")


def run_window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window and address: distinct actions, accounts, agents and read-only share."""
    return profiles.window_features(_profiled(spark, tables_dir))


def run_hits_by_region_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat events and distinct addresses per region and hour."""
    flat = ev.project_ip_region(read_table(spark, tables_dir, "flat_audit_stream"))
    return profiles.hits_by_region_hour(flat)


def run_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged groups, addresses and events for candidate thresholds."""
    return profiles.threshold_sweep(_valid(spark, tables_dir))


def run_flagged_window_event_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per action in every flagged window."""
    return profiles.flagged_window_event_breakdown(_profiled(spark, tables_dir))


def run_sample_events_per_flagged_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five raw events per flagged window, for triage."""
    return profiles.sample_events_per_flagged_window(_valid(spark, tables_dir))


def run_approx_distinct_ips_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ distinct addresses per minute."""
    return sketches.approx_distinct_ips_per_minute(_valid(spark, tables_dir))


def run_approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses with at least 1% of all valid events."""
    return sketches.heavy_hitters(_valid(spark, tables_dir))


def run_approx_hits_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of per-window hits per busy address."""
    return sketches.approx_hits_quantiles(_valid(spark, tables_dir))


def run_ip_baseline_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows far above the address's own mean."""
    return baselines.ip_baseline_zscore(win.count_by_ip_window(_valid(spark, tables_dir)))


def run_ewma_rate_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed per-address baseline and each window's ratio to it."""
    return baselines.ewma_rate_baseline(win.count_by_ip_window(_valid(spark, tables_dir)))


def run_arrival_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far arrival trails event time, per hour, to size watermark delays."""
    events = _profiled(spark, tables_dir).withColumn("event_time", parse_iso_instant("event_time_text"))
    return profiles.arrival_lag_report(events)


def run_stream_throughput_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes per shard and minute."""
    return profiles.stream_throughput_per_minute(read_table(spark, tables_dir, "audit_stream"))


def run_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects per hour and reason, with the hour's total."""
    return profiles.reject_report(ev.classify_events(read_table(spark, tables_dir, "audit_stream")))


def run_dedup_redelivered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per received record ``(shard_id, seq)``."""
    raw = read_table(spark, tables_dir, "audit_stream")
    return profiles.dedup_redelivered_events(raw).select("shard_id", "seq", "partition_key", "arrival_ts", "value")


def run_stream_sessionize_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-address sessions separated by five quiet minutes."""
    return profiles.sessionize_ips(_valid(spark, tables_dir))


def event_time_window_count(raw: DataFrame, threshold: int = win.DEFAULT_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """Counts and scores per address in 30 s windows of the event's own time.

    Valid events without a readable ``detail.eventTime`` are returned as rejects
    with reason ``missing_event_time``.
    """
    profiled = ev.profile_events(raw).withColumn("event_time", parse_iso_instant("event_time_text"))
    timed = profiled.where(F.col("event_time").isNotNull())
    rejects = profiled.where(F.col("event_time").isNull()).withColumn(
        "reject_reason", F.lit("missing_event_time")
    )
    counts = win.count_per_window(timed, 30, None, "source_ip", "event_time", "hits")
    return win.score_threshold(counts, threshold), rejects


def run_event_time_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address detector on the event's own ``detail.eventTime`` instead of arrival time."""
    scored, _ = event_time_window_count(read_table(spark, tables_dir, "audit_stream"))
    return scored


def flatten_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw audit events as a flat typed table, plus the rows that are not JSON objects."""
    from burstwatch import schemas

    parsed = ev.with_parsed_json(raw, F.col("value"), schemas.FLAT_TABLE_SCHEMA)
    good = parsed.where(F.col("_is_object"))
    bad = parsed.where(~F.col("_is_object")).select(*raw.columns, F.lit(ev.MALFORMED).alias("reject_reason"))
    d = F.col("_parsed.detail")
    table = good.select(
        "seq",
        "arrival_ts",
        d.getField("eventID").alias("event_id"),
        parse_iso_instant(d.getField("eventTime")).alias("event_time"),
        d.getField("eventSource").alias("event_source"),
        d.getField("eventName").alias("event_name"),
        d.getField("awsRegion").alias("aws_region"),
        d.getField("sourceIPAddress").alias("source_ip"),
        d.getField("userIdentity").getField("type").alias("principal_type"),
        d.getField("userIdentity").getField("arn").alias("principal_arn"),
        d.getField("userIdentity").getField("accessKeyId").alias("access_key_id"),
        F.col("_parsed.account").alias("account_id"),
        d.getField("userAgent").alias("user_agent"),
        d.getField("readOnly").alias("read_only"),
        utc_date("arrival_ts").alias("event_date"),
    )
    return table, bad
