"""Profiles and reports built on valid events and their per-window groups.

All of these are aggregations first: events are reduced to one row per
(window, address) or (hour, address) with a partial aggregate before any
shuffle, so a hot address that sends a third of all events costs one row per
window downstream, not one row per event. Window functions only ever run over
those reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstwatch.functions.timecols import epoch_seconds, utc_date, utc_hour, utc_minute
from burstwatch.operators import windows as win

SWEEP_THRESHOLDS = (10, 20, 30, 40, 50, 60, 80, 100)

# Reference SQL (DuckDB) for the raw-stream reports, over a view named audit_stream.
STREAM_THROUGHPUT_PER_MINUTE_SQL = """
SELECT shard_id,
       to_timestamp(epoch_us(arrival_ts) // 60000000 * 60) AS minute_start,
       count(*) AS records,
       sum(strlen(value)) AS value_bytes
FROM audit_stream
GROUP BY 1, 2
"""

DEDUP_REDELIVERED_EVENTS_SQL = """
SELECT DISTINCT ON (shard_id, seq) shard_id, seq, partition_key, arrival_ts, value
FROM audit_stream
"""


def window_groups(
    valid: DataFrame, seconds: int = win.DEFAULT_WINDOW_SECONDS, time_col: str = "arrival_ts"
) -> DataFrame:
    """One row per (window, address) with ``hits`` and the first and last arrival in it."""
    return (
        valid.groupBy(win.window_column(time_col, seconds).alias("w"), "source_ip")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.min(time_col).alias("first_ts"),
            F.max(time_col).alias("last_ts"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "source_ip",
            "hits",
            "first_ts",
            "last_ts",
        )
    )


def top_talkers_per_hour(valid: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest addresses per UTC arrival hour; ties go to the smaller address text.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per hour inside each
    task before the shuffle (window group limit).
    """
    per_hour = valid.groupBy(utc_hour("arrival_ts").alias("hour_start"), "source_ip").agg(
        F.count(F.lit(1)).alias("hits")
    )
    w = Window.partitionBy("hour_start").orderBy(F.col("hits").desc(), F.col("source_ip").asc())
    ranked = per_hour.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("hour_start", F.col("rank").cast("int").alias("rank"), "source_ip", "hits")


def ip_window_profile(valid: DataFrame, threshold: int = win.DEFAULT_THRESHOLD) -> DataFrame:
    """Per address: total events, active windows, peak window, flagged windows, first and last arrival."""
    groups = window_groups(valid)
    return groups.groupBy("source_ip").agg(
        F.sum("hits").cast("bigint").alias("total_hits"),
        F.count(F.lit(1)).alias("active_windows"),
        F.max("hits").alias("max_window_hits"),
        F.count(F.when(F.col("hits") > threshold, True)).alias("flagged_windows"),
        F.min("first_ts").alias("first_seen"),
        F.max("last_ts").alias("last_seen"),
    )


def burst_episodes(
    valid: DataFrame, threshold: int = win.DEFAULT_THRESHOLD, seconds: int = win.DEFAULT_WINDOW_SECONDS
) -> DataFrame:
    """Chains of back-to-back flagged windows per address, as episodes.

    Consecutive windows have window indexes that grow by one, so ``index -
    row_number()`` is constant along a chain (gaps and islands). Only flagged
    windows are ranked, one row per address and window.
    """
    flagged = win.count_by_ip_window(valid, seconds).where(F.col("hits") > threshold)
    idx = F.floor(epoch_seconds("window_start") / F.lit(seconds))
    w = Window.partitionBy("source_ip").orderBy("window_start")
    islands = flagged.withColumn("_island", idx - F.row_number().over(w))
    return islands.groupBy("source_ip", "_island").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).cast("int").alias("windows"),
        F.sum("hits").cast("bigint").alias("hits"),
    ).drop("_island")


def first_seen_ips(valid: DataFrame) -> DataFrame:
    """Per UTC day: distinct active addresses and those whose first arrival falls that day."""
    active = valid.select(utc_date("arrival_ts").alias("day"), "source_ip").distinct()
    first_day = F.min("day").over(Window.partitionBy("source_ip"))
    return active.withColumn("is_new", F.col("day") == first_day).groupBy("day").agg(
        F.count(F.lit(1)).alias("active_ips"), F.count_if("is_new").alias("new_ips")
    )


def distinct_ips_per_access_key(events: DataFrame, approximate: bool = False, per: str = "hour") -> DataFrame:
    """Distinct source addresses per access key and UTC hour (or day), with the event count.

    ``events`` needs ``access_key_id``, ``source_ip`` and ``arrival_ts``. With
    ``approximate`` the distinct count is a HyperLogLog++ estimate (1% relative
    standard error), which needs constant memory per group.
    """
    keyed = events.where(F.col("access_key_id").isNotNull())
    if per == "hour":
        bucket = utc_hour("arrival_ts").alias("hour_start")
    elif per == "day":
        bucket = utc_date("arrival_ts").alias("day")
    else:
        raise ValueError("per must be 'hour' or 'day'")
    distinct = F.approx_count_distinct("source_ip", 0.01) if approximate else F.countDistinct("source_ip")
    return keyed.groupBy("access_key_id", bucket).agg(
        F.count(F.lit(1)).alias("events"), distinct.cast("bigint").alias("distinct_ips")
    )


def window_features(events: DataFrame, seconds: int = win.DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Per (window, address): hits, distinct actions, accounts and agents, and read-only share.

    ``events`` needs ``event_name``, ``account``, ``user_agent`` and ``read_only``.
    """
    return (
        events.groupBy(win.window_column("arrival_ts", seconds).alias("w"), "source_ip")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.countDistinct("event_name").alias("distinct_event_names"),
            F.countDistinct("account").alias("distinct_accounts"),
            F.countDistinct("user_agent").alias("distinct_user_agents"),
            F.count(F.when(F.col("read_only"), True)).alias("_ro"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            "source_ip",
            "hits",
            "distinct_event_names",
            "distinct_accounts",
            "distinct_user_agents",
            (F.col("_ro") / F.col("hits")).cast("double").alias("read_only_share"),
        )
    )


def hits_by_region_hour(flat_valid: DataFrame) -> DataFrame:
    """Flat events per UTC hour and region (null region is its own group), with distinct addresses."""
    return flat_valid.groupBy(utc_hour("arrival_ts").alias("hour_start"), "aws_region").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("source_ip").alias("distinct_ips")
    )


def threshold_sweep(valid: DataFrame, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """For each candidate threshold: flagged groups, distinct flagged addresses and their events.

    Each (window, address) group is paired with the candidate thresholds it
    exceeds, so one aggregation covers the whole sweep; thresholds that flag
    nothing still get a row of zeros.
    """
    spark = valid.sparkSession
    ts = sorted(int(t) for t in thresholds)
    groups = win.count_by_ip_window(valid)
    cands = F.filter(F.array(*[F.lit(t) for t in ts]), lambda t: F.col("hits") > t)
    exploded = groups.select("source_ip", "hits", F.explode(cands).alias("threshold"))
    agg = exploded.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("flagged_groups"),
        F.countDistinct("source_ip").alias("flagged_ips"),
        F.sum("hits").cast("bigint").alias("flagged_events"),
    )
    # The candidate list is a handful of constants, so broadcasting it is safe.
    all_t = F.broadcast(spark.createDataFrame([(t,) for t in ts], "threshold INT"))
    return all_t.join(agg, "threshold", "left").select(
        F.col("threshold").cast("int").alias("threshold"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("flagged_groups", "flagged_ips", "flagged_events")],
    )


def flagged_window_event_breakdown(events: DataFrame, threshold: int = win.DEFAULT_THRESHOLD) -> DataFrame:
    """Calls per action for every flagged (window, address) group.

    Counting per (window, address, action) first and summing those counts per
    group finds the flagged groups without joining back to the events.
    """
    per_name = events.groupBy(win.window_column("arrival_ts", 30).alias("w"), "source_ip", "event_name").agg(
        F.count(F.lit(1)).alias("events")
    )
    w = Window.partitionBy("w", "source_ip")
    with_hits = per_name.withColumn("_hits", F.sum("events").over(w))
    return with_hits.where(F.col("_hits") > threshold).select(
        F.col("w.start").alias("window_start"), "source_ip", "event_name", "events"
    )


def sample_events_per_flagged_window(
    valid: DataFrame, threshold: int = win.DEFAULT_THRESHOLD, per_group: int = 5
) -> DataFrame:
    """Up to ``per_group`` example raw events for each flagged (window, address) group.

    The flagged groups come from a count over two narrow columns. Only events of
    these groups are ranked, and ``row_number() <= n`` limits them inside each task
    before the shuffle, so a hot group never moves more than ``n`` rows per task.
    """
    tagged = win.assign_tumbling_window(valid.select("arrival_ts", "source_ip", "shard_id", "seq", "value"))
    w = Window.partitionBy("window_start", "source_ip").orderBy("seq", "shard_id", "arrival_ts")
    flagged = (
        tagged.groupBy("window_start", "source_ip").agg(F.count(F.lit(1)).alias("hits")).where(F.col("hits") > threshold)
    )
    theirs = tagged.join(flagged.select("window_start", "source_ip"), ["window_start", "source_ip"], "left_semi")
    sample = theirs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_group)
    return sample.select("window_start", "source_ip", "seq", "value")


def arrival_lag_report(events: DataFrame) -> DataFrame:
    """Per UTC arrival hour: how far arrival trails the event's own time.

    ``events`` needs ``event_time`` (null rows are skipped) and ``arrival_ts``.
    """
    timed = events.where(F.col("event_time").isNotNull()).withColumn(
        "lag", (F.unix_micros("arrival_ts") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    )
    return timed.groupBy(utc_hour("arrival_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("lag") > 60, True)).alias("lag_over_60s"),
        F.count(F.when(F.col("lag") > 900, True)).alias("lag_over_900s"),
        F.count(F.when(F.col("lag") < 0, True)).alias("ahead"),
        F.max("lag").cast("double").alias("max_lag_seconds"),
    )


def stream_throughput_per_minute(raw: DataFrame) -> DataFrame:
    """Records and UTF-8 bytes per shard and UTC minute; every row counts."""
    return raw.groupBy("shard_id", utc_minute("arrival_ts").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
    )


def reject_report(classified: DataFrame, reasons=("malformed", "missing_ip")) -> DataFrame:
    """Rejected rows per UTC hour and reason, with the hour's total rows.

    One aggregation per hour computes the total and every reason's count
    together; the reasons are then unpivoted, so no join is needed.
    """
    per_hour = classified.groupBy(utc_hour("arrival_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.when(F.col("reject_reason") == r, True)).alias(f"_n_{r}") for r in reasons],
    )
    pairs = F.array(*[F.struct(F.lit(r).alias("reject_reason"), F.col(f"_n_{r}").alias("rejected")) for r in reasons])
    long = per_hour.select("hour_start", "total_rows", F.explode(pairs).alias("p"))
    return long.where(F.col("p.rejected") > 0).select(
        "hour_start", F.col("p.reject_reason").alias("reject_reason"), F.col("p.rejected").alias("rejected"), "total_rows"
    )


def dedup_redelivered_events(raw: DataFrame) -> DataFrame:
    """One row per received record ``(shard_id, seq)``; redelivered copies are identical."""
    return raw.dropDuplicates(["shard_id", "seq"])


def sessionize_ips(valid: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Sessions per address: consecutive arrivals closer than ``gap_seconds`` share a session.

    Rows are first reduced to one row per (address, gap-sized time bucket): any
    two arrivals inside one bucket are closer than the gap, so a bucket never
    splits. Sessions are then runs of buckets whose boundary gap is below the
    gap, found with a window over bucket rows only, so a hot address costs one
    row per bucket instead of one per event.
    """
    gap_us = gap_seconds * 1_000_000
    buckets = valid.groupBy("source_ip", F.floor(F.unix_micros("arrival_ts") / F.lit(gap_us)).alias("_b")).agg(
        F.min("arrival_ts").alias("_first"), F.max("arrival_ts").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("source_ip").orderBy("_b")
    prev_last = F.lag("_last").over(w)
    starts = buckets.withColumn(
        "_new",
        F.when(prev_last.isNull(), 1)
        .when(F.unix_micros("_first") - F.unix_micros(prev_last) >= F.lit(gap_us), 1)
        .otherwise(0),
    )
    numbered = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = numbered.groupBy("source_ip", "_sid").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("_end"), F.sum("_n").cast("bigint").alias("events")
    )
    return sessions.select(
        "source_ip",
        "session_start",
        F.timestamp_micros(F.unix_micros("_end") + F.lit(gap_us)).alias("session_end"),
        "events",
    )
