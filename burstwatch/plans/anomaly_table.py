"""The keyed anomaly table: persisting deliveries, upserts, backfills and reports.

The table's logical key is ``(id, timestamp)``. Writing a key again replaces the
row. Collapsing repeated deliveries is one ``groupBy`` on the key that keeps the
highest-priority row (a partial aggregate before the shuffle). Merging into the
stored table is an anti join on the new keys plus a union, so the large stored
side is not shuffled when the new keys are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.functions import records as rec
from burstwatch.functions.timecols import utc_date_of_epoch_seconds
from burstwatch.operators import windows as win
from burstwatch.plans import detect
from burstwatch.session import checkpointed, run_folder
from burstwatch.sources.sinks import write_anomaly_stream
from burstwatch.sources.tables import read_table

TABLE_COLUMNS = list(rec.TABLE_COLUMNS)
KEY = ["id", "timestamp"]

# Reference SQL (DuckDB) for the table reports, over a view named anomaly_store.
ANOMALY_TABLE_BY_IP_SQL = """
SELECT sourceIPAddress,
       count(*) AS "rows",
       count(DISTINCT id) AS records,
       count(*) FILTER (WHERE anomalyScore = 1) AS flagged_rows,
       max("count") AS max_count,
       min(detectedOnTimestamp) AS first_detected,
       max(detectedOnTimestamp) AS last_detected
FROM anomaly_store
GROUP BY sourceIPAddress
"""

ANOMALY_DAILY_SUMMARY_SQL = """
SELECT CAST(make_timestamp(detectedOnTimestamp * 1000000) AS DATE) AS day,
       count(*) AS "rows",
       count(DISTINCT id) AS records,
       count(*) FILTER (WHERE anomalyScore = 1) AS flagged_rows,
       count(DISTINCT sourceIPAddress) AS addresses
FROM anomaly_store
GROUP BY 1
"""

LATEST_ANOMALY_PER_ID_SQL = """
SELECT id, "timestamp", sourceIPAddress, "count", detectedOnTimestamp, anomalyScore
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC) AS rn FROM anomaly_store)
WHERE rn = 1
"""

STAMP_EPOCH_SECONDS_SQL = """
SELECT batch_id, delivered_at, CAST(floor(epoch_us(delivered_at) / 1000000) AS BIGINT) AS epoch_seconds
FROM anomaly_deliveries
"""


#: Of rows with one key, the last in this order counts.
DELIVERY_ORDER = ["delivered_at", "batch_id", "position"]


def _latest_per_key(rows: DataFrame, key: list[str], order: list[Column | str], columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    ``max`` over a struct compares its fields left to right, so this is an
    aggregate (partial before the shuffle) rather than a sort of every key group.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], *[F.col(c) for c in columns if c not in key])
    best = rows.groupBy(*key).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(k) for k in key], *[F.col(f"_best.{c}").alias(c) for c in columns if c not in key]).select(
        *columns
    )


def latest_rows(rows: DataFrame, key: list[str], order: list[Column | str]) -> DataFrame:
    """Table rows reduced to one per ``key``, keeping the greatest ``order``."""
    return _latest_per_key(rows, key, order, TABLE_COLUMNS)


def persist_anomalies(
    deliveries: DataFrame, write_clock: Column | None = None, keep_order: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Delivered batches to table rows, plus the rejected records.

    Good records become rows stamped with the write clock (default: the batch's
    ``delivered_at``). Rows sharing ``(id, timestamp)`` collapse to the latest
    delivery, then the larger ``batch_id``, then the later position. Rejects keep
    ``batch_id``, ``position`` and the reason. ``keep_order`` keeps the three columns
    that decide, for rows that will meet those of other deliveries later.
    """
    parsed = rec.read_delivered_records(deliveries)
    rows = rec.build_table_row(parsed, write_clock)
    columns = [*TABLE_COLUMNS, *DELIVERY_ORDER] if keep_order else TABLE_COLUMNS
    table = _latest_per_key(rows, KEY, DELIVERY_ORDER, columns)
    rejects = parsed.where(F.col("parse_error").isNotNull()).select(
        "batch_id", "position", F.col("parse_error").alias("reason")
    )
    return table, rejects


def upsert_anomaly_table(store: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge ``new_rows`` into ``store`` by ``(id, timestamp)``; a new row replaces a stored one.

    Stored rows whose key comes again are dropped with an anti join on the new
    keys, and the new rows are appended. The stored table is never shuffled for
    a merge when the new keys are small enough for Spark to broadcast at run
    time (adaptive execution measures them); otherwise both sides are shuffled
    on the key once. The new rows are computed once, for the join and the union.
    Applying the same new rows twice gives the same table.
    """
    fresh = checkpointed(_latest_per_key(new_rows.select(*TABLE_COLUMNS), KEY, [F.lit(0)], TABLE_COLUMNS))
    kept = store.select(*TABLE_COLUMNS).join(fresh.select(*KEY), KEY, "left_anti")
    return kept.unionByName(fresh)


def latest_anomaly_per_id(table: DataFrame) -> DataFrame:
    """One row per id: its newest write (greatest ``timestamp``)."""
    return _latest_per_key(table, ["id"], ["timestamp"], TABLE_COLUMNS)


def detections_as_table_rows(scored: DataFrame, rule_name: str = rec.DEFAULT_RULE) -> DataFrame:
    """Detector rows as table rows whose write time is the detection time (the window end).

    Using the detection time as ``timestamp`` makes a replay rewrite the same keys.
    """
    records = rec.build_anomaly_record(scored, rule_name)
    return records.select(
        F.col("ID").alias("id"),
        F.col("EVENTTIMESTAMP").alias("timestamp"),
        F.col("SOURCEIPADDRESS").alias("sourceIPAddress"),
        F.col("OCCURRENCE").alias("count"),
        F.col("EVENTTIMESTAMP").alias("detectedOnTimestamp"),
        F.col("SCORE").alias("anomalyScore"),
    )


def records_to_table_rows(published: DataFrame) -> DataFrame:
    """Published record text (``value``) read back and validated, as table rows.

    The write time is the detection time, so replays are idempotent.
    """
    parsed = rec.parse_anomaly_records(
        published.select(F.col("value").alias("payload")).withColumn("decode_error", F.lit(None).cast("string"))
    )
    good = parsed.where(F.col("parse_error").isNull())
    return good.select(
        F.col("ID").alias("id"),
        F.col("EVENTTIMESTAMP").alias("timestamp"),
        F.col("SOURCEIPADDRESS").alias("sourceIPAddress"),
        F.col("OCCURRENCE").alias("count"),
        F.col("EVENTTIMESTAMP").alias("detectedOnTimestamp"),
        F.col("SCORE").alias("anomalyScore"),
    )


def _ceil_to_window(ts: dt.datetime, seconds: int) -> dt.datetime:
    """The first window boundary at or after ``ts`` (boundaries are multiples of ``seconds``)."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (ts - epoch) // dt.timedelta(microseconds=1)
    step = seconds * 1_000_000
    return epoch + dt.timedelta(microseconds=-(-micros // step) * step)


def backfill_detections(
    raw: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    window_seconds: int = win.DEFAULT_WINDOW_SECONDS,
    threshold: int = win.DEFAULT_THRESHOLD,
    rule_name: str = rec.DEFAULT_RULE,
) -> DataFrame:
    """Detections for windows whose start lies in ``[start, end)``, as table rows.

    A window start ``floor(t)`` lies in the range exactly when ``t`` lies in
    ``[ceil(start), ceil(end))``, so only raw rows in that arrival range are read;
    the filter on ``arrival_ts`` reaches the Parquet scan.
    """
    lo = _ceil_to_window(start, window_seconds)
    hi = _ceil_to_window(end, window_seconds)
    in_range = raw.where((F.col("arrival_ts") >= F.lit(lo)) & (F.col("arrival_ts") < F.lit(hi)))
    scored = detect.detect_anomalies(in_range, threshold, window_seconds)
    return detections_as_table_rows(scored, rule_name)


def reconcile_deliveries_with_store(deliveries: DataFrame, store: DataFrame) -> DataFrame:
    """Per delivered record id: deliveries, stored rows and whether the table holds it."""
    parsed = rec.read_delivered_records(deliveries).where(F.col("parse_error").isNull())
    delivered = parsed.groupBy(F.col("ID").alias("id")).agg(F.count(F.lit(1)).alias("deliveries"))
    stored = store.groupBy("id").agg(F.count(F.lit(1)).alias("stored_rows"))
    joined = delivered.join(stored, "id", "left")
    stored_rows = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "id",
        "deliveries",
        stored_rows.alias("stored_rows"),
        F.when(stored_rows > 0, F.lit("stored")).otherwise(F.lit("missing")).alias("status"),
    )


def anomaly_table_by_ip(table: DataFrame) -> DataFrame:
    """Per address: rows, distinct records, flagged rows, peak count and detection span."""
    return table.groupBy("sourceIPAddress").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("records"),
        F.count(F.when(F.col("anomalyScore") == 1, True)).alias("flagged_rows"),
        F.max("count").alias("max_count"),
        F.min("detectedOnTimestamp").alias("first_detected"),
        F.max("detectedOnTimestamp").alias("last_detected"),
    )


def anomaly_daily_summary(table: DataFrame) -> DataFrame:
    """Per UTC detection date: rows, distinct records, flagged rows and distinct addresses."""
    return (
        table.withColumn("day", utc_date_of_epoch_seconds("detectedOnTimestamp"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("id").alias("records"),
            F.count(F.when(F.col("anomalyScore") == 1, True)).alias("flagged_rows"),
            F.countDistinct("sourceIPAddress").alias("addresses"),
        )
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables
# ---------------------------------------------------------------------------


def run_persist_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered batches to table rows, one per ``(id, timestamp)``, bad records quarantined."""
    table, _ = persist_anomalies(read_table(spark, tables_dir, "anomaly_deliveries"))
    return table


def run_upsert_anomaly_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New rows merged into the stored table by key."""
    new_rows, _ = persist_anomalies(read_table(spark, tables_dir, "anomaly_deliveries"))
    return upsert_anomaly_table(read_table(spark, tables_dir, "anomaly_store"), new_rows)


def run_latest_anomaly_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest write of each record id."""
    return latest_anomaly_per_id(read_table(spark, tables_dir, "anomaly_store"))


def run_anomaly_table_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table rows, records, flagged rows, peak count and detection span per address."""
    return anomaly_table_by_ip(read_table(spark, tables_dir, "anomaly_store"))


def run_anomaly_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table rows, records, flagged rows and addresses per detection day."""
    return anomaly_daily_summary(read_table(spark, tables_dir, "anomaly_store"))


def run_reconcile_deliveries_with_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which delivered record ids already have table rows."""
    return reconcile_deliveries_with_store(
        read_table(spark, tables_dir, "anomaly_deliveries"), read_table(spark, tables_dir, "anomaly_store")
    )


def run_encode_typed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table rows as typed attribute items (``S`` text, ``N`` numbers)."""
    return rec.encode_typed_items(read_table(spark, tables_dir, "anomaly_store"))


def run_unnest_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of each delivered batch."""
    out = rec.unnest_envelope(read_table(spark, tables_dir, "anomaly_deliveries"))
    return out.select("batch_id", "position", "partition_key", "sequence_number", "data")


def run_decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict base64 and UTF-8 decoding, with the failure reason."""
    out = rec.decode_payloads(rec.unnest_envelope(read_table(spark, tables_dir, "anomaly_deliveries")))
    return out.select("batch_id", "position", "payload", "decode_error")


def run_parse_anomaly_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records validated field by field."""
    out = rec.read_delivered_records(read_table(spark, tables_dir, "anomaly_deliveries"))
    return out.select("batch_id", "position", *rec.RECORD_FIELDS, "parse_error")


def run_build_table_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good records renamed to table attributes and stamped with the write time."""
    out = rec.build_table_row(rec.read_delivered_records(read_table(spark, tables_dir, "anomaly_deliveries")))
    return out.select("batch_id", "position", *TABLE_COLUMNS)


def run_stamp_epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A clock column as whole epoch seconds."""
    deliveries = read_table(spark, tables_dir, "anomaly_deliveries").select("batch_id", "delivered_at")
    return rec.stamp_epoch_seconds(deliveries, F.col("delivered_at"), "epoch_seconds")


def run_build_anomaly_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows shaped into the five-field record."""
    return rec.build_anomaly_record(detect.run_detect_anomalies(spark, tables_dir))


def run_serialize_anomaly_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records as JSON text."""
    return rec.serialize_anomaly_records(detect.run_detect_anomalies(spark, tables_dir))


def run_assign_record_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay-stable record ids from rule, window and address."""
    scored = detect.run_detect_anomalies(spark, tables_dir)
    return rec.assign_record_id(scored).select("window_start", "source_ip", "id")


def run_write_anomaly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored row published as a keyed record (``key``, ``value``, ``ordering_hint``), read back from the stream."""
    path = f"{run_folder(spark, 'publish')}/anomaly_stream"
    write_anomaly_stream(rec.anomaly_stream_records(detect.run_detect_anomalies(spark, tables_dir)), path)
    return spark.read.schema("key STRING, value STRING, ordering_hint STRING").json(path)


def run_end_to_end_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw stream to table rows: detect, publish as JSON text, read back, store by key."""
    from burstwatch.plans.end_to_end import end_to_end_detection

    return end_to_end_detection(spark, read_table(spark, tables_dir, "audit_stream"))


BACKFILL_FROM = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
BACKFILL_TO = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)


def run_backfill_anomaly_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections for a past arrival range merged into the table; reads only that range."""
    fresh = backfill_detections(read_table(spark, tables_dir, "audit_stream"), BACKFILL_FROM, BACKFILL_TO)
    return upsert_anomaly_table(read_table(spark, tables_dir, "anomaly_store"), fresh)
