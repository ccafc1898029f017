"""Raw audit stream to the keyed anomaly table in one batch job.

The job goes the same way records go in production: detect, publish every
scored row as JSON text on the anomaly stream (a folder here), read the
published records back and validate them, then merge them into the table. The
write time of a row is its detection time, so running the job again on the same
input rewrites the same keys and leaves the table unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from burstwatch import schemas
from burstwatch.functions import records as rec
from burstwatch.plans import anomaly_table as at
from burstwatch.plans import detect
from burstwatch.session import run_folder
from burstwatch.sources import sinks


def end_to_end_detection(
    spark: SparkSession,
    raw: DataFrame,
    stream_path: str | None = None,
    table_root: str | None = None,
    quarantine_path: str | None = None,
    rule_name: str = rec.DEFAULT_RULE,
) -> DataFrame:
    """Run detect → publish → read back → upsert and return the table as stored.

    Paths default to fresh folders under the session's checkpoint folder.
    """
    base = None
    if stream_path is None or table_root is None or quarantine_path is None:
        base = run_folder(spark, "end-to-end")
    stream_path = stream_path or f"{base}/anomaly_stream"
    table_root = table_root or f"{base}/anomaly_table"
    quarantine_path = quarantine_path or f"{base}/quarantine"

    scored, rejects = detect.detect_with_rejects(raw)
    sinks.write_quarantine(rejects, quarantine_path)
    # Each run publishes to a folder of its own and stores only that, so a rerun
    # with corrected input replaces earlier counts and reads no history.
    run_path = f"{stream_path}/run={uuid.uuid4().hex}"
    sinks.write_anomaly_stream(rec.anomaly_stream_records(scored, rule_name), run_path)

    published = spark.read.schema("key STRING, value STRING, ordering_hint STRING").json(run_path)
    new_rows = at.records_to_table_rows(published)
    current = sinks.read_table_snapshot(spark, table_root, schemas.ANOMALY_TABLE)
    if current is None:
        current = spark.createDataFrame([], schemas.ANOMALY_TABLE)
    merged = at.upsert_anomaly_table(current, new_rows)
    sinks.write_table_snapshot(spark, merged, table_root)
    return sinks.read_table_snapshot(spark, table_root, schemas.ANOMALY_TABLE)
