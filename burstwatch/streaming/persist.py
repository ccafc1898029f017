"""Persisting delivered anomaly batches incrementally, from a checkpoint.

Deliveries arrive as files in a folder; every micro-batch is unnested, decoded
and validated record by record. Good rows go to the anomaly table folder and
rejected records (with batch id, position and reason) to a quarantine folder,
both under a ``micro_batch=`` folder named by the micro-batch id, so a replayed
micro-batch replaces its own files. Readers resolve the table to one row per
``(id, timestamp)``: the latest delivery wins, then the larger batch id, then the
later position, in whatever order the files arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from burstwatch import schemas
from burstwatch.plans import anomaly_table as at


def start_persist_stream(
    spark: SparkSession,
    deliveries: DataFrame | str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    drain: bool = False,
    trigger_interval: str = "1 second",
) -> StreamingQuery:
    """Start the incremental persist job over a folder of deliveries, or a stream of them from any connector."""
    if isinstance(deliveries, str):
        deliveries = spark.readStream.schema(schemas.ANOMALY_DELIVERIES).parquet(deliveries)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, rejects = at.persist_anomalies(batch, keep_order=True)
        rows.write.mode("overwrite").parquet(f"{table_path}/micro_batch={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{quarantine_path}/micro_batch={batch_id}")

    writer = deliveries.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def read_anomaly_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The table as of the last committed micro-batch: one row per ``(id, timestamp)``."""
    rows = spark.read.parquet(table_path)
    return at.latest_rows(rows, at.KEY, at.DELIVERY_ORDER)
