"""Notices about flagged addresses, at most one an hour for each address.

The job follows the delivered anomaly records. It keeps every good record, so records
may come in any order and any number of times: the notices of an address are worked
out anew from its stored records whenever an alarm comes in, and only those that were
never sent are sent. Everything it remembers lies in its output folder, one folder for
each micro-batch, and outlives restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstwatch.functions import records as rec
from burstwatch.plans.anomaly_table import DELIVERY_ORDER
from burstwatch.sources import sinks

QUIET_SECONDS = 3600
NOTICE = "id STRING, source_ip STRING, detected_at BIGINT, hits BIGINT, held_back BIGINT"
_RECORD = "id STRING, source_ip STRING, detected_at BIGINT, hits BIGINT, score INT, delivered_at TIMESTAMP, batch_id BIGINT, position INT"


def good_records(deliveries: DataFrame) -> DataFrame:
    """Delivered records that pass validation, with their place in the order of delivery."""
    parsed = rec.read_delivered_records(deliveries).where(F.col("parse_error").isNull())
    names = dict(zip(rec.RECORD_FIELDS, ("id", "detected_at", "source_ip", "hits", "score"), strict=True))
    return parsed.withColumnsRenamed(names).select(*[field.split()[0] for field in _RECORD.split(", ")])


def address_notices(records: DataFrame, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """The alarms that are notified, with the number held back since the address's previous notice.

    Of records with one id the first delivery counts. An address's first alarm is
    notified, and then every alarm at least ``quiet_seconds`` after the last notified
    one. The alarms are sorted within the tasks and pass by one at a time, so an
    address may have any number of them.
    """
    first = F.min(F.struct(*DELIVERY_ORDER, "source_ip", "detected_at", "hits", "score")).alias("first")
    alarms = records.groupBy("id").agg(first).select("id", "first.*").where(F.col("score") == 1)
    alarms = alarms.select("id", "source_ip", "detected_at", "hits")

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address, notified, held_back = None, 0, 0
        for batch in batches:
            rows, counts = [], []
            for i, (ip, at) in enumerate(zip(batch["source_ip"].to_pylist(), batch["detected_at"].to_pylist(), strict=True)):
                if ip == address and at < notified + quiet_seconds:
                    held_back += 1
                    continue
                rows.append(i)
                counts.append(held_back if ip == address else 0)
                address, notified, held_back = ip, at, 0
            sent = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(counts, pa.int64())], [*batch.schema.names, "held_back"])

    return alarms.repartition("source_ip").sortWithinPartitions("source_ip", "detected_at", "id").mapInArrow(sweep, NOTICE)


def stored_records(spark: SparkSession, output: str) -> DataFrame:
    """Every good record that the notifier has received, with the micro-batch that brought it."""
    return sinks.read_written(spark, f"{output}/records", f"{_RECORD}, micro_batch BIGINT")


def start_notifier(
    spark: SparkSession,
    deliveries: DataFrame,
    output: str,
    checkpoint: str,
    drain: bool = False,
    trigger_interval: str = "10 seconds",
    quiet_seconds: int = QUIET_SECONDS,
) -> StreamingQuery:
    """Follow a stream of deliveries; new notices go to ``output/sent``."""

    def write(batch: DataFrame, micro_batch: int) -> None:
        good_records(batch).write.mode("overwrite").parquet(f"{output}/records/micro_batch={micro_batch}")
        records = stored_records(spark, output).where(F.col("micro_batch") <= micro_batch)
        alarmed = records.where((F.col("micro_batch") == micro_batch) & (F.col("score") == 1)).select("source_ip").distinct()
        ids = records.join(alarmed, "source_ip", "left_semi").select("id").distinct()
        notices = address_notices(records.join(ids, "id", "left_semi"), quiet_seconds).join(alarmed, "source_ip", "left_semi")
        sent = sinks.read_written(spark, f"{output}/sent", f"{NOTICE}, micro_batch BIGINT").where(F.col("micro_batch") < micro_batch)
        new = notices.join(sent.select("id"), "id", "left_anti").select(*[field.split()[0] for field in NOTICE.split(", ")])
        new.write.mode("overwrite").parquet(f"{output}/sent/micro_batch={micro_batch}")

    writer = deliveries.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=trigger_interval)).start()
