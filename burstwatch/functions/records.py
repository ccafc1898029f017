"""Anomaly records: building, serialising, decoding and turning them into table rows.

The detector publishes one five-field record per scored row::

    ID, EVENTTIMESTAMP (epoch s), SOURCEIPADDRESS, OCCURRENCE (hits), SCORE (0/1)

Records travel as JSON text, base64-wrapped inside delivery envelopes
``{"Records": [{"kinesis": {"data": ...}}]}``. On the way back every record is
validated on its own, so one bad record never stops the rest of its batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstwatch import schemas
from burstwatch.functions import events as ev
from burstwatch.functions.timecols import epoch_seconds

DEFAULT_RULE = "ip_burst_live"

BAD_BASE64 = "bad_base64"
BAD_UTF8 = "bad_utf8"
MALFORMED = "malformed"
BAD_FIELD = "bad_field"

# Standard, padded base64: the RFC 4648 alphabet, length a multiple of four.
STRICT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
DIGITS = r"^[0-9]+\z"

RECORD_FIELDS = ("ID", "EVENTTIMESTAMP", "SOURCEIPADDRESS", "OCCURRENCE", "SCORE")
TABLE_COLUMNS = ("id", "timestamp", "sourceIPAddress", "count", "detectedOnTimestamp", "anomalyScore")


# ---------------------------------------------------------------------------
# Ids and clocks
# ---------------------------------------------------------------------------


def record_id(rule: Column, window_start: Column, window_end: Column, source_ip: Column) -> Column:
    """A replay-stable id from rule, window bounds (epoch s) and address, laid out as UUID text.

    The four parts are joined as a JSON array, so no two different inputs share
    the text that is hashed; a retried or re-split job gives the same ids.
    """
    key = F.to_json(
        F.array(
            rule.cast("string"),
            epoch_seconds(window_start).cast("string"),
            epoch_seconds(window_end).cast("string"),
            source_ip.cast("string"),
        )
    )
    h = F.md5(key)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def assign_record_id(scored: DataFrame, rule_name: str = DEFAULT_RULE, random: bool = False) -> DataFrame:
    """Add ``id`` to detector rows: stable by default, a random UUID with ``random=True``."""
    if random:
        return scored.withColumn("id", F.expr("uuid()"))
    return scored.withColumn(
        "id", record_id(F.lit(rule_name), F.col("window_start"), F.col("window_end"), F.col("source_ip"))
    )


def stamp_epoch_seconds(df: DataFrame, clock: Column | None = None, name: str = "epoch_seconds") -> DataFrame:
    """Stamp rows with a clock in whole epoch seconds (fractions dropped); default clock is now."""
    c = F.current_timestamp() if clock is None else clock
    return df.withColumn(name, epoch_seconds(c))


# ---------------------------------------------------------------------------
# Publishing
# ---------------------------------------------------------------------------


def build_anomaly_record(
    scored: DataFrame, rule_name: str = DEFAULT_RULE, clock: Column | None = None
) -> DataFrame:
    """Shape scored rows into the five-field record.

    ``EVENTTIMESTAMP`` is the detection clock; by default the window end, which
    makes reruns produce identical records.
    """
    detected = F.col("window_end") if clock is None else clock
    return assign_record_id(scored, rule_name).select(
        F.col("id").alias("ID"),
        epoch_seconds(detected).alias("EVENTTIMESTAMP"),
        F.col("source_ip").alias("SOURCEIPADDRESS"),
        F.col("hits").cast("bigint").alias("OCCURRENCE"),
        F.col("score").cast("int").alias("SCORE"),
    )


def record_json(prefix: str = "") -> Column:
    """JSON text of a record, keys in their published order, nulls written out."""
    return F.to_json(
        F.struct(*[F.col(prefix + f).alias(f) for f in RECORD_FIELDS]), {"ignoreNullFields": "false"}
    )


def serialize_anomaly_records(scored: DataFrame, rule_name: str = DEFAULT_RULE) -> DataFrame:
    """Scored rows with ``value``, the JSON text of their record."""
    with_record = assign_record_id(scored, rule_name).select(
        "window_start",
        "source_ip",
        F.struct(
            F.col("id").alias("ID"),
            epoch_seconds(F.col("window_end")).alias("EVENTTIMESTAMP"),
            F.col("source_ip").alias("SOURCEIPADDRESS"),
            F.col("hits").cast("bigint").alias("OCCURRENCE"),
            F.col("score").cast("int").alias("SCORE"),
        ).alias("r"),
    )
    return with_record.select("window_start", "source_ip", record_json("r.").alias("value"))


def anomaly_stream_records(scored: DataFrame, rule_name: str = DEFAULT_RULE) -> DataFrame:
    """What goes on the anomaly stream: ``key`` (the id), ``value`` (JSON) and ``ordering_hint``."""
    rec = build_anomaly_record(scored, rule_name)
    return rec.select(
        F.col("ID").alias("key"),
        record_json().alias("value"),
        F.col("EVENTTIMESTAMP").cast("string").alias("ordering_hint"),
    )


# ---------------------------------------------------------------------------
# Reading deliveries back
# ---------------------------------------------------------------------------


def unnest_envelope(deliveries: DataFrame) -> DataFrame:
    """One row per element of each delivered batch's ``Records`` array, with its 0-based position.

    Elements are taken as JSON text first and parsed one by one, so an element that
    is not a record gives a row without data and leaves its neighbours alone.
    """
    env = F.from_json(F.col("body"), schemas.DELIVERY_ENVELOPE_SCHEMA, ev.JSON_OPTIONS)
    elements = deliveries.select("batch_id", "delivered_at", F.posexplode(env.getField("Records")).alias("position", "text"))
    record = F.from_json("text", schemas.DELIVERED_RECORD_SCHEMA, ev.JSON_OPTIONS)
    exploded = elements.select("batch_id", "delivered_at", "position", record.alias("rec"))
    return exploded.select(
        "batch_id",
        "delivered_at",
        F.col("position").cast("int").alias("position"),
        F.col("rec.kinesis.partitionKey").alias("partition_key"),
        F.col("rec.kinesis.sequenceNumber").alias("sequence_number"),
        F.col("rec.kinesis.data").alias("data"),
    )


def decode_payloads(records: DataFrame) -> DataFrame:
    """Add ``payload`` (decoded text) and ``decode_error`` to unnested records."""
    df = records.withColumn("_ok_b64", F.col("data").isNotNull() & F.col("data").rlike(STRICT_BASE64))
    df = df.withColumn(
        "_text", F.try_validate_utf8(F.unbase64(F.when(F.col("_ok_b64"), F.col("data"))).cast("string"))
    )
    df = df.withColumn(
        "decode_error",
        F.when(~F.col("_ok_b64"), F.lit(BAD_BASE64)).when(F.col("_text").isNull(), F.lit(BAD_UTF8)),
    )
    return df.withColumn("payload", F.when(F.col("decode_error").isNull(), F.col("_text"))).drop("_ok_b64", "_text")


def _integer_field(typed: Column, text: Column) -> Column:
    """A JSON integer, or a string of decimal digits, as BIGINT; null otherwise."""
    from_digits = F.when(text.rlike(DIGITS), text.try_cast("bigint"))
    return F.coalesce(typed, from_digits)


def parse_anomaly_records(decoded: DataFrame) -> DataFrame:
    """Validate decoded payloads as records; adds the five fields and ``parse_error``.

    ``parse_error`` keeps the decode error, else ``malformed`` (not one JSON
    object) or ``bad_field`` (a field absent or null, or a number that is
    neither a JSON integer nor a digit string). Rejected rows carry null fields.
    """
    df = ev.with_parsed_json(decoded, F.col("payload"), schemas.ANOMALY_RECORD_TEXT_SCHEMA, "_txt", "_is_obj")
    numbers = schemas.with_corrupt_column(schemas.ANOMALY_RECORD_NUMBERS_SCHEMA)
    df = df.withColumn("_typed", F.from_json(F.col("payload"), numbers, ev.JSON_OPTIONS))
    ts = _integer_field(F.col("_typed.EVENTTIMESTAMP"), F.col("_txt.EVENTTIMESTAMP"))
    occ = _integer_field(F.col("_typed.OCCURRENCE"), F.col("_txt.OCCURRENCE"))
    score = _integer_field(F.col("_typed.SCORE"), F.col("_txt.SCORE"))
    score_int = F.when((score >= F.lit(-(2**31))) & (score < F.lit(2**31)), score.cast("int"))
    df = df.withColumns(
        {"_ID": F.col("_txt.ID"), "_ETS": ts, "_SRC": F.col("_txt.SOURCEIPADDRESS"), "_OCC": occ, "_SCORE": score_int}
    )
    fields_ok = (
        F.col("_ID").isNotNull()
        & F.col("_ETS").isNotNull()
        & F.col("_SRC").isNotNull()
        & F.col("_OCC").isNotNull()
        & F.col("_SCORE").isNotNull()
    )
    df = df.withColumn(
        "parse_error",
        F.when(F.col("decode_error").isNotNull(), F.col("decode_error"))
        .when(~F.col("_is_obj"), F.lit(MALFORMED))
        .when(~fields_ok, F.lit(BAD_FIELD)),
    )
    good = F.col("parse_error").isNull()
    df = df.withColumns(
        {
            "ID": F.when(good, F.col("_ID")),
            "EVENTTIMESTAMP": F.when(good, F.col("_ETS")),
            "SOURCEIPADDRESS": F.when(good, F.col("_SRC")),
            "OCCURRENCE": F.when(good, F.col("_OCC")),
            "SCORE": F.when(good, F.col("_SCORE")),
        }
    )
    return df.drop("_txt", "_is_obj", "_typed", "_ID", "_ETS", "_SRC", "_OCC", "_SCORE")


def read_delivered_records(deliveries: DataFrame) -> DataFrame:
    """Deliveries to one validated row per carried record (unnest, decode, parse)."""
    return parse_anomaly_records(decode_payloads(unnest_envelope(deliveries)))


def build_table_row(parsed: DataFrame, write_clock: Column | None = None) -> DataFrame:
    """Good records renamed to table attributes, stamped with the write time in epoch seconds.

    The default write clock is the batch's ``delivered_at``.
    """
    clock = F.col("delivered_at") if write_clock is None else write_clock
    good = parsed.where(F.col("parse_error").isNull())
    return good.select(
        "batch_id",
        "delivered_at",
        "position",
        F.col("ID").alias("id"),
        epoch_seconds(clock).alias("timestamp"),
        F.col("SOURCEIPADDRESS").alias("sourceIPAddress"),
        F.col("OCCURRENCE").alias("count"),
        F.col("EVENTTIMESTAMP").alias("detectedOnTimestamp"),
        F.col("SCORE").alias("anomalyScore"),
    )


def encode_typed_items(table: DataFrame) -> DataFrame:
    """Rows as typed attribute items: text tagged ``S``, numbers tagged ``N`` as decimal text."""
    item = F.struct(
        F.struct(F.col("id").alias("S")).alias("id"),
        F.struct(F.col("timestamp").cast("string").alias("N")).alias("timestamp"),
        F.struct(F.col("sourceIPAddress").alias("S")).alias("sourceIPAddress"),
        F.struct(F.col("count").cast("string").alias("N")).alias("count"),
        F.struct(F.col("detectedOnTimestamp").cast("string").alias("N")).alias("detectedOnTimestamp"),
        F.struct(F.col("anomalyScore").cast("string").alias("N")).alias("anomalyScore"),
    )
    return table.select("id", "timestamp", F.to_json(item, {"ignoreNullFields": "false"}).alias("item"))
