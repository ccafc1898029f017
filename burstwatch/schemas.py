"""Declared schemas for every table and record the library reads or writes.

Nothing is inferred: stored tables are read with these schemas, and JSON text is
parsed with the narrow event schemas below so that Catalyst only materialises the
fields a job needs.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

# ---------------------------------------------------------------------------
# Stored tables
# ---------------------------------------------------------------------------

AUDIT_STREAM = T.StructType(
    [
        T.StructField("shard_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

FLAT_AUDIT_STREAM = T.StructType(
    [
        T.StructField("shard_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

ANOMALY_DELIVERIES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

ANOMALY_TABLE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("sourceIPAddress", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("detectedOnTimestamp", T.LongType()),
        T.StructField("anomalyScore", T.IntegerType()),
    ]
)

ANALYST_VERDICTS = T.StructType(
    [
        T.StructField("verdict_id", T.LongType()),
        T.StructField("source_ip", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

DETECTION_RULES = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("key_path", T.StringType()),
        T.StructField("window_seconds", T.IntegerType()),
        T.StructField("slide_seconds", T.IntegerType()),
        T.StructField("threshold", T.LongType()),
        T.StructField("emit", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)

TABLE_SCHEMAS = {
    "audit_stream": AUDIT_STREAM,
    "flat_audit_stream": FLAT_AUDIT_STREAM,
    "anomaly_deliveries": ANOMALY_DELIVERIES,
    "anomaly_store": ANOMALY_TABLE,
    "analyst_verdicts": ANALYST_VERDICTS,
    "detection_rules": DETECTION_RULES,
}

# ---------------------------------------------------------------------------
# JSON payloads
# ---------------------------------------------------------------------------

def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


_STR = T.StringType()

# The full enveloped audit event. Leaves whose JSON type varies between
# producers are declared STRING: Spark then keeps numbers and objects as their
# compact JSON text instead of failing the record.
USER_IDENTITY = _s(
    ("type", _STR), ("principalId", _STR), ("arn", _STR), ("accountId", _STR),
    ("accessKeyId", _STR), ("userName", _STR), ("invokedBy", _STR), ("creationDate", _STR),
    ("sessionContext", _s(
        ("sessionIssuer", _s(("type", _STR), ("principalId", _STR), ("arn", _STR),
                             ("accountId", _STR), ("userName", _STR))),
        ("attributes", _s(("creationDate", _STR), ("mfaAuthenticated", _STR))),
    )),
)
EVENT_DETAIL = _s(
    ("eventVersion", _STR), ("userIdentity", USER_IDENTITY),
    ("eventTime", _STR), ("eventSource", _STR), ("eventName", _STR), ("awsRegion", _STR),
    ("sourceIPAddress", _STR), ("userAgent", _STR),
    ("requestParameters", T.MapType(_STR, _STR)), ("responseElements", _STR),
    ("additionalEventData", T.MapType(_STR, _STR)),
    ("requestID", _STR), ("eventID", _STR), ("readOnly", T.BooleanType()),
    ("resources", T.ArrayType(_s(("accountId", _STR), ("type", _STR), ("ARN", _STR)))),
    ("eventType", _STR), ("recipientAccountId", _STR),
)
EVENT_SCHEMA = _s(
    ("version", _STR), ("id", _STR), ("detail-type", _STR), ("source", _STR), ("account", _STR),
    ("time", _STR), ("region", _STR), ("resources", T.ArrayType(_STR)), ("detail", EVENT_DETAIL),
)

# What the address detector needs: only the grouping key.
DETECTOR_SCHEMA = _s(("detail", _s(("sourceIPAddress", _STR))))

# What the window profiling jobs need.
PROFILE_SCHEMA = _s(
    ("account", _STR),
    ("detail", _s(
        ("sourceIPAddress", _STR), ("eventName", _STR), ("userAgent", _STR),
        ("readOnly", T.BooleanType()), ("eventTime", _STR),
        ("userIdentity", _s(("accessKeyId", _STR))),
    )),
)

# What the access-key reports need: the identity object as compact JSON text, so
# that the JSON type of its access key can be checked.
ACCESS_KEY_SCHEMA = _s(("detail", _s(("sourceIPAddress", _STR), ("userIdentity", _STR))))

# Variants keep the JSON type, for jobs that only accept JSON strings.
_ANY = T.VariantType()
ACCESS_KEY_ACTIVITY_SCHEMA = _s(
    ("account", _STR),
    ("detail", _s(("sourceIPAddress", _STR), ("readOnly", T.BooleanType()), ("userIdentity", _s(("accessKeyId", _ANY))))),
)
ACTION_SCHEMA = _s(("detail", _s(("eventSource", _ANY), ("eventName", _ANY), ("userIdentity", _s(("arn", _ANY))))))
STEP_SCHEMA = _s(("detail", _s(("eventTime", _ANY), ("eventName", _ANY), ("userIdentity", _s(("arn", _ANY))))))
ACCOUNT_SCHEMA = _s(("account", _ANY))
ADDRESS_USE_SCHEMA = _s(("detail", _s(("sourceIPAddress", _STR), ("userIdentity", _s(("arn", _ANY))))))
# Resources are read as one JSON text each, so that an odd one leaves its neighbours alone.
RESOURCE_ACCESS_SCHEMA = _s(
    ("detail", _s(("resources", T.ArrayType(_STR)), ("readOnly", T.BooleanType()), ("userIdentity", _s(("arn", _ANY))))),
)
RESOURCE_SCHEMA = _s(("ARN", _ANY))

# What the analyst table needs.
FLAT_TABLE_SCHEMA = _s(
    ("account", _STR),
    ("detail", _s(
        ("eventID", _STR), ("eventTime", _STR), ("eventSource", _STR), ("eventName", _STR),
        ("awsRegion", _STR), ("sourceIPAddress", _STR), ("userAgent", _STR),
        ("readOnly", T.BooleanType()),
        ("userIdentity", _s(("type", _STR), ("arn", _STR), ("accessKeyId", _STR))),
    )),
)

FLAT_EVENT_SCHEMA = _s(("sourceIPAddress", _STR), ("awsRegion", _STR))

# Published anomaly record, with the numbers read as text so that both JSON
# integers and digit strings can be validated.
ANOMALY_RECORD_TEXT_SCHEMA = _s(
    ("ID", _STR), ("EVENTTIMESTAMP", _STR), ("SOURCEIPADDRESS", _STR), ("OCCURRENCE", _STR), ("SCORE", _STR)
)

# The numeric fields again, typed: a JSON integer fills them, anything else leaves them null.
ANOMALY_RECORD_NUMBERS_SCHEMA = _s(
    ("EVENTTIMESTAMP", T.LongType()), ("OCCURRENCE", T.LongType()), ("SCORE", T.LongType())
)

DELIVERY_ENVELOPE_SCHEMA = _s(("Records", T.ArrayType(_STR)))
DELIVERED_RECORD_SCHEMA = _s(
    ("kinesis", _s(("partitionKey", _STR), ("sequenceNumber", _STR), ("data", _STR), ("approximateArrivalTimestamp", _STR))),
    ("eventID", _STR),
)

# Output of the address detector, and the same without the score.
SCORED_WINDOW = _s(
    ("window_start", T.TimestampType()), ("window_end", T.TimestampType()), ("source_ip", _STR),
    ("hits", T.LongType()), ("score", T.IntegerType()),
)
WINDOW_COUNT = _s(*[(f.name, f.dataType) for f in SCORED_WINDOW.fields[:4]])


def with_corrupt_column(schema: T.StructType) -> T.StructType:
    """Return ``schema`` plus the string column that receives unparsable text."""
    if CORRUPT_COLUMN in schema.fieldNames():
        return schema
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
