"""Parsing raw audit records and deciding which ones the detectors may use.

A raw record is usable when its text is exactly one JSON object: double quotes
only, text after the object ignored, a repeated key keeping its last value. The
grouping key is read with case-sensitive names and kept as exact text; numbers
and objects become their compact JSON text. Parsing runs inside the JVM through
``from_json``; nothing here calls Python per row.

Rows that cannot be used are never dropped silently: :func:`classify_events`
gives each one a ``reject_reason`` so that jobs can route them to a quarantine
output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burstwatch import schemas

MALFORMED = "malformed"
MISSING_IP = "missing_ip"

# Strict JSON: no single quotes, no NaN or Infinity, no unquoted names.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "columnNameOfCorruptRecord": schemas.CORRUPT_COLUMN,
}

# A one-field schema whose only leaf is text: parsing with it fails exactly when
# the input is not a JSON object, whatever the object holds.
_OBJECT_PROBE_SCHEMA = T.StructType(
    [T.StructField("\u0000probe", T.StringType()), T.StructField(schemas.CORRUPT_COLUMN, T.StringType())]
)


def json_string(value: Column) -> Column:
    """The text of a variant that holds a JSON string; null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def with_parsed_json(
    df: DataFrame, text: Column, schema: T.StructType, parsed_name: str = "_parsed", flag_name: str = "_is_object"
) -> DataFrame:
    """Parse ``text`` with ``schema`` into ``parsed_name`` and add the boolean ``flag_name``.

    ``parsed_name`` holds the fields that could be read (a field whose JSON type
    does not match the schema is null). ``flag_name`` is true when the text is
    one JSON object. The second, schema-free parse only runs for the rare
    records whose first parse reported a problem.
    """
    parsed_expr = F.from_json(text, schemas.with_corrupt_column(schema), JSON_OPTIONS)
    # The parse is produced by a one-row ``inline``: Catalyst pushes filters
    # through projections by copying the filtered expression, which would run
    # the JSON parse a second time, but it cannot push them below a generator.
    df = df.select(*[F.col(c) for c in df.columns], F.inline(F.array(F.struct(parsed_expr.alias(parsed_name)))))
    parsed = F.col(parsed_name)
    probe = F.from_json(text, _OBJECT_PROBE_SCHEMA, JSON_OPTIONS)
    is_object = (
        F.when(parsed.isNull(), F.lit(False))
        .when(parsed.getField(schemas.CORRUPT_COLUMN).isNull(), F.lit(True))
        .otherwise(probe.isNotNull() & probe.getField(schemas.CORRUPT_COLUMN).isNull())
    )
    return df.withColumn(flag_name, is_object)


def _path_column(parsed: Column, path: Sequence[str]) -> Column:
    c = parsed
    for name in path:
        c = c.getField(name)
    return c


def classify_events(
    raw: DataFrame,
    schema: T.StructType = schemas.DETECTOR_SCHEMA,
    key_path: Sequence[str] = ("detail", "sourceIPAddress"),
    key_name: str = "source_ip",
    missing_reason: str = MISSING_IP,
    value_col: str = "value",
    keep_event: bool = False,
) -> DataFrame:
    """Add ``key_name`` and ``reject_reason`` to every raw row.

    ``reject_reason`` is ``malformed`` when the text is not one JSON object,
    ``missing_reason`` when the key at ``key_path`` is absent or null, else null.
    The key is null on rejected rows. With ``keep_event`` the parsed struct stays
    available as column ``event`` for jobs that read more fields.
    """
    out = with_parsed_json(raw, F.col(value_col), schema)
    key_from_struct = _path_column(F.col("_parsed"), key_path)
    reason = (
        F.when(~F.col("_is_object"), F.lit(MALFORMED))
        .when(key_from_struct.isNull(), F.lit(missing_reason))
    )
    out = out.withColumn("reject_reason", reason).withColumn(
        key_name, F.when(F.col("reject_reason").isNull(), key_from_struct)
    )
    if keep_event:
        out = out.withColumn("event", F.when(F.col("_is_object"), F.col("_parsed")))
    return out.drop("_parsed", "_is_object")


def parse_events(raw: DataFrame, schema: T.StructType = schemas.EVENT_SCHEMA) -> DataFrame:
    """Turn raw text into the full nested event (null when not a JSON object)."""
    out = with_parsed_json(raw, F.col("value"), schema)
    return out.withColumn(
        "event", F.when(F.col("_is_object"), F.col("_parsed").dropFields(schemas.CORRUPT_COLUMN))
    ).drop("_parsed", "_is_object")


def filter_valid_events(raw: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Every raw row with ``source_ip`` and ``reject_reason``; valid plus rejected equals input.

    With ``on_error="fail"`` the first rejected row fails the job through
    ``raise_error`` instead of being routed aside.
    """
    out = classify_events(raw)
    if on_error == "fail":
        # In a filter, so that it also runs when no column of the result is read.
        error = F.raise_error(F.concat(F.lit("rejected audit record: "), F.col("reject_reason")))
        out = out.where(F.when(F.col("reject_reason").isNotNull(), error.cast("boolean")).otherwise(True))
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return out


def split_valid_and_rejected(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two complementary outputs of :func:`classify_events`: usable rows and rejects."""
    valid = classified.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = classified.where(F.col("reject_reason").isNotNull())
    return valid, rejected


def extract_source_ip(raw: DataFrame) -> DataFrame:
    """One row per valid raw row with its exact-text ``source_ip``; invalid rows give none."""
    valid, _ = split_valid_and_rejected(classify_events(raw))
    return valid


def classify_flat_events(raw: DataFrame) -> DataFrame:
    """Flat events carry ``sourceIPAddress`` and ``awsRegion`` at the top level.

    Adds ``source_ip``, ``aws_region`` and ``reject_reason``; rows in the nested
    shape have no top-level address and are rejected as ``missing_ip``.
    """
    out = with_parsed_json(raw, F.col("value"), schemas.FLAT_EVENT_SCHEMA)
    out = out.withColumn(
        "reject_reason",
        F.when(~F.col("_is_object"), F.lit(MALFORMED)).when(
            F.col("_parsed.sourceIPAddress").isNull(), F.lit(MISSING_IP)
        ),
    )
    ok = F.col("reject_reason").isNull()
    return (
        out.withColumn("source_ip", F.when(ok, F.col("_parsed.sourceIPAddress")))
        .withColumn("aws_region", F.when(ok, F.col("_parsed.awsRegion")))
        .drop("_parsed", "_is_object")
    )


def project_ip_region(raw: DataFrame) -> DataFrame:
    """``source_ip`` and ``aws_region`` of each valid flat event, repeats kept."""
    out = classify_flat_events(raw)
    return out.where(F.col("reject_reason").isNull()).drop("reject_reason")


def json_path_schema(key_path: str) -> tuple[T.StructType, tuple[str, ...]]:
    """Schema that reads one dot-separated path as text, for rule-driven detectors."""
    names = tuple(key_path.split("."))
    if not all(names):
        raise ValueError(f"bad key path {key_path!r}")
    leaf: T.DataType = T.StringType()
    for name in reversed(names[1:]):
        leaf = T.StructType([T.StructField(name, leaf)])
    return T.StructType([T.StructField(names[0], leaf)]), names


def profile_events(raw: DataFrame) -> DataFrame:
    """Valid events with the fields the profiling jobs read, flattened to columns.

    Adds ``source_ip``, ``event_name``, ``account``, ``user_agent``,
    ``read_only`` (true only for a JSON ``true``), ``event_time_text`` and
    ``access_key_id``; rows that are not valid events are dropped.
    """
    valid = classify_events(raw, schemas.PROFILE_SCHEMA, keep_event=True).where(F.col("reject_reason").isNull())
    return valid.select(
        *[c for c in raw.columns if c != "value"],
        "value",
        "source_ip",
        F.col("event.detail.eventName").alias("event_name"),
        F.col("event.account").alias("account"),
        F.col("event.detail.userAgent").alias("user_agent"),
        F.col("event.detail.readOnly").alias("read_only"),
        F.col("event.detail.eventTime").alias("event_time_text"),
        F.col("event.detail.userIdentity.accessKeyId").alias("access_key_id"),
    )


_ACCESS_KEY_ONLY = T.StructType([T.StructField("accessKeyId", T.StringType())])


def access_key_events(raw: DataFrame) -> DataFrame:
    """Valid events whose ``detail.userIdentity.accessKeyId`` is a JSON string, with ``access_key_id``.

    The identity object is read as its compact JSON text and checked with a
    variant parse, so a numeric or object key is left out rather than counted as
    text. An identity with a repeated key (which the variant parse refuses)
    falls back to the last value, as everywhere else.
    """
    valid = classify_events(raw, schemas.ACCESS_KEY_SCHEMA, keep_event=True).where(F.col("reject_reason").isNull())
    ident = F.col("event.detail.userIdentity")
    as_variant = F.try_parse_json(ident)
    key_type = F.schema_of_variant(F.variant_get(as_variant, "$.accessKeyId", "variant"))
    fallback = F.from_json(ident, _ACCESS_KEY_ONLY, JSON_OPTIONS).getField("accessKeyId")
    key = F.when(as_variant.isNull(), fallback).when(
        key_type == F.lit("STRING"), F.variant_get(as_variant, "$.accessKeyId", "string")
    )
    return valid.select(*[c for c in raw.columns], "source_ip", key.alias("access_key_id"))
