"""Jobs over whole events, whatever fields they carry.

Spark's JSON functions need the fields named in advance, so these jobs walk each
event in Python, on Arrow batches. Only narrow results leave a batch.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import os
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.sources.tables import read_table

#: Fields that name a person, an account, an address or a key, in lower case.
IDENTIFYING_FIELDS = frozenset(
    ["sourceipaddress", "account", "accountid", "recipientaccountid", "accesskeyid", "principalid", "arn", "username"]
)
#: Environment variable with the secret behind the pseudonyms.
SECRET_VARIABLE = "BURSTWATCH_PSEUDONYM_SECRET"


class Number(str):
    """A JSON number as it was written."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=_no_constant)


def json_object(text: str | None) -> dict | None:
    """The JSON object that ``text`` starts with, its numbers as written; None if there is none."""
    try:
        found = _DECODER.raw_decode((text or "").lstrip(" \t\r\n"))[0]
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def _json_type(value: object) -> str:
    names = {dict: "object", list: "array", str: "string", Number: "number", bool: "boolean", type(None): "null"}
    return names[type(value)]


def field_types(event: dict) -> set[tuple[str, str]]:
    """Every path inside an event with the JSON types found there; ``[]`` stands for an array's elements."""
    found, waiting = set(), [(None, event)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(key if path is None else f"{path}.{key}", item) for key, item in value.items()]
        else:
            inner = [(f"{path}[]", item) for item in value]
        found.update((name, _json_type(item)) for name, item in inner)
        waiting += [(name, item) for name, item in inner if isinstance(item, (dict, list))]
    return found


def event_schema_report(raw: DataFrame, source_table: str) -> DataFrame:
    """Which fields the events carry: path, JSON type, number of records, first and last arrival.

    A record counts once for each path and type, however many elements match. Field
    names are exact text. Records are added up per Arrow batch before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], list[int]] = {}
            for text, at in zip(batch["value"].to_pylist(), batch["at"].to_pylist(), strict=True):
                for field in field_types(json_object(text) or {}):
                    records, first, last = seen.get(field, (0, at, at))
                    seen[field] = [records + 1, min(first, at), max(last, at)]
            # Half of a surrogate pair, which JSON can escape, has no UTF-8 form.
            paths = [path.encode("utf-8", "replace").decode() for path, _ in seen]
            yield pa.RecordBatch.from_pydict(
                {"path": pa.array(paths, pa.string()), "json_type": pa.array([kind for _, kind in seen], pa.string())}
                | {name: pa.array([v[i] for v in seen.values()], pa.int64()) for i, name in enumerate(["records", "first", "last"])}
            )

    fields = raw.select("value", F.unix_micros("arrival_ts").alias("at")).mapInArrow(
        count, "path string, json_type string, records bigint, first bigint, last bigint"
    )
    return fields.groupBy(F.lit(source_table).alias("source_table"), "path", "json_type").agg(
        F.sum("records").alias("records"),
        F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"),
    )


def pseudonymised(event: object, secret: bytes, hide: bool = False) -> str:
    """``event`` as JSON, with every string and number at or below an identifying field replaced."""
    if isinstance(event, dict):
        items = (f"{json.dumps(k)}:{pseudonymised(v, secret, hide or k.lower() in IDENTIFYING_FIELDS)}" for k, v in event.items())
        return "{" + ",".join(items) + "}"
    if isinstance(event, list):
        return "[" + ",".join(pseudonymised(item, secret, hide) for item in event) + "]"
    if hide and isinstance(event, str):
        return f'"{hmac.new(secret, event.encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest()}"'
    return str(event) if isinstance(event, Number) else json.dumps(event)


def pseudonymise_archive(raw: DataFrame, secret: bytes) -> DataFrame:
    """The raw archive for readers outside, with stable pseudonyms for addresses, identities, accounts and keys.

    A pseudonym is a keyed hash (HMAC-SHA256) of the original text: equal originals
    get equal ones in every field and run, and nobody can compute them without the
    secret. Records that are not a JSON object are left out, since they may name
    people anywhere. The secret travels inside the task's function; it appears
    neither in the query plan nor in the output.
    """
    if not secret:
        raise ValueError("an empty secret would let anyone compute the pseudonyms")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            events = [json_object(text) for text in batch["value"].to_pylist()]
            texts = pa.array([None if event is None else pseudonymised(event, secret) for event in events], pa.string())
            yield batch.set_column(batch.schema.get_field_index("value"), "value", texts).filter(texts.is_valid())

    narrow = raw.select("shard_id", "seq", "arrival_ts", "value")
    return narrow.mapInArrow(replace, narrow.schema)


def run_event_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of both event streams."""
    nested, flat = (event_schema_report(read_table(spark, tables_dir, name), name) for name in ("audit_stream", "flat_audit_stream"))
    return nested.unionByName(flat)


def run_pseudonymise_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw archive with pseudonyms.

    The secret is read from the environment at launch; without one, a new secret is
    drawn, and the pseudonyms only agree within this result.
    """
    secret = os.environ.get(SECRET_VARIABLE, "").encode() or secrets.token_bytes(32)
    return pseudonymise_archive(read_table(spark, tables_dir, "audit_stream"), secret)
