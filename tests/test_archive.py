"""The schema report and the pseudonymised archive, on stored rows and on odd ones made up here."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from burstwatch.functions.events import parse_events
from burstwatch.plans import archive
from burstwatch.sources.tables import read_table
from tests import brute_force

# Made-up events with names that differ in case, odd keys, mixed arrays, exact numbers and half a surrogate pair.
ODD = [
    '{"a": {"A": 1, "": {"x": null}}, "a.b": [1, "x", [true, {"k": 1.50}], {"k": {}}], "": {"y": 2}}',
    '{"account": 12, "account": 1.0e400, "Detail": {"ARN": ["u", {"n": 7, "t": true, "z": null}], "arn2": "u"}} tail',
    "{'a': 1}", '{"a": NaN}', "[1]", "", None, '{"a": 1', '{"userName": "\\ud800", "other": "\\ud800 12345678901234567890.10"}',
]
TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def _raw(spark, request, folder):
    if folder:
        return read_table(spark, request.getfixturevalue(folder), "audit_stream")
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(ODD * 2)], "seq bigint, value string")
    return rows.select(F.lit("s").alias("shard_id"), "seq", F.timestamp_seconds("seq").alias("arrival_ts"), "value", F.lit(1).alias("at"))


def _fields(value, path=()):
    """(path, type) of everything below a value, by recursion."""
    items = value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else []
    for key, item in items:
        inner = (*path[:-1], path[-1] + "[]") if isinstance(value, list) else (*path, key)
        yield ".".join(inner), TYPES[type(item)]
        yield from _fields(item, inner)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir", None])
def test_schema_report(spark, request, folder):
    raw, seen = _raw(spark, request, folder), defaultdict(list)
    for r in raw.collect():
        for field in set(_fields(brute_force.parse_object(r.value) or {})):
            seen[field].append(r.arrival_ts)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in archive.event_schema_report(raw, "t").collect()}
    assert found == {("t", *field): (len(at), min(at), max(at)) for field, at in seen.items()}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir", None])
def test_pseudonyms(spark, request, folder):
    raw, originals = _raw(spark, request, folder), {}

    def compare(old, new, hide=False):
        if isinstance(old, dict):
            assert isinstance(new, dict) and list(old) == list(new)
            for key in old:
                compare(old[key], new[key], hide or key.lower() in archive.IDENTIFYING_FIELDS)
        elif isinstance(old, list):
            assert len(old) == len(new)
            for one, two in zip(old, new, strict=True):
                compare(one, two, hide)
        elif hide and isinstance(old, str):
            assert type(new) is str and new != old and originals.setdefault(new, str(old)) == old
        else:
            assert (old, type(old)) == (new, type(new))

    rows = archive.pseudonymise_archive(raw, b"made up").collect()
    assert [tuple(r) for r in rows] == [tuple(r) for r in archive.pseudonymise_archive(raw, b"made up").collect()]
    given = defaultdict(list)
    for r in raw.orderBy("shard_id", "seq").collect():
        if brute_force.parse_object(r.value) is not None:
            given[r.shard_id, r.seq, r.arrival_ts].append(r.value)
    assert len(rows) == sum(map(len, given.values())) > 0
    for r in rows:
        compare(archive.json_object(given[r.shard_id, r.seq, r.arrival_ts].pop()), archive.json_object(r.value))
    assert len(set(originals.values())) == len(originals)
    other = archive.pseudonymise_archive(raw, b"another").collect()
    assert not any(name in r.value for r in other[:50] for name in originals)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_both_parsers_agree_on_what_is_an_event(spark, request, folder):
    rows = parse_events(_raw(spark, request, folder)).select("value", F.col("event").isNotNull().alias("usable")).collect()
    assert all((archive.json_object(r.value) is not None) == r.usable for r in rows)


def test_an_empty_secret_is_refused(spark, request):
    with pytest.raises(ValueError, match="secret"):
        archive.pseudonymise_archive(_raw(spark, request, None), b"")


def test_numbers_stay_as_written():
    event = '{"n":[1.50,12345678901234567890,1e400],"account":[12,"12",true]}'
    written = archive.pseudonymised(archive.json_object(event), b"made up")
    assert '"n":[1.50,12345678901234567890,1e400]' in written
    first, second, third = json.loads(written)["account"]
    assert first == second and third is True
