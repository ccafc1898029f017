"""Parsing and validity rules for raw audit records, against a brute-force Python version."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

from burstwatch.functions import events as ev
from burstwatch.plans import detect
from burstwatch.sources.tables import read_table
from tests.brute_force import classify

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up raw records covering every odd shape the parser has to handle.
ODD_VALUES = [
    '{"detail":{"sourceIPAddress":"a"}}',
    '{"detail":{"sourceIPAddress":null}}',
    '{"detail":{}}',
    '{"detail":null}',
    '{"sourceIPAddress":"a"}',
    '{"detail":{"sourceipaddress":"a"}}',
    '{"detail":{"sourceIPAddress":7}}',
    '{"detail":{"sourceIPAddress":{"x": 1, "y" : [1, 2]}}}',
    '{"detail":{"sourceIPAddress":"a","sourceIPAddress":"b"}}',
    '{"detail":{"sourceIPAddress":"a","sourceIPAddress":null}}',
    '{"detail":',
    "",
    "   ",
    "null",
    '[{"detail":{"sourceIPAddress":"a"}}]',
    "{'detail':{'sourceIPAddress':'a'}}",
    '{"detail":{"sourceIPAddress":"a"}} x',
    '{"detail":"str"}',
    '{"detail":{"readOnly":"yes","userIdentity":5,"sourceIPAddress":" 10.0.0.1"}}',
    '{"detail":{"sourceIPAddress":"FD00::1"}}',
    '{"a":NaN,"detail":{"sourceIPAddress":"a"}}',
    '{"detail":{"sourceIPAddress":"é ünïcode"}}',
    "42",
]


@pytest.fixture(scope="module")
def odd_raw(spark):
    rows = [("s0", i, "k", T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(ODD_VALUES)]
    return spark.createDataFrame(rows, "shard_id STRING, seq BIGINT, partition_key STRING, arrival_ts TIMESTAMP, value STRING")


def test_classification_matches_brute_force(odd_raw):
    got = {r.seq: (r.reject_reason, r.source_ip) for r in ev.filter_valid_events(odd_raw).collect()}
    want = {i: classify(v) for i, v in enumerate(ODD_VALUES)}
    assert got == want


def test_valid_plus_rejected_equals_input(odd_raw):
    classified = ev.classify_events(odd_raw)
    valid, rejected = ev.split_valid_and_rejected(classified)
    assert valid.count() + rejected.count() == odd_raw.count()


def test_fail_mode_raises(odd_raw):
    with pytest.raises(Exception):
        ev.filter_valid_events(odd_raw, on_error="fail").collect()


def test_keys_are_exact_text(odd_raw):
    ips = {r.source_ip for r in ev.extract_source_ip(odd_raw).collect()}
    assert " 10.0.0.1" in ips and "FD00::1" in ips and "7" in ips and '{"x":1,"y":[1,2]}' in ips
    assert "b" in ips


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_detector_matches_brute_force_on_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {
        (r.window_start.replace(tzinfo=dt.timezone.utc).timestamp(), r.source_ip): (r.hits, r.score)
        for r in detect.run_detect_anomalies(spark, tables).collect()
    }
    want = collections.Counter()
    for row in pq.read_table(f"{tables}/audit_stream.parquet").to_pylist():
        reason, ip = classify(row["value"])
        if reason is None:
            want[(row["arrival_ts"].timestamp() // 30 * 30, ip)] += 1
    assert got == {k: (n, int(n > 50)) for k, n in want.items()}


def test_flat_events(spark, odd_dir):
    flat = read_table(spark, odd_dir, "flat_audit_stream")
    got = collections.Counter((r.source_ip, r.aws_region) for r in ev.project_ip_region(flat).collect())
    want = collections.Counter()
    for row in pq.read_table(f"{odd_dir}/flat_audit_stream.parquet").to_pylist():
        from tests.brute_force import as_text, parse_object

        obj = parse_object(row["value"])
        if obj is not None and obj.get("sourceIPAddress") is not None:
            want[(as_text(obj["sourceIPAddress"]), as_text(obj.get("awsRegion")))] += 1
    assert got == want


def test_narrow_parse_keeps_detector_plan_lean(spark, small_dir):
    plan = detect.run_detect_anomalies(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<arrival_ts:timestamp,value:string>" in plan


def test_backfill_filter_reaches_scan(spark, small_dir):
    from burstwatch.plans import anomaly_table as at

    raw = read_table(spark, small_dir, "audit_stream")
    rows = at.backfill_detections(raw, at.BACKFILL_FROM, at.BACKFILL_TO)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(arrival_ts), GreaterThanOrEqual(arrival_ts" in plan
    starts = [r.timestamp - 30 for r in rows.collect()]
    lo, hi = at.BACKFILL_FROM.timestamp(), at.BACKFILL_TO.timestamp()
    assert starts and all(lo <= s < hi for s in starts)


def test_full_event_parse(spark, small_dir):
    raw = read_table(spark, small_dir, "audit_stream")
    parsed = ev.parse_events(raw)
    rows = parsed.select("value", "event").collect()
    from tests.brute_force import parse_object

    for r in rows:
        obj = parse_object(r.value)
        assert (r.event is None) == (obj is None)
        if obj is None or not isinstance(obj.get("detail"), dict):
            continue
        d = obj["detail"]
        assert r.event.detail.eventName == d.get("eventName")
        res = d.get("resources")
        if isinstance(res, list) and all(isinstance(x, dict) for x in res):
            assert [x.ARN for x in r.event.detail.resources] == [x.get("ARN") for x in res]
        rp = d.get("requestParameters")
        if isinstance(rp, dict) and all(isinstance(v, str) for v in rp.values()):
            assert dict(r.event.detail.requestParameters or {}) == rp


def test_access_key_must_be_a_json_string(spark):
    # Made-up identities: string, number, object, null and a repeated key.
    values = [
        '{"detail":{"sourceIPAddress":"a","userIdentity":{"accessKeyId":"AKEXAMPLE1"}}}',
        '{"detail":{"sourceIPAddress":"a","userIdentity":{"accessKeyId":12345}}}',
        '{"detail":{"sourceIPAddress":"a","userIdentity":{"accessKeyId":{"k":1}}}}',
        '{"detail":{"sourceIPAddress":"a","userIdentity":{"accessKeyId":null}}}',
        '{"detail":{"sourceIPAddress":"a","userIdentity":{"accessKeyId":"x","accessKeyId":"AKEXAMPLE2"}}}',
        '{"detail":{"sourceIPAddress":"a","userIdentity":"not an object"}}',
    ]
    rows = [("s", i, "k", T0, v) for i, v in enumerate(values)]
    raw = spark.createDataFrame(rows, "shard_id STRING, seq BIGINT, partition_key STRING, arrival_ts TIMESTAMP, value STRING")
    got = {r.seq: r.access_key_id for r in ev.access_key_events(raw).collect()}
    assert got == {0: "AKEXAMPLE1", 1: None, 2: None, 3: None, 4: "AKEXAMPLE2", 5: None}
