"""Single bad records, late corrections and connectors; all records here are made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
import json
import tempfile

import pytest

from burstwatch import schemas
from burstwatch.functions import events, records
from burstwatch.operators import profiles
from burstwatch.plans import end_to_end, review
from burstwatch.streaming import persist

NOW = dt.datetime(2024, 3, 4, 12, 0, 0)


def _element(count, ip="10.0.0.1", end=""):
    payload = {"ID": "a", "EVENTTIMESTAMP": 5, "SOURCEIPADDRESS": ip, "OCCURRENCE": count, "SCORE": 0}
    return {"kinesis": {"partitionKey": "p", "sequenceNumber": "1", "data": base64.b64encode(json.dumps(payload).encode()).decode() + end}}


def test_odd_elements_leave_their_neighbours_alone(spark):
    body = json.dumps({"Records": [_element(1), 7, "x", [1], None, _element(2, end="\n"), _element("52\n"), _element("52")]})
    rows = spark.createDataFrame([(1, NOW, body)], schemas.ANOMALY_DELIVERIES)
    got = {r.position: (r.parse_error, r.OCCURRENCE) for r in records.read_delivered_records(rows).collect()}
    bad = (records.BAD_BASE64, None)
    assert got == {0: (None, 1), 1: bad, 2: bad, 3: bad, 4: bad, 5: bad, 6: (records.BAD_FIELD, None), 7: (None, 52)}


def test_failing_on_rejects_needs_no_column_read(spark):
    raw = spark.createDataFrame([("s", 1, "k", NOW, "{oops")], schemas.AUDIT_STREAM)
    assert events.filter_valid_events(raw).count() == 1
    with pytest.raises(Exception, match="rejected audit record"):
        events.filter_valid_events(raw, on_error="fail").count()


def test_verdicts_lose_all_white_space_around_them(spark):
    rows = [(1, "a", NOW, "\tMalicious\n", NOW, None)]
    assert review.latest_verdicts(spark.createDataFrame(rows, schemas.TABLE_SCHEMAS["analyst_verdicts"])).first().verdict == "malicious"


def test_latest_delivery_wins_whatever_arrives_first(spark):
    base = tempfile.mkdtemp(prefix="burstwatch-tests-")
    later, earlier = NOW + dt.timedelta(microseconds=5), NOW
    for at, count in ((later, 9), (earlier, 3)):  # the same second, so the same key
        body = json.dumps({"Records": [_element(count)]})
        spark.createDataFrame([(1, at, body)], schemas.ANOMALY_DELIVERIES).write.mode("append").parquet(f"{base}/in")
        persist.start_persist_stream(spark, f"{base}/in", f"{base}/table", f"{base}/bad", f"{base}/state", drain=True).awaitTermination()
    assert [r["count"] for r in persist.read_anomaly_table(spark, f"{base}/table").collect()] == [9]


def test_a_corrected_rerun_replaces_the_stored_count(spark):
    base = tempfile.mkdtemp(prefix="burstwatch-tests-")
    value = json.dumps({"detail": {"sourceIPAddress": "10.0.0.1"}})
    for n in (5, 3):
        raw = spark.createDataFrame([("s", i, "k", NOW, value) for i in range(n)], schemas.AUDIT_STREAM)
        table = end_to_end.end_to_end_detection(spark, raw, f"{base}/stream", f"{base}/table", f"{base}/bad{n}")
        assert [r["count"] for r in table.collect()] == [n]


def test_only_events_of_flagged_groups_are_ranked(spark):
    rows = [("s", i, NOW, "a" if i % 3 else "b", f"v{i}") for i in range(12)]
    valid = spark.createDataFrame(rows, "shard_id string, seq long, arrival_ts timestamp, source_ip string, value string")
    sample = profiles.sample_events_per_flagged_window(valid, threshold=5, per_group=3)
    assert sorted(r.seq for r in sample.collect()) == [1, 2, 4]
    plan = sample._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("LeftSemi")
