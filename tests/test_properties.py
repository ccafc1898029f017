"""Property tests on generated inputs: counts, splits and record round trips."""

from __future__ import annotations

import collections
import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from burstwatch.functions import events as ev
from burstwatch.functions import records as rec
from burstwatch.plans import detect
from tests.brute_force import classify

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "shard_id STRING, seq BIGINT, partition_key STRING, arrival_ts TIMESTAMP, value STRING"

# Made-up address texts, including awkward ones: spaces, case, unicode, quotes.
addresses = st.sampled_from(["10.0.0.1", " 10.0.0.1", "FD00::1", "fd00::1", "é", 'a"b', "x\\y", "198.51.100.23"])
ip_values = st.one_of(
    addresses.map(json.dumps),
    st.integers(min_value=0, max_value=2**40).map(str),
    st.just("null"),
    st.just('{"v4": "10.0.0.9"}'),
)
raw_values = st.one_of(
    ip_values.map(lambda v: '{"detail": {"sourceIPAddress": ' + v + "}}"),
    ip_values.map(lambda v: '{"detail": {"sourceIPAddress": ' + v + "}} trailing"),
    st.sampled_from(["", "{", "[1]", "{'detail': {}}", '{"detail": null}', '{"detail": "x"}']),
)
events = st.lists(st.tuples(st.integers(min_value=0, max_value=300), raw_values), max_size=60)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _raw(spark, items):
    rows = [("s", i, "k", T0 + dt.timedelta(seconds=s), v) for i, (s, v) in enumerate(items)]
    return spark.createDataFrame(rows, SCHEMA)


@SETTINGS
@given(items=events)
def test_counts_match_and_sum_to_valid_rows(spark, items):
    raw = _raw(spark, items)
    got = {(r.window_start.second + 60 * r.window_start.minute, r.source_ip): r.hits for r in detect.detect_anomalies(raw).collect()}
    want = collections.Counter()
    for s, v in items:
        reason, ip = classify(v)
        if reason is None:
            want[(s // 30 * 30, ip)] += 1
    assert got == dict(want)
    valid, rejected = ev.split_valid_and_rejected(ev.classify_events(raw))
    assert valid.count() + rejected.count() == len(items)
    assert sum(got.values()) == valid.count()


records = st.lists(
    st.tuples(
        st.text(max_size=12),
        st.integers(min_value=0, max_value=2**40),
        st.integers(min_value=1, max_value=10**6),
        st.integers(min_value=0, max_value=1),
    ),
    min_size=1,
    max_size=20,
)


@SETTINGS
@given(items=records)
def test_serialize_then_parse_returns_the_record(spark, items):
    rows = [(f"id-{i}", ts, ip, occ, score) for i, (ip, ts, occ, score) in enumerate(items)]
    df = spark.createDataFrame(rows, "ID STRING, EVENTTIMESTAMP BIGINT, SOURCEIPADDRESS STRING, OCCURRENCE BIGINT, SCORE INT")
    text = df.select(rec.record_json().alias("payload"), F.lit(None).cast("string").alias("decode_error"))
    parsed = rec.parse_anomaly_records(text)
    back = sorted((r.ID, r.EVENTTIMESTAMP, r.SOURCEIPADDRESS, r.OCCURRENCE, r.SCORE, r.parse_error) for r in parsed.collect())
    assert back == sorted(r + (None,) for r in rows)
