"""Window assignment, counting and threshold laws on small hand-built streams."""

from __future__ import annotations

import datetime as dt

import pytest

from burstwatch.functions import events as ev
from burstwatch.operators import windows as win
from burstwatch.plans import detect

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "shard_id STRING, seq BIGINT, partition_key STRING, arrival_ts TIMESTAMP, value STRING"


def _raw(spark, events):
    rows = [("s", i, "k", T0 + dt.timedelta(seconds=s), f'{{"detail":{{"sourceIPAddress":"{ip}"}}}}') for i, (s, ip) in enumerate(events)]
    return spark.createDataFrame(rows, SCHEMA)


def test_threshold_edges(spark):
    events = [(1, "a")] * 49 + [(31, "b")] * 50 + [(61, "c")] * 51
    got = {r.source_ip: (r.hits, r.score) for r in detect.detect_anomalies(_raw(spark, events)).collect()}
    assert got == {"a": (49, 0), "b": (50, 0), "c": (51, 1)}


def test_sql_threshold_edges(spark):
    rows = [("s", i, T0 + dt.timedelta(seconds=1), f'{{"sourceIPAddress":"{ip}","awsRegion":null}}')
            for i, ip in enumerate(["x"] * 10 + ["y"] * 11)]
    flat = spark.createDataFrame(rows, "shard_id STRING, seq BIGINT, arrival_ts TIMESTAMP, value STRING")
    got = {r.source_ip: (r.total, r.score) for r in detect.detect_anomalies_sql(spark, flat).collect()}
    assert got == {"y": (11, 1)}
    assert {r.sourceIPAddress for r in detect.sql_over_events(spark, flat).collect()} == {"y"}


def test_window_boundary_split(spark):
    events = [(29.999, "a")] * 30 + [(30, "a")] * 30
    got = sorted((r.window_start.second, r.hits, r.score) for r in detect.detect_anomalies(_raw(spark, events)).collect())
    assert got == [(0, 30, 0), (30, 30, 0)]


def test_identical_repeats_count(spark):
    rows = [("s", 1, "k", T0, '{"detail":{"sourceIPAddress":"a"}}')] * 51
    got = detect.detect_anomalies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.hits, r.score) for r in got] == [(51, 1)]


def test_empty_input_keeps_schema(spark):
    out = detect.detect_anomalies(spark.createDataFrame([], SCHEMA))
    assert out.count() == 0
    assert out.columns == ["window_start", "window_end", "source_ip", "hits", "score"]


@pytest.mark.parametrize("length,slide", [(30, 10), (30, 30), (60, 20)])
def test_sliding_law(spark, mid_dir, length, slide):
    from burstwatch.sources.tables import read_table

    valid = ev.extract_source_ip(read_table(spark, mid_dir, "audit_stream"))
    counts = win.count_per_window(valid, length, slide)
    total = counts.agg({"hits": "sum"}).first()[0]
    assert total == valid.count() * (length // slide)
    if length == slide:
        tumbling = {tuple(r) for r in win.count_by_ip_window(valid, length).collect()}
        assert {tuple(r) for r in counts.collect()} == tumbling


def test_raising_threshold_never_adds_flags(spark, mid_dir):
    from burstwatch.sources.tables import read_table

    counts = win.count_by_ip_window(ev.extract_source_ip(read_table(spark, mid_dir, "audit_stream")))
    low = {(r.window_start, r.source_ip): r.score for r in win.score_threshold(counts, 10).collect()}
    high = {(r.window_start, r.source_ip): r.score for r in win.score_threshold(counts, 50).collect()}
    assert all(high[k] <= low[k] for k in low)
