"""Reports and baselines against brute-force Python versions on real tables."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest
from burstwatch.operators import profiles, sketches
from burstwatch.plans import reports, review
from burstwatch.sources.tables import read_table
from tests.brute_force import classify


def _valid_rows(folder):
    out = []
    for row in pq.read_table(f"{folder}/audit_stream.parquet").to_pylist():
        reason, ip = classify(row["value"])
        if reason is None:
            out.append((row["arrival_ts"].timestamp(), ip))
    return out


@pytest.fixture(scope="module")
def valid_mid(mid_dir):
    return _valid_rows(mid_dir)


def _ts(x):
    return x.replace(tzinfo=dt.timezone.utc).timestamp()


def test_top_talkers(spark, mid_dir, valid_mid):
    per = collections.Counter((int(t // 3600) * 3600, ip) for t, ip in valid_mid)
    by_hour = collections.defaultdict(list)
    for (h, ip), n in per.items():
        by_hour[h].append((-n, ip.encode("utf-8"), ip, n))
    want = {(h, i + 1): (x[2], x[3]) for h, lst in by_hour.items() for i, x in enumerate(sorted(lst)[:10])}
    got = {(_ts(r.hour_start), r.rank): (r.source_ip, r.hits) for r in reports.run_top_talkers_per_hour(spark, mid_dir).collect()}
    assert got == want


def test_sessions(spark, mid_dir, valid_mid):
    by_ip = collections.defaultdict(list)
    for t, ip in valid_mid:
        by_ip[ip].append(t)
    want = set()
    for ip, ts in by_ip.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev < 300:
                n += 1
            else:
                want.add((ip, round(start, 6), n))
                start, n = t, 1
            prev = t
        want.add((ip, round(start, 6), n))
    got = {(r.source_ip, round(_ts(r.session_start), 6), r.events) for r in reports.run_stream_sessionize_ips(spark, mid_dir).collect()}
    assert got == want


def test_threshold_sweep_monotone(spark, mid_dir):
    rows = sorted(reports.run_threshold_sweep(spark, mid_dir).collect())
    assert [r.threshold for r in rows] == list(profiles.SWEEP_THRESHOLDS)
    for a, b in zip(rows, rows[1:]):
        assert a.flagged_groups >= b.flagged_groups and a.flagged_ips >= b.flagged_ips and a.flagged_events >= b.flagged_events


def test_burst_episodes(spark, data_root):
    folder = f"{data_root}/sf0.1"
    groups = collections.Counter((int(t // 30) * 30, ip) for t, ip in _valid_rows(folder))
    flagged = collections.defaultdict(list)
    for (w, ip), n in groups.items():
        if n > 50:
            flagged[ip].append((w, n))
    want = set()
    for ip, ws in flagged.items():
        ws.sort()
        cur = [ws[0]]
        for w, n in ws[1:]:
            if w - cur[-1][0] == 30:
                cur.append((w, n))
            else:
                want.add((ip, cur[0][0], cur[-1][0] + 30, len(cur), sum(x[1] for x in cur)))
                cur = [(w, n)]
        want.add((ip, cur[0][0], cur[-1][0] + 30, len(cur), sum(x[1] for x in cur)))
    got = {(r.source_ip, _ts(r.episode_start), _ts(r.episode_end), r.windows, r.hits)
           for r in reports.run_burst_episodes(spark, folder).collect()}
    assert got == want


def test_heavy_hitters_and_quantiles(spark, mid_dir, valid_mid):
    n = len(valid_mid)
    counts = collections.Counter(ip for _, ip in valid_mid)
    got = {r.source_ip: r.est_hits for r in reports.run_approx_heavy_hitters(spark, mid_dir).collect()}
    assert {ip for ip, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[ip] >= 0.005 * n and abs(c - counts[ip]) <= 0.005 * n for ip, c in got.items())
    q = reports.run_approx_hits_quantiles(spark, mid_dir).collect()
    assert all(r.windows >= 20 and r.p50 <= r.p90 <= r.p99 for r in q)
    assert sketches.QUANTILE_ACCURACY >= 100


def test_reject_report_totals(spark, mid_dir):
    rows = reports.run_reject_report(spark, mid_dir).collect()
    raw = pq.read_table(f"{mid_dir}/audit_stream.parquet").to_pylist()
    want = collections.Counter(classify(r["value"])[0] for r in raw)
    got = collections.Counter()
    for r in rows:
        got[r.reject_reason] += r.rejected
    assert got == {k: v for k, v in want.items() if k is not None}


def test_latest_verdicts_and_agreement(spark, data_root):
    folder = f"{data_root}/sf0.1"
    latest = review.run_latest_verdicts(spark, folder).collect()
    assert all(r.verdict in review.VERDICTS for r in latest)
    keys = [(r.source_ip, r.window_start) for r in latest]
    assert len(keys) == len(set(keys))
    agreement = review.run_detector_agreement(spark, folder).collect()
    assert sum(r.pairs for r in agreement) == sum(1 for r in latest if r.verdict != "unsure")


def test_sample_events_per_flagged_window(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = pq.read_table(f"{folder}/audit_stream.parquet").to_pylist()
    groups = collections.defaultdict(list)
    for r in rows:
        reason, ip = classify(r["value"])
        if reason is None:
            groups[(r["arrival_ts"].timestamp() // 30 * 30, ip)].append((r["seq"], r["value"]))
    flagged = {k: v for k, v in groups.items() if len(v) > 50}
    got = collections.defaultdict(list)
    for r in reports.run_sample_events_per_flagged_window(spark, folder).collect():
        got[(_ts(r.window_start), r.source_ip)].append((r.seq, r.value))
    assert set(got) == set(flagged)
    for k, picked in got.items():
        assert len(picked) == min(5, len(flagged[k]))
        pool = collections.Counter(flagged[k])
        pool.subtract(collections.Counter(picked))
        assert min(pool.values()) >= 0


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    for df in (reports.run_top_talkers_per_hour(spark, small_dir), reports.run_sample_events_per_flagged_window(spark, small_dir)):
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("WindowGroupLimit") >= 2
