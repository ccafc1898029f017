"""Report jobs against one-row-at-a-time Python versions over the sf0.01 and odd tables."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import statistics

import pyarrow.parquet as pq
import pytest

from burstwatch.plans import anomaly_table as at
from burstwatch.plans import detect, reports, review
from tests.brute_force import as_text, decode, event_fields, parse_object

FOLDERS = ["mid_dir", "odd_dir"]


def _ts(x):
    return x.replace(tzinfo=dt.timezone.utc).timestamp() if x.tzinfo is None else x.timestamp()


def _events(folder):
    out = []
    for row in pq.read_table(f"{folder}/audit_stream.parquet").to_pylist():
        f = event_fields(row["value"])
        if f is not None:
            f["t"] = row["arrival_ts"].timestamp()
            f["seq"] = row["seq"]
            f["shard_id"] = row["shard_id"]
            out.append(f)
    return out


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    folder = request.getfixturevalue(request.param)
    return folder, _events(folder)


def test_ip_window_profile(spark, case):
    folder, events = case
    per_ip = collections.defaultdict(list)
    for e in events:
        per_ip[e["source_ip"]].append(e)
    want = {}
    for ip, es in per_ip.items():
        windows = collections.Counter(int(e["t"] // 30) for e in es)
        want[ip] = (len(es), len(windows), max(windows.values()), sum(1 for n in windows.values() if n > 50),
                    round(min(e["t"] for e in es), 6), round(max(e["t"] for e in es), 6))
    got = {r.source_ip: (r.total_hits, r.active_windows, r.max_window_hits, r.flagged_windows,
                         round(_ts(r.first_seen), 6), round(_ts(r.last_seen), 6))
           for r in reports.run_ip_window_profile(spark, folder).collect()}
    assert got == want


def test_first_seen_ips(spark, case):
    folder, events = case

    def day(t):
        return dt.datetime.fromtimestamp(t, dt.timezone.utc).date()

    active = collections.defaultdict(set)
    first = {}
    for e in events:
        active[day(e["t"])].add(e["source_ip"])
        first[e["source_ip"]] = min(first.get(e["source_ip"], e["t"]), e["t"])
    new = collections.Counter(day(t) for t in first.values())
    want = {d: (len(ips), new.get(d, 0)) for d, ips in active.items()}
    got = {r.day: (r.active_ips, r.new_ips) for r in reports.run_first_seen_ips(spark, folder).collect()}
    assert got == want


def test_distinct_ips_per_access_key(spark, case):
    folder, events = case
    groups = collections.defaultdict(list)
    for e in events:
        if e["access_key_id"] is not None:
            groups[(e["access_key_id"], int(e["t"] // 3600) * 3600)].append(e["source_ip"])
    want = {k: (len(v), len(set(v))) for k, v in groups.items()}
    got = {(r.access_key_id, _ts(r.hour_start)): (r.events, r.distinct_ips)
           for r in reports.run_distinct_ips_per_access_key(spark, folder).collect()}
    assert got == want
    approx = reports.run_approx_distinct_ips_per_access_key(spark, folder).collect()
    exact = collections.defaultdict(set)
    for e in events:
        if e["access_key_id"] is not None:
            exact[(e["access_key_id"], dt.datetime.fromtimestamp(e["t"], dt.timezone.utc).date())].add(e["source_ip"])
    assert len(approx) == len(exact)
    errors = [abs(r.distinct_ips - len(exact[(r.access_key_id, r.day)])) / len(exact[(r.access_key_id, r.day)]) for r in approx]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_window_features(spark, case):
    folder, events = case
    groups = collections.defaultdict(list)
    for e in events:
        groups[(int(e["t"] // 30) * 30, e["source_ip"])].append(e)
    want = {}
    for k, es in groups.items():
        def distinct(field, es=es):
            return len({e[field] for e in es if e[field] is not None})

        want[k] = (len(es), distinct("event_name"), distinct("account"), distinct("user_agent"),
                   sum(e["read_only"] for e in es) / len(es))
    got = {(_ts(r.window_start), r.source_ip): (r.hits, r.distinct_event_names, r.distinct_accounts,
                                                r.distinct_user_agents, r.read_only_share)
           for r in reports.run_window_features(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][:4] == v[:4] and math.isclose(got[k][4], v[4])


def test_flagged_window_event_breakdown(spark, data_root):
    folder = f"{data_root}/sf0.1"
    events = _events(folder)
    groups = collections.defaultdict(list)
    for e in events:
        groups[(int(e["t"] // 30) * 30, e["source_ip"])].append(e["event_name"])
    want = {}
    for (w, ip), names in groups.items():
        if len(names) > 50:
            for name, n in collections.Counter(names).items():
                want[(w, ip, name)] = n
    got = {(_ts(r.window_start), r.source_ip, r.event_name): r.events
           for r in reports.run_flagged_window_event_breakdown(spark, folder).collect()}
    assert got == want and want


def test_ip_baseline_zscore(spark, case):
    folder, events = case
    per_ip = collections.defaultdict(collections.Counter)
    for e in events:
        per_ip[e["source_ip"]][int(e["t"] // 30) * 30] += 1
    want = {}
    for ip, windows in per_ip.items():
        if len(windows) < 10:
            continue
        hits = list(windows.values())
        mean, std = statistics.fmean(hits), statistics.pstdev(hits)
        if std > 0:
            for w, h in windows.items():
                z = (h - mean) / std
                if z > 3:
                    want[(w, ip)] = z
    got = {(_ts(r.window_start), r.source_ip): r.z for r in reports.run_ip_baseline_zscore(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_arrival_lag_report(spark, case):
    folder, events = case
    per_hour = collections.defaultdict(list)
    for e in events:
        if e["event_time"] is None:
            continue
        try:
            et = dt.datetime.fromisoformat(e["event_time"].replace("Z", "+00:00"))
        except ValueError:
            continue
        if et.tzinfo is None:
            continue
        per_hour[int(e["t"] // 3600) * 3600].append(e["t"] - et.timestamp())
    want = {h: (len(lags), sum(x > 60 for x in lags), sum(x > 900 for x in lags), sum(x < 0 for x in lags), max(lags))
            for h, lags in per_hour.items()}
    got = {_ts(r.hour_start): (r.events, r.lag_over_60s, r.lag_over_900s, r.ahead, r.max_lag_seconds)
           for r in reports.run_arrival_lag_report(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][:4] == v[:4] and math.isclose(got[k][4], v[4], abs_tol=1e-6)


def test_distinct_per_minute_within_bounds(spark, case):
    folder, events = case
    exact = collections.defaultdict(set)
    for e in events:
        exact[int(e["t"] // 60) * 60].add(e["source_ip"])
    got = {_ts(r.minute_start): r.distinct_ips for r in reports.run_approx_distinct_ips_per_window(spark, folder).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_small_building_blocks(spark, case):
    folder, events = case
    tumbling = {(r.shard_id, r.seq, _ts(r.window_start), r.source_ip)
                for r in detect.run_assign_tumbling_window(spark, folder).collect()}
    assert tumbling == {(e["shard_id"], e["seq"], int(e["t"] // 30) * 30, e["source_ip"]) for e in events}
    groups = collections.Counter((int(e["t"] // 30) * 30, e["source_ip"]) for e in events)
    having = {(_ts(r.window_start), r.source_ip): r.total for r in detect.run_having_min_hits(spark, folder).collect()}
    assert having == {k: n for k, n in groups.items() if n > 10}
    stream = {}
    for r in at.run_write_anomaly_stream(spark, folder).collect():
        rec = json.loads(r.value)
        assert rec["ID"] == r.key and str(rec["EVENTTIMESTAMP"]) == r.ordering_hint
        stream[(rec["EVENTTIMESTAMP"] - 30, rec["SOURCEIPADDRESS"])] = (rec["OCCURRENCE"], rec["SCORE"])
    assert stream == {k: (n, int(n > 50)) for k, n in groups.items()}


def test_flat_events(spark, case):
    folder, _ = case
    flat = []
    for row in pq.read_table(f"{folder}/flat_audit_stream.parquet").to_pylist():
        obj = parse_object(row["value"])
        if obj is not None and obj.get("sourceIPAddress") is not None:
            flat.append((row["arrival_ts"].timestamp(), as_text(obj["sourceIPAddress"]), as_text(obj.get("awsRegion"))))
    totals = collections.Counter(ip for _, ip, _ in flat)
    assert {r.source_ip: r.total for r in detect.run_count_by_ip(spark, folder).collect()} == dict(totals)
    per = collections.defaultdict(list)
    for t, ip, region in flat:
        per[(int(t // 3600) * 3600, region)].append(ip)
    want = {k: (len(v), len(set(v))) for k, v in per.items()}
    got = {(_ts(r.hour_start), r.aws_region): (r.events, r.distinct_ips)
           for r in reports.run_hits_by_region_hour(spark, folder).collect()}
    assert got == want


def test_deliveries_and_store(spark, case):
    folder, _ = case
    good_ids = collections.Counter()
    units = {}
    for row in pq.read_table(f"{folder}/anomaly_deliveries.parquet").to_pylist():
        env = parse_object(row["body"]) or {}
        for pos, item in enumerate(env.get("Records") or []):
            kin = (item or {}).get("kinesis") or {}
            units[(row["batch_id"], pos)] = (as_text(kin.get("partitionKey")), as_text(kin.get("sequenceNumber")),
                                             as_text(kin.get("data")))
            payload, err = decode(kin.get("data"))
            obj = parse_object(payload) if err is None else None
            if obj is None:
                continue
            vals = [obj.get(k) for k in ("ID", "EVENTTIMESTAMP", "SOURCEIPADDRESS", "OCCURRENCE", "SCORE")]
            ints = vals[1:2] + vals[3:]
            ok = all(v is not None for v in vals) and all(
                (isinstance(v, int) and not isinstance(v, bool)) or (isinstance(v, str) and v.isdigit() and v.isascii())
                for v in ints
            )
            if ok:
                good_ids[as_text(vals[0])] += 1
    got_units = {(r.batch_id, r.position): (r.partition_key, r.sequence_number, r.data)
                 for r in at.run_unnest_envelope(spark, folder).collect()}
    assert got_units == units
    stored = collections.Counter(r["id"] for r in pq.read_table(f"{folder}/anomaly_store.parquet").to_pylist())
    want = {i: (n, stored.get(i, 0), "stored" if stored.get(i, 0) else "missing") for i, n in good_ids.items()}
    got = {r.id: (r.deliveries, r.stored_rows, r.status) for r in at.run_reconcile_deliveries_with_store(spark, folder).collect()}
    assert got == want


def test_detector_agreement(spark, data_root):
    folder = f"{data_root}/sf0.1"
    events = _events(folder)
    groups = collections.Counter((int(e["t"] // 30) * 30, e["source_ip"]) for e in events)
    latest = {}
    for v in pq.read_table(f"{folder}/analyst_verdicts.parquet").to_pylist():
        verdict = v["verdict"].strip(" ").lower()
        if verdict not in ("malicious", "benign", "unsure"):
            continue
        key = (v["window_start"].timestamp(), v["source_ip"])
        rank = (v["reviewed_at"], v["verdict_id"])
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, verdict)
    want = collections.Counter()
    for key, (_, verdict) in latest.items():
        if verdict in ("malicious", "benign"):
            want[(verdict, int(groups.get(key, 0) > 50))] += 1
    got = {(r.verdict, r.score): r.pairs for r in review.run_detector_agreement(spark, folder).collect()}
    assert got == dict(want)


def _record_fields(obj):
    """Brute-force validation of one decoded record: the five values, or None."""
    vals = {k: obj.get(k) for k in ("ID", "EVENTTIMESTAMP", "SOURCEIPADDRESS", "OCCURRENCE", "SCORE")}
    if any(v is None for v in vals.values()):
        return None
    out = {"ID": as_text(vals["ID"]), "SOURCEIPADDRESS": as_text(vals["SOURCEIPADDRESS"])}
    for k in ("EVENTTIMESTAMP", "OCCURRENCE", "SCORE"):
        v = vals[k]
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            out[k] = v
        elif isinstance(v, str) and v.isascii() and v.isdigit():
            out[k] = int(v)
        else:
            return None
    return out


def test_parse_anomaly_records(spark, case):
    _check_parse(spark, case[0])


def test_parse_anomaly_records_with_dirty_deliveries(spark, data_root):
    _check_parse(spark, f"{data_root}/sf0.1", expect_rejects=True)


def _check_parse(spark, folder, expect_rejects=False):
    want = {}
    for row in pq.read_table(f"{folder}/anomaly_deliveries.parquet").to_pylist():
        env = parse_object(row["body"]) or {}
        for pos, item in enumerate(env.get("Records") or []):
            payload, err = decode(((item or {}).get("kinesis") or {}).get("data"))
            if err is None:
                obj = parse_object(payload)
                if obj is None:
                    err = "malformed"
                else:
                    fields = _record_fields(obj)
                    err = None if fields is not None else "bad_field"
            key = (row["batch_id"], pos)
            if err is None:
                want[key] = (fields["ID"], fields["EVENTTIMESTAMP"], fields["SOURCEIPADDRESS"], fields["OCCURRENCE"],
                             fields["SCORE"], None)
            else:
                want[key] = (None, None, None, None, None, err)
    got = {(r.batch_id, r.position): (r.ID, r.EVENTTIMESTAMP, r.SOURCEIPADDRESS, r.OCCURRENCE, r.SCORE, r.parse_error)
           for r in at.run_parse_anomaly_records(spark, folder).collect()}
    assert got == want
    assert any(v[5] is None for v in want.values())
    if expect_rejects:
        assert {v[5] for v in want.values()} >= {"bad_base64", "bad_utf8", "malformed"}


def test_persist_collapses_like_brute_force(spark, data_root):
    import math as _m

    folder = f"{data_root}/sf0.1"
    best = {}
    for row in pq.read_table(f"{folder}/anomaly_deliveries.parquet").to_pylist():
        env = parse_object(row["body"]) or {}
        for pos, item in enumerate(env.get("Records") or []):
            payload, err = decode(((item or {}).get("kinesis") or {}).get("data"))
            obj = parse_object(payload) if err is None else None
            fields = _record_fields(obj) if obj is not None else None
            if fields is None:
                continue
            ts = _m.floor(row["delivered_at"].timestamp())
            key = (fields["ID"], ts)
            rank = (row["delivered_at"], row["batch_id"], pos)
            value = (fields["ID"], ts, fields["SOURCEIPADDRESS"], fields["OCCURRENCE"], fields["EVENTTIMESTAMP"], fields["SCORE"])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, value)
    got = sorted(tuple(r) for r in at.run_persist_anomalies(spark, folder).collect())
    assert got == sorted(v for _, v in best.values())
