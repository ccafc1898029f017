"""Follow-up jobs on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import ipaddress
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from burstwatch import schemas
from burstwatch.functions.addresses import address_hex, network_of
from burstwatch.plans import investigate
from burstwatch.sources.tables import read_table
from tests import brute_force

T0 = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
LATER = 86_400


def _raw(spark, events):
    """Raw records from (second, event) pairs; text stands for itself."""
    rows = [
        ("s", i, "k", T0 + dt.timedelta(seconds=second), event if isinstance(event, str) else json.dumps(event))
        for i, (second, event) in enumerate(events)
    ]
    return spark.createDataFrame(rows, schemas.AUDIT_STREAM)


def _verdicts(spark, reviews):
    rows = [(i, ip, T0 + dt.timedelta(seconds=start), verdict, T0 + dt.timedelta(hours=i), None) for i, (ip, start, verdict) in enumerate(reviews)]
    return spark.createDataFrame(rows, "verdict_id BIGINT, source_ip STRING, window_start TIMESTAMP, verdict STRING, reviewed_at TIMESTAMP, note STRING")


def test_flagged_windows_carry_what_is_known(spark):
    raw = _raw(spark, [(s, {"detail": {"sourceIPAddress": ip}}) for s, ip in [(1, "a")] * 3 + [(31, "a")] * 3 + [(1, "b")] * 3 + [(1, "c")]])
    verdicts = _verdicts(spark, [("a", 0, "benign"), ("a", 0, " Malicious\t"), ("a", 60, "malicious"), ("a", 90, "benign"), ("c", 0, "benign")])
    store = [("x", 1, "a", 9, 1, 1), ("x", 2, "a", 9, 1, 1), ("y", 1, "a", 9, 1, 0), ("z", 1, "c", 9, 1, 1)]
    found = investigate.enrich_flagged_windows(raw, verdicts, spark.createDataFrame(store, schemas.ANOMALY_TABLE), threshold=2)
    got = {(r.source_ip, r.window_start.second): tuple(r)[2:] for r in found.collect()}
    assert got == {("a", 0): (3, "malicious", 1, 1, 1), ("a", 30): (3, None, 2, 1, 1), ("b", 0): (3, None, 0, 0, 0)}


def test_activity_of_keys_seen_in_malicious_windows(spark):
    def event(ip, key, read_only=True, account="1"):
        return {"account": account, "detail": {"sourceIPAddress": ip, "readOnly": read_only, "userIdentity": {"accessKeyId": key}}}

    raw = _raw(
        spark,
        [
            (1, event("a", "K")), (2, event("a", "K", False)), (500, event("b", "K", False, None)), (500, event("b", "other")),
            (3, event("a", 7)), (4, {"detail": {"sourceIPAddress": "a", "userIdentity": None}}), (5, "not json"),
        ],
    )
    verdicts = _verdicts(spark, [("a", 0, "malicious"), ("b", 480, "benign")])
    rows = investigate.compromised_key_activity(raw, verdicts).collect()
    assert [tuple(r)[:6] for r in rows] == [("K", 1, 3, 2, 2, 1)]
    assert (rows[0].last_seen - rows[0].first_seen).total_seconds() == 499


def test_first_actions_of_known_identities(spark):
    def event(arn, name):
        return {"detail": {"eventSource": "s3", "eventName": name, "userIdentity": {"arn": arn}}}

    raw = _raw(
        spark,
        [
            (1, event("known", "Get")), (2, event("known", "Get")), (3, event("known", "List")), (LATER, event("known", "Get")),
            (LATER + 9, event("known", "Put")), (LATER, event("known", "Put")), (LATER, event("new", "Put")), (LATER, event("known", 5)), (1, event(None, "Get")),
        ],
    )
    rows = investigate.new_principal_actions(raw, T0 + dt.timedelta(seconds=LATER)).collect()
    assert [(r.principal_arn, r.event_name, r.events, r.known_actions) for r in rows] == [("known", "Put", 2, 2)]


def test_empty_stream_gives_no_rows(spark):
    raw, verdicts = _raw(spark, []), _verdicts(spark, [])
    assert investigate.compromised_key_activity(raw, verdicts).count() == 0
    assert investigate.new_principal_actions(raw).count() == 0
    assert investigate.enrich_flagged_windows(raw, verdicts, spark.createDataFrame([], schemas.ANOMALY_TABLE)).count() == 0


def _escalations(events):
    """Per (identity, login): the next key and the next policy after it, if within a day, from (identity, step, time)."""
    times = defaultdict(set)
    for who, step, at in events:
        times[who, step].add(at)
    out = set()
    for (who, step), logins in times.items():
        for login in logins if step == "ConsoleLogin" else ():
            key = min((t for t in times[who, "CreateAccessKey"] if t > login), default=None)
            policy = min((t for t in times[who, "AttachRolePolicy"] if key is not None and t > key), default=None)
            if policy is not None and policy - login <= dt.timedelta(days=1):
                out.add((who, login, key, policy))
    return out


def test_escalations_in_shuffled_and_repeated_rows(spark):
    draw, events = random.Random(7), []
    for _ in range(600):
        step = draw.choice([*investigate.ESCALATION_STEPS, "GetObject"])
        events.append((draw.choice("abc"), step, T0 + dt.timedelta(minutes=10 * draw.randrange(2000))))
    events += draw.choices(events, k=100)
    draw.shuffle(events)
    raw = [(0, {"detail": {"eventName": step, "eventTime": at.strftime("%Y-%m-%dT%H:%M:%SZ"), "userIdentity": {"arn": who}}}) for who, step, at in events]
    raw += [(0, {"detail": {"eventName": "ConsoleLogin", "eventTime": time, "userIdentity": {"arn": who}}}) for time, who in [("soon", "a"), (None, "a"), (T0.isoformat(), 5)]]
    found = {(r[0], *(t.replace(tzinfo=dt.timezone.utc) for t in r[1:])) for r in investigate.escalation_sequences(_raw(spark, raw)).collect()}
    assert found == _escalations(events) and len(found) > 50


def _plain_address(text):
    text = text.strip(" ")
    try:
        return None if "%" in text else ipaddress.ip_address(text)
    except ValueError:
        return None


def _plain_network(address):
    if address.version == 4:
        return f"{address.packed[0]}.{address.packed[1]}.0.0/16"
    first, second = (int.from_bytes(address.packed[i : i + 2], "big") for i in (0, 2))
    return f"{first:x}:{second:x}::/32"


def test_all_spellings_of_an_address_are_read(spark):
    draw = random.Random(2)
    texts = ["::", "::1", "1::", " FD00::0A ", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:8", "::ffff:10.1.2.3", "1:2:3:4:5:6:1.2.3.4", "10.0.0.1", "010.0.0.1", "1.2.3", "256.1.1.1"]
    texts += [":", ":::", "1::2::3", "fe80::1%eth0", "12345::", "1:2:3:4:5:6:7:8:9", ":1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8::", "::1.2.3", "a.svc.example", "", "1.2.3.4:5", "10.0.0.1\n"]
    texts += ["".join(draw.choice(["0", "1", "f", "00a", "ABCD", ":", ":", ":", "::", "1.2.3.4"]) for _ in range(draw.randrange(2, 16))) for _ in range(4000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", address_hex(F.col("text")).alias("a"))
    seen = 0
    for r in rows.select("text", "a", network_of(F.col("a")).alias("network")).collect():
        address = _plain_address(r.text)
        assert (r.a, r.network) == ((None, None) if address is None else (address.packed.hex(), _plain_network(address))), r.text
        seen += address is not None
    assert seen > 100


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_network_bursts_of_the_stored_stream(spark, request, folder):
    raw, hits = read_table(spark, request.getfixturevalue(folder), "audit_stream"), defaultdict(Counter)
    for r in raw.collect():
        address = _plain_address(brute_force.classify(r.value)[1] or "")
        if address is not None:
            hits[int(r.arrival_ts.timestamp()) // 30 * 30, _plain_network(address)][address] += 1
    found = {(int(r.window_start.timestamp()), r.network): tuple(r)[2:] for r in investigate.network_bursts(raw).collect()}
    assert found == {k: (c.total(), len(c), max(c.values()), int(c.total() > 50)) for k, c in hits.items()}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir", None])
def test_resource_accesses(spark, request, folder):
    if folder:
        raw = read_table(spark, request.getfixturevalue(folder), "audit_stream")
    else:
        odd = [{"ARN": "a"}, "x", 5, None, {"ARN": 7}, {"ARN": None}, [1], {"type": "t"}, {"ARN": "a"}, {"ARN": "b", "o": {"k": 1}}]
        lists = [odd, {"ARN": "a"}, [], "[]", None]
        raw = _raw(spark, [(i, {"detail": {"resources": own, "readOnly": flag}}) for own in lists for i, flag in enumerate([True, False, "true", None])])
        raw = raw.unionByName(raw)
    groups, seen = defaultdict(list), set()
    for r in raw.collect():
        detail = (brute_force.parse_object(r.value) or {}).get("detail")
        if (r.shard_id, r.seq) in seen or not isinstance(detail, dict) or not isinstance(detail.get("resources"), list):
            continue
        seen.add((r.shard_id, r.seq))
        identity = detail.get("userIdentity")
        who = identity.get("arn") if isinstance(identity, dict) and isinstance(identity.get("arn"), str) else None
        for name in {e["ARN"] for e in detail["resources"] if isinstance(e, dict) and isinstance(e.get("ARN"), str)}:
            groups[name, r.arrival_ts.date(), who].append((detail.get("readOnly"), r.arrival_ts))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in investigate.resource_access_report(raw).collect()}
    assert found and found == {
        k: (len(v), sum(f is True for f, _ in v), sum(f is False for f, _ in v), max(t for _, t in v)) for k, v in groups.items()
    }
