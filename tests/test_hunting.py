"""Incidents, unusual sequences, attributed events and silent accounts against brute force, on rows made up here."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict

import pytest

from burstwatch import schemas
from burstwatch.plans import hunting
from burstwatch.sources.tables import read_table
from tests import brute_force

T0 = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
ODD_EVENTS = ["not json", "[]", '{"detail": 5}', '{"detail": {"userIdentity": [], "sourceIPAddress": "a"}}', '{"account": 5}', "{} tail"]


def _raw(spark, events):
    """Shuffled raw records from (second, event) pairs, some of them delivered twice; text stands for itself."""
    draw = random.Random(3)
    rows = [
        (draw.choice("st"), i, "k", T0 + dt.timedelta(seconds=second), event if isinstance(event, str) else json.dumps(event))
        for i, (second, event) in enumerate([*events, *((draw.randrange(90_000), text) for text in ODD_EVENTS)])
    ]
    rows += draw.choices(rows, k=len(rows) // 9)
    draw.shuffle(rows)
    return spark.createDataFrame(rows, schemas.AUDIT_STREAM)


def _path(text, *names):
    """The value at a path of a record's object, or None."""
    found = brute_force.parse_object(text)
    for name in names:
        found = found.get(name) if isinstance(found, dict) else None
    return found


def _text(value):
    return value if isinstance(value, str) else None


def _incidents(rows, threshold, within):
    hits, keys = Counter(), defaultdict(set)
    for r in rows:
        reason, ip = brute_force.classify(r.value)
        if reason is None:
            burst = (int(r.arrival_ts.timestamp()) // 30 * 30, ip)
            hits[burst] += 1
            keys[burst] |= {k for k in [_text(_path(r.value, "detail", "userIdentity", "accessKeyId"))] if k is not None}
    left, out = sorted(b for b in hits if hits[b] > threshold), set()
    while left:
        group, waiting = set(), [left[0]]
        while waiting:
            own = waiting.pop()
            group.add(own)
            near = [b for b in left if abs(b[0] - own[0]) <= within and (b[1] == own[1] or keys[b] & keys[own])]
            waiting += [b for b in near if b not in group and b not in waiting]
        left = [b for b in left if b not in group]
        used = set().union(*(keys[b] for b in group))
        out.add((*min(group), max(group)[0], len(group), len({ip for _, ip in group}), len(used), sum(hits[b] for b in group)))
    return out


@pytest.mark.parametrize(("threshold", "within"), [(2, 600), (1, 0), (2, 6 * 3600)])
def test_incidents(spark, threshold, within):
    draw, events = random.Random(5), []
    for _ in range(150):
        second, ip = draw.randrange(80_000), f"10.0.0.{draw.randrange(60)}"
        for _ in range(draw.randrange(1, 6)):
            key = draw.choice([None, 7, *(f"key-{draw.randrange(80)}" for _ in range(4))])
            events.append((second // 30 * 30 + draw.randrange(30), {"detail": {"sourceIPAddress": ip, "userIdentity": {"accessKeyId": key}}}))
    raw = _raw(spark, events)
    found = hunting.correlate_incidents(raw, threshold, within).collect()
    got = {(int(r.first_window.timestamp()), r.first_ip, int(r.last_window.timestamp()), *tuple(r)[3:]) for r in found}
    expected = _incidents(raw.collect(), threshold, within)
    assert got == expected and len(found) == len(expected) > 3


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_incidents_in_the_stored_stream(spark, request, folder):
    raw = read_table(spark, request.getfixturevalue(folder), "audit_stream")
    found = hunting.correlate_incidents(raw, threshold=2).collect()
    got = {(int(r.first_window.timestamp()), r.first_ip, int(r.last_window.timestamp()), *tuple(r)[3:]) for r in found}
    assert got == _incidents(raw.collect(), 2, 6 * 3600) and len(found) == len(got) > 0


def _sessions(rows):
    steps = defaultdict(set)
    for r in rows:
        who, source, name = (_text(_path(r.value, "detail", *p)) for p in [("userIdentity", "arn"), ("eventSource",), ("eventName",)])
        if None not in (who, source, name):
            steps[who].add((r.arrival_ts, r.seq, r.shard_id, (source, name)))
    sessions = []
    for who, own in steps.items():
        previous = None
        for step in sorted(own):
            if previous is None or step[0] - previous >= dt.timedelta(seconds=1800):
                sessions.append((who, []))
            sessions[-1][1].append(step)
            previous = step[0]
    moves = Counter((a[3], b[3]) for _, own in sessions for a, b in zip(own, own[1:], strict=False))
    out_of = Counter()
    for (a, _), n in moves.items():
        out_of[a] += n
    return {
        (who, own[0][0]): (own[-1][0], len(own), sum(-math.log(moves[a[3], b[3]] / out_of[a[3]]) for a, b in zip(own, own[1:], strict=False)) / (len(own) - 1))
        for who, own in sessions if len(own) > 1
    }


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir", None])
def test_unusual_sequences(spark, request, folder):
    if folder:
        raw = read_table(spark, request.getfixturevalue(folder), "audit_stream")
    else:
        draw = random.Random(6)
        names = ["Get", "Get", "List", "Put", None, 4]
        raw = _raw(
            spark,
            [(draw.randrange(300) * 300, {"detail": {"eventSource": draw.choice("xy"), "eventName": draw.choice(names), "userIdentity": {"arn": draw.choice("abc")}}}) for _ in range(900)],
        )
    found = hunting.unusual_action_sequences(raw).collect()
    expected = _sessions(raw.collect())
    assert len(found) == len(expected) > 0
    for r in found:
        end, events, surprise = expected[r.principal_arn, r.session_start]
        assert (r.session_end, r.events) == (end, events) and r.surprise == pytest.approx(surprise, abs=1e-9)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir", None])
def test_attributed_flat_events(spark, request, folder):
    if folder:
        flat, raw = (read_table(spark, request.getfixturevalue(folder), name) for name in ("flat_audit_stream", "audit_stream"))
    else:
        draw = random.Random(8)
        raw = _raw(spark, [(draw.randrange(90) * 900, {"detail": {"sourceIPAddress": draw.choice("abc"), "userIdentity": {"arn": draw.choice(["u", "v", "w", None, 5])}}}) for _ in range(200)])
        flat = _raw(spark, [(draw.randrange(90) * 900, {"sourceIPAddress": draw.choice(["a", "b", "c", "d", None])}) for _ in range(300)]).drop("partition_key")
    uses = defaultdict(list)
    for r in raw.collect():
        who = _text(_path(r.value, "detail", "userIdentity", "arn"))
        if brute_force.classify(r.value)[0] is None and who is not None:
            uses[brute_force.classify(r.value)[1]].append((r.arrival_ts, r.seq, r.shard_id, who))
    expected = Counter()
    for r in flat.collect():
        ip = brute_force.as_text(_path(r.value, "sourceIPAddress"))
        if ip is not None:
            last = max((u for u in uses[ip] if dt.timedelta(0) <= r.arrival_ts - u[0] <= dt.timedelta(hours=1)), default=(None,))
            expected[r.shard_id, r.seq, r.arrival_ts, ip, last[-1], last[0]] += 1
    assert Counter(map(tuple, hunting.attribute_flat_events(flat, raw).collect())) == expected
    assert expected


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir", None])
def test_silent_accounts(spark, request, folder):
    learn = T0 if folder else T0 + dt.timedelta(hours=8)
    if folder:
        raw = read_table(spark, request.getfixturevalue(folder), "audit_stream")
    else:
        draw = random.Random(9)
        events = [(draw.randrange(draw.choice([40_000, 86_400])), {"account": f"a{int(draw.random() ** 3 * 40)}"}) for _ in range(900)]
        raw = _raw(spark, [*events, (1, {"account": 5}), (95_000, "the last record")])
    arrivals, rows = defaultdict(set), raw.collect()
    for r in rows:
        arrivals[_text(_path(r.value, "account"))].add(r.arrival_ts.replace(tzinfo=dt.timezone.utc))
    end, expected = max(r.arrival_ts for r in rows).replace(tzinfo=dt.timezone.utc), set()
    for account, times in arrivals.items():
        own = sorted(times)
        usual = max((b - a for a, b in zip(own, own[1:], strict=False) if b < learn), default=None)
        for a, b in zip(own, [*own[1:], None], strict=True):
            if account is not None and usual is not None and (b or end) >= learn and (b or end) - a > 2 * usual:
                expected.add((account, a, b, ((b or end) - a).total_seconds(), usual.total_seconds()))
    found = hunting.silent_accounts(raw, learn).collect()
    utc = [(r[0], *(t and t.replace(tzinfo=dt.timezone.utc) for t in r[1:3]), *r[3:]) for r in found]
    assert sorted(utc, key=str) == sorted(expected, key=str)
    assert folder or {b is None for _, _, b, _, _ in expected} == {True, False}


def test_no_records_give_no_rows(spark):
    raw = spark.createDataFrame([], schemas.AUDIT_STREAM)
    for job in (hunting.correlate_incidents, hunting.unusual_action_sequences, hunting.silent_accounts):
        assert job(raw).count() == 0
    assert hunting.attribute_flat_events(spark.createDataFrame([], schemas.FLAT_AUDIT_STREAM), raw).count() == 0
