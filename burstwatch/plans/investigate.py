"""Follow-up questions after a detection: what is known, what else was done, what is new.

All jobs parse the raw text once and reduce it to one row per group before
anything is joined, so a busy address, key or identity costs few rows downstream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstwatch.functions import events as ev
from burstwatch.functions.addresses import address_hex, network_of
from burstwatch.functions.events import json_string
from burstwatch.functions.timecols import parse_iso_instant, utc_date
from burstwatch.operators import windows as win
from burstwatch.plans.review import latest_verdicts
from burstwatch.schemas import ACCESS_KEY_ACTIVITY_SCHEMA, ACTION_SCHEMA, RESOURCE_ACCESS_SCHEMA, RESOURCE_SCHEMA, STEP_SCHEMA
from burstwatch.session import checkpointed
from burstwatch.sources.tables import read_table

#: Steps to lasting access: a console login, then a new access key, then a role policy.
ESCALATION_STEPS = ("ConsoleLogin", "CreateAccessKey", "AttachRolePolicy")
LEARN_UNTIL = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)


def enrich_flagged_windows(
    raw: DataFrame, verdicts: DataFrame, store: DataFrame, threshold: int = win.DEFAULT_THRESHOLD
) -> DataFrame:
    """Every flagged (window, address) with its verdict and what is known about the address.

    ``other_malicious`` and ``other_benign`` count the address's other reviewed
    windows by their current verdict; ``stored_anomalies`` counts the distinct
    flagged records that the anomaly table holds for it.
    """
    flagged = win.count_by_ip_window(ev.extract_source_ip(raw)).where(F.col("hits") > threshold)
    current = latest_verdicts(verdicts).select("source_ip", "window_start", "verdict")
    reviewed = current.groupBy("source_ip").agg(
        *[F.count_if(F.col("verdict") == v).alias(f"_{v}") for v in ("malicious", "benign")]
    )
    stored = store.where(F.col("anomalyScore") == 1).groupBy(F.col("sourceIPAddress").alias("source_ip"))
    stored = stored.agg(F.countDistinct("id").alias("_stored"))
    known = flagged.join(current, ["source_ip", "window_start"], "left").join(reviewed, "source_ip", "left")

    def others(verdict: str) -> Column:
        own = F.coalesce((F.col("verdict") == verdict).cast("bigint"), F.lit(0))
        return (F.coalesce(f"_{verdict}", F.lit(0)) - own).alias(f"other_{verdict}")

    return known.join(stored, "source_ip", "left").select(
        "window_start",
        "source_ip",
        "hits",
        "verdict",
        others("malicious"),
        others("benign"),
        F.coalesce("_stored", F.lit(0)).cast("bigint").alias("stored_anomalies"),
    )


def compromised_key_activity(raw: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Everything done with the access keys that were used in windows judged malicious.

    Events are reduced to one row per key, address, window and account, and written
    once; both the search for compromised keys and their totals read those rows.
    """
    events = ev.classify_events(raw, ACCESS_KEY_ACTIVITY_SCHEMA, keep_event=True).where(F.col("reject_reason").isNull())
    events = win.assign_tumbling_window(
        events.select(
            "arrival_ts",
            "source_ip",
            json_string(F.col("event.detail.userIdentity.accessKeyId")).alias("access_key_id"),
            F.col("event.account").alias("account"),
            F.col("event.detail.readOnly").alias("read_only"),
        )
    )
    uses = checkpointed(
        events.where(F.col("access_key_id").isNotNull())
        .groupBy("access_key_id", "source_ip", "window_start", "account")
        .agg(
            F.count("*").alias("events"),
            F.count_if(~F.col("read_only")).alias("write_events"),
            F.min("arrival_ts").alias("first_seen"),
            F.max("arrival_ts").alias("last_seen"),
        )
    )
    malicious = latest_verdicts(verdicts).where(F.col("verdict") == "malicious").select("source_ip", "window_start")
    compromised = uses.join(malicious, ["source_ip", "window_start"]).groupBy("access_key_id")
    compromised = compromised.agg(F.countDistinct("source_ip", "window_start").alias("malicious_windows"))
    return uses.join(compromised, "access_key_id").groupBy("access_key_id", "malicious_windows").agg(
        F.sum("events").alias("events"),
        F.sum("write_events").alias("write_events"),
        F.countDistinct("source_ip").alias("source_ips"),
        F.countDistinct("account").alias("accounts"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def new_principal_actions(raw: DataFrame, learn_until: dt.datetime = LEARN_UNTIL) -> DataFrame:
    """Actions that an identity known before ``learn_until`` performs for the first time after it.

    ``known_actions`` counts the identity's distinct actions before that time.
    Identities first seen later are left out: everything they do is new.
    """
    parsed = ev.parse_events(raw, ACTION_SCHEMA).select(
        "arrival_ts",
        json_string(F.col("event.detail.userIdentity.arn")).alias("principal_arn"),
        json_string(F.col("event.detail.eventSource")).alias("event_source"),
        json_string(F.col("event.detail.eventName")).alias("event_name"),
    )
    action = ["principal_arn", "event_source", "event_name"]
    actions = parsed.dropna(subset=action).groupBy(*action).agg(F.min("arrival_ts").alias("first_seen"), F.count("*").alias("events"))
    known = F.count_if(F.col("first_seen") < F.lit(learn_until)).over(Window.partitionBy("principal_arn"))
    return actions.withColumn("known_actions", known).where(
        (F.col("known_actions") > 0) & (F.col("first_seen") >= F.lit(learn_until))
    )


def escalation_sequences(raw: DataFrame, steps: tuple[str, str, str] = ESCALATION_STEPS, within_seconds: int = 86_400) -> DataFrame:
    """Logins of an identity that were followed by a new access key and then a role policy within a day.

    For each login, ``key_time`` is the next key after it and ``policy_time`` the next
    policy after that key, by the events' own times. Repeated events are dropped first.
    One pass over an identity's steps, latest first, carries the next policy to each
    key and the next key to each login.
    """
    parsed = ev.parse_events(raw, STEP_SCHEMA).select(
        json_string(F.col("event.detail.userIdentity.arn")).alias("principal_arn"),
        json_string(F.col("event.detail.eventName")).alias("step"),
        F.unix_micros(parse_iso_instant(json_string(F.col("event.detail.eventTime")))).alias("at"),
    )
    events = parsed.where(F.col("step").isin(*steps)).dropna().distinct()
    later = Window.partitionBy("principal_arn").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    login, key, policy = (F.col("step") == step for step in steps)
    chained = events.withColumn("policy_at", F.min(F.when(policy, F.col("at"))).over(later))
    chained = chained.withColumn("next_key", F.min(F.when(key, F.struct("at", "policy_at"))).over(later))
    found = chained.where(login & (F.col("next_key.policy_at") - F.col("at") <= within_seconds * 1_000_000))
    return found.select(
        "principal_arn",
        F.timestamp_micros("at").alias("login_time"),
        F.timestamp_micros("next_key.at").alias("key_time"),
        F.timestamp_micros("next_key.policy_at").alias("policy_time"),
    )


def network_bursts(raw: DataFrame, threshold: int = win.DEFAULT_THRESHOLD) -> DataFrame:
    """Hits and 0/1 score of whole networks per 30 s window, for bursts spread over neighbouring addresses.

    All spellings of an address count as one; events from anything but an IP address
    are left out. Events are first counted per address, so a busy one costs one row
    for each task and window.
    """
    address = address_hex(F.col("source_ip")).alias("address")
    per_address = win.count_per_window(ev.extract_source_ip(raw), win.DEFAULT_WINDOW_SECONDS).select("window_start", address, "hits")
    per_address = per_address.where(F.col("address").isNotNull()).groupBy("window_start", "address").agg(F.sum("hits").alias("hits"))
    counts = per_address.groupBy("window_start", network_of(F.col("address")).alias("network")).agg(
        F.sum("hits").alias("hits"), F.count("*").alias("addresses"), F.max("hits").alias("max_address_hits")
    )
    return win.score_threshold(counts, threshold)


def resource_access_report(raw: DataFrame) -> DataFrame:
    """How often each identity read and changed each resource, per UTC day of arrival.

    An event accesses every resource name in its list once; list elements without a
    text as their name are skipped. Records that were delivered twice count once.
    Events without an identity form a group of their own.
    """
    events = ev.parse_events(raw, RESOURCE_ACCESS_SCHEMA).where(F.col("event.detail.resources").isNotNull())
    names = F.transform(
        "event.detail.resources", lambda text: json_string(F.from_json(text, RESOURCE_SCHEMA, ev.JSON_OPTIONS).getField("ARN"))
    )
    accesses = events.select(
        "shard_id",
        "seq",
        "arrival_ts",
        json_string(F.col("event.detail.userIdentity.arn")).alias("principal_arn"),
        F.col("event.detail.readOnly").alias("read_only"),
        F.explode(F.array_distinct(F.array_compact(names))).alias("resource_arn"),
    ).distinct()
    return accesses.groupBy("resource_arn", utc_date("arrival_ts").alias("access_date"), "principal_arn").agg(
        F.count("*").alias("accesses"),
        F.count_if(F.col("read_only")).alias("reads"),
        F.count_if(~F.col("read_only")).alias("writes"),
        F.max("arrival_ts").alias("last_access"),
    )


def run_escalation_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins that led to a new access key and a role policy within a day."""
    return escalation_sequences(read_table(spark, tables_dir, "audit_stream"))


def run_network_burst_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and scores of whole networks per 30 s window."""
    return network_bursts(read_table(spark, tables_dir, "audit_stream"))


def run_resource_access_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads and writes of every resource per day and identity."""
    return resource_access_report(read_table(spark, tables_dir, "audit_stream"))


def run_enrich_flagged_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged windows with their verdicts and the address's history."""
    names = ("audit_stream", "analyst_verdicts", "anomaly_store")
    return enrich_flagged_windows(*(read_table(spark, tables_dir, name) for name in names))


def run_compromised_key_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was done with access keys seen in malicious windows."""
    return compromised_key_activity(read_table(spark, tables_dir, "audit_stream"), read_table(spark, tables_dir, "analyst_verdicts"))


def run_new_principal_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-time actions of known identities."""
    return new_principal_actions(read_table(spark, tables_dir, "audit_stream"))
