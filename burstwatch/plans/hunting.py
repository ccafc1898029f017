"""Signs of an attack that a count per address and window does not show.

Each job parses the raw text once into narrow rows. Where the order of an
identity's, account's or address's rows matters, they are sorted within hours, so
that a busy one is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstwatch.functions import events as ev
from burstwatch.functions.events import json_string
from burstwatch.operators import windows as win
from burstwatch.operators.components import connected_components
from burstwatch.operators.ordered import with_latest_earlier
from burstwatch.schemas import ACCOUNT_SCHEMA, ACTION_SCHEMA, ADDRESS_USE_SCHEMA
from burstwatch.session import checkpointed
from burstwatch.sources.tables import read_table

ACCOUNTS_KNOWN_FROM = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)


def correlate_incidents(raw: DataFrame, threshold: int = win.DEFAULT_THRESHOLD, within_seconds: int = 6 * 3600) -> DataFrame:
    """Flagged address windows joined into incidents, one row each.

    Two flagged windows belong together when they start within ``within_seconds`` of
    each other and share the address or an access key, directly or through others.
    An incident is named by its earliest window and that window's smallest address.
    """
    uses = win.assign_tumbling_window(ev.access_key_events(raw)).groupBy("window_start", "source_ip", "access_key_id")
    hits = F.sum("uses").over(Window.partitionBy("window_start", "source_ip"))
    flagged = uses.agg(F.count("*").alias("uses")).withColumn("hits", hits).where(F.col("hits") > threshold)
    flagged = checkpointed(flagged.select(F.struct("window_start", "source_ip").alias("burst"), "access_key_id", "uses"))

    # Bursts of one address or key, in order of time: each points at the first of its unbroken run.
    shared = flagged.select("burst", F.lit("address").alias("kind"), F.col("burst.source_ip").alias("name"))
    shared = shared.unionByName(flagged.select("burst", F.lit("key").alias("kind"), F.col("access_key_id").alias("name")))
    in_time = Window.partitionBy("kind", "name").orderBy("burst")
    since = F.unix_seconds("burst.window_start") - F.unix_seconds(F.lag("burst").over(in_time).getField("window_start"))
    runs = shared.dropna(subset=["name"]).distinct().withColumn("first", F.when(F.coalesce(since > within_seconds, F.lit(True)), F.col("burst")))
    links = runs.select("burst", F.last("first", ignorenulls=True).over(in_time).alias("first"))

    incident = F.coalesce("component", "burst").alias("incident")
    members = flagged.join(connected_components(links), F.col("burst") == F.col("node"), "left").select(incident, "burst", "access_key_id", "uses")
    return members.groupBy("incident").agg(
        F.max("burst.window_start").alias("last_window"),
        F.countDistinct("burst").alias("windows"),
        F.countDistinct("burst.source_ip").alias("source_ips"),
        F.countDistinct("access_key_id").alias("access_keys"),
        F.sum("uses").alias("hits"),
    ).select(
        F.col("incident.window_start").alias("first_window"), F.col("incident.source_ip").alias("first_ip"),
        "last_window", "windows", "source_ips", "access_keys", "hits",
    )


def unusual_action_sequences(raw: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Sessions of identities, scored by how unusual the order of their actions is.

    A session ends before a pause of ``idle_seconds``. ``surprise`` is the mean of
    ``-ln p`` over its moves from one action to the next, where ``p`` is the share of
    that move among all moves from the same action, over all identities. Sessions of
    one event have no move and are left out. Redelivered records count once.
    """
    parsed = ev.parse_events(raw, ACTION_SCHEMA).select(
        "arrival_ts",
        "seq",
        "shard_id",
        json_string(F.col("event.detail.userIdentity.arn")).alias("principal_arn"),
        F.struct(
            json_string(F.col("event.detail.eventSource")).alias("source"), json_string(F.col("event.detail.eventName")).alias("name")
        ).alias("action"),
    )
    usable = parsed.where("principal_arn is not null and action.source is not null and action.name is not null")
    order = ["arrival_ts", "seq", "shard_id"]
    steps = with_latest_earlier(
        checkpointed(usable.distinct()), ["principal_arn"], order, F.struct("arrival_ts", "action"), "earlier"
    )
    pause = F.unix_micros("arrival_ts") - F.unix_micros("earlier.arrival_ts")
    steps = checkpointed(steps.withColumn("begins", F.coalesce(pause >= idle_seconds * 1_000_000, F.lit(True))))
    begun = F.when(F.col("begins"), F.col("arrival_ts"))
    moves = with_latest_earlier(steps, ["principal_arn"], order, begun, "session_start").where(~F.col("begins"))
    # Equal moves of a session become one row before they meet their probability.
    moves = checkpointed(
        moves.groupBy("principal_arn", "session_start", F.col("earlier.action").alias("before"), "action").agg(
            F.count("*").alias("times"), F.max("arrival_ts").alias("last")
        )
    )
    odds = moves.groupBy("before", "action").agg(F.sum("times").alias("all"))
    odds = odds.withColumn("surprise", -F.ln(F.col("all") / F.sum("all").over(Window.partitionBy("before")))).drop("all")
    return moves.join(odds, ["before", "action"]).groupBy("principal_arn", "session_start").agg(
        F.max("last").alias("session_end"),
        (F.sum("times") + 1).alias("events"),
        (F.sum(F.col("times") * F.col("surprise")) / F.sum("times")).alias("surprise"),
    )


def attribute_flat_events(flat: DataFrame, raw: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Each valid flat event with the identity that last used its address, at most ``within_seconds`` before.

    Both streams are laid in one order per address; a use that arrives together with
    a flat event comes before it.
    """
    uses = ev.classify_events(raw, ADDRESS_USE_SCHEMA, keep_event=True).where(F.col("reject_reason").isNull()).select(
        "source_ip", "arrival_ts", "seq", "shard_id", json_string(F.col("event.detail.userIdentity.arn")).alias("principal_arn")
    )
    last = F.max(F.struct("seq", "shard_id", "principal_arn")).getField("principal_arn")
    uses = uses.where("principal_arn is not null").groupBy("source_ip", "arrival_ts").agg(last.alias("principal_arn"))
    asked = ev.classify_flat_events(flat).where(F.col("reject_reason").isNull()).select("source_ip", "arrival_ts", "shard_id", "seq")
    both = asked.withColumn("asked", F.lit(True)).unionByName(uses.withColumn("asked", F.lit(False)), allowMissingColumns=True)
    use = F.when(~F.col("asked"), F.struct("principal_arn", "arrival_ts"))
    found = with_latest_earlier(checkpointed(both), ["source_ip"], ["arrival_ts", "asked"], use, "use").where("asked")
    age = F.unix_micros("arrival_ts") - F.unix_micros("use.arrival_ts")
    use = F.when(age <= within_seconds * 1_000_000, F.col("use"))
    return found.select(
        "shard_id", "seq", "arrival_ts", "source_ip",
        use.getField("principal_arn").alias("principal_arn"), use.getField("arrival_ts").alias("last_used"),
    )


def silent_accounts(raw: DataFrame, learn_until: dt.datetime = ACCOUNTS_KNOWN_FROM) -> DataFrame:
    """Pauses of an account, from ``learn_until`` on, of more than twice its longest pause before.

    An account that has sent nothing since is measured to the latest arrival of the
    whole stream, unusable records included, and has no ``quiet_until``.
    """
    accounts = ev.parse_events(raw, ACCOUNT_SCHEMA).select(json_string(F.col("event.account")).alias("account"), "arrival_ts")
    arrivals = checkpointed(accounts.where("account is not null").distinct())
    last = arrivals.groupBy("account").agg(F.max("arrival_ts").alias("quiet_from"))
    still = last.select("*", raw.agg(F.max("arrival_ts")).scalar().alias("ends"), F.lit(None).cast("timestamp").alias("quiet_until"))
    pauses = with_latest_earlier(arrivals, ["account"], ["arrival_ts"], F.col("arrival_ts"), "quiet_from").where("quiet_from is not null")
    pauses = pauses.select("account", "quiet_from", F.col("arrival_ts").alias("ends"), F.col("arrival_ts").alias("quiet_until"))
    length = (F.unix_micros("ends") - F.unix_micros("quiet_from")) / 1_000_000
    pauses = checkpointed(pauses.unionByName(still).withColumn("gap_seconds", length))
    usual = pauses.where(F.col("quiet_until") < F.lit(learn_until)).groupBy("account").agg(F.max("gap_seconds").alias("usual_gap_seconds"))
    return pauses.where(F.col("ends") >= F.lit(learn_until)).join(usual, "account").where("gap_seconds > 2 * usual_gap_seconds").select(
        "account", "quiet_from", "quiet_until", "gap_seconds", "usual_gap_seconds"
    )


def run_correlate_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged address windows joined into incidents."""
    return correlate_incidents(read_table(spark, tables_dir, "audit_stream"))


def run_unusual_action_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions by how unusual the order of their actions is."""
    return unusual_action_sequences(read_table(spark, tables_dir, "audit_stream"))


def run_attribute_flat_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likely identity behind each flat event."""
    return attribute_flat_events(read_table(spark, tables_dir, "flat_audit_stream"), read_table(spark, tables_dir, "audit_stream"))


def run_silent_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that went quiet for much longer than usual."""
    return silent_accounts(read_table(spark, tables_dir, "audit_stream"))
