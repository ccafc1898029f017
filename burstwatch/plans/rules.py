"""Rule-driven detectors: each enabled row of ``detection_rules`` is one windowed detector.

A rule names its source stream, the dot path of the grouping key inside the
JSON value, window length and slide, threshold, and whether to emit every group
or only flagged ones. Rules are configuration (a handful of rows), so they are
read on the driver; the events themselves never are. All rules that read the
same source share one scan and one JSON parse, and one aggregation counts every
rule's windows together. Rules that differ only in name, threshold or output share
their counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burstwatch.functions import events as ev
from burstwatch.operators.windows import window_starts_containing
from burstwatch.sources.tables import read_table

OUTPUT_COLUMNS = ["rule_id", "rule_name", "window_start", "window_end", "key_value", "hits", "flagged"]


def enabled_rules(rules_df: DataFrame) -> list[dict]:
    """The enabled rules as dictionaries."""
    return [r.asDict() for r in rules_df.where(F.col("enabled")).collect()]


def _merged_key_schema(paths: list[tuple[str, ...]]) -> T.StructType:
    """One schema that reads every key path as text."""
    tree: dict = {}
    for path in paths:
        node = tree
        for name in path[:-1]:
            node = node.setdefault(name, {})
            if node is None:
                raise ValueError(f"key path {'.'.join(path)} runs through a text field")
        node.setdefault(path[-1], None)

    def build(node: dict) -> T.StructType:
        return T.StructType(
            [T.StructField(k, T.StringType() if v is None else build(v)) for k, v in node.items()]
        )

    return build(tree)


def _key_column(parsed: str, path: tuple[str, ...]):
    c = F.col(parsed)
    for name in path:
        c = c.getField(name)
    return c


def counts_for_rules(raw: DataFrame, rules: list[dict]) -> DataFrame:
    """Counts per (rule, window, key) for rules that all read ``raw``.

    Events are counted per set of windows that holds them before the counts are
    copied into each window. A key path that runs through another rule's key is
    parsed separately, because one parse reads a field either as text or by parts.
    """
    if not rules:
        raise ValueError("no rules given")
    paths = [tuple(r["key_path"].split(".")) for r in rules]
    layers: dict[int, list[dict]] = {}
    for rule, path in zip(rules, paths):
        layers.setdefault(sum(path[:i] in paths for i in range(1, len(path))), []).append(rule)
    if len(layers) > 1:
        return reduce(DataFrame.unionByName, [counts_for_rules(raw, layer) for layer in layers.values()])
    parsed = ev.with_parsed_json(raw, F.col("value"), _merged_key_schema(paths))
    per_rule = []
    for r, path in zip(rules, paths):
        key = _key_column("_parsed", path)
        per_rule.append(
            F.when(
                F.col("_is_object") & key.isNotNull(),
                F.struct(
                    F.lit(int(r["rule_id"])).alias("rule_id"),
                    key.alias("key_value"),
                    window_starts_containing("arrival_ts", int(r["window_seconds"]), int(r["slide_seconds"])).alias(
                        "starts"
                    ),
                ),
            )
        )
    assigned = parsed.select(F.explode(F.filter(F.array(*per_rule), lambda x: x.isNotNull())).alias("r")).select("r.*")
    counted = assigned.groupBy("rule_id", "key_value", "starts").agg(F.count(F.lit(1)).alias("events"))
    windows = counted.select("rule_id", "key_value", F.explode("starts").alias("start_s"), "events")
    return windows.groupBy("rule_id", "start_s", "key_value").agg(F.sum("events").alias("hits"))


def _what_is_counted(rule: dict) -> tuple:
    return tuple(rule[name] for name in ("source_table", "key_path", "window_seconds", "slide_seconds"))


def windowed_counts_by_rule(rules_df: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Run every enabled rule over its source; returns ``OUTPUT_COLUMNS``."""
    spark = rules_df.sparkSession
    rules = enabled_rules(rules_df)
    by_source: dict[str, list[dict]] = {}
    counted: dict[tuple, int] = {}  # the first rule with each key and windows, which counts for all like it
    for r in rules:
        if r["source_table"] not in sources:
            raise KeyError(f"rule {r['rule_name']} reads unknown source {r['source_table']}")
        if _what_is_counted(r) not in counted:
            counted[_what_is_counted(r)] = r["rule_id"]
            by_source.setdefault(r["source_table"], []).append(r)
    schema = "counted_by INT, rule_id INT, rule_name STRING, window_seconds INT, threshold BIGINT, emit STRING"
    meta = spark.createDataFrame(
        [(counted[_what_is_counted(r)], r["rule_id"], r["rule_name"], r["window_seconds"], r["threshold"], r["emit"]) for r in rules], schema
    )
    parts = [counts_for_rules(sources[name], rs) for name, rs in by_source.items()]
    if not parts:
        return spark.createDataFrame(
            [], "rule_id INT, rule_name STRING, window_start TIMESTAMP, window_end TIMESTAMP, key_value STRING, hits BIGINT, flagged BOOLEAN"
        )
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    joined = counts.withColumnRenamed("rule_id", "counted_by").join(meta, "counted_by")
    flagged = F.col("hits") > F.col("threshold")
    out = joined.select(
        F.col("rule_id").cast("int").alias("rule_id"),
        "rule_name",
        F.timestamp_seconds("start_s").alias("window_start"),
        F.timestamp_seconds(F.col("start_s") + F.col("window_seconds")).alias("window_end"),
        "key_value",
        "hits",
        flagged.alias("flagged"),
        "emit",
    )
    return out.where((F.col("emit") == "all") | F.col("flagged")).select(*OUTPUT_COLUMNS)


def run_windowed_counts_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enabled row of ``detection_rules`` as its own windowed detector (key path, length, slide, threshold, emit mode)."""
    rules = read_table(spark, tables_dir, "detection_rules")
    sources = {
        "audit_stream": read_table(spark, tables_dir, "audit_stream"),
        "flat_audit_stream": read_table(spark, tables_dir, "flat_audit_stream"),
    }
    return windowed_counts_by_rule(rules, sources)


def rule_burst_episodes(rules_df: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Runs of consecutive flagged windows per rule and key, as episodes.

    Two flagged windows of a rule chain when their starts are exactly one slide
    apart (for tumbling rules: back to back). Each episode reports its first
    window start, last window end, number of windows and the largest window
    count. The ranking runs over flagged windows only, one row per rule, key
    and window.
    """
    counts = windowed_counts_by_rule(rules_df, sources).where(F.col("flagged"))
    spark = rules_df.sparkSession
    rules = enabled_rules(rules_df)
    slides = spark.createDataFrame([(int(r["rule_id"]), int(r["slide_seconds"])) for r in rules], "rule_id INT, slide_seconds INT")
    flagged = counts.join(slides, "rule_id")
    idx = F.floor(F.unix_seconds("window_start") / F.col("slide_seconds"))
    w = Window.partitionBy("rule_id", "key_value").orderBy("window_start")
    islands = flagged.withColumn("_island", idx - F.row_number().over(w))
    return (
        islands.groupBy("rule_id", "rule_name", "key_value", "_island")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count(F.lit(1)).cast("int").alias("windows"),
            F.max("hits").alias("peak_hits"),
        )
        .select("rule_id", "rule_name", "key_value", "episode_start", "episode_end", "windows", "peak_hits")
    )


def run_rule_burst_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive flagged windows of every enabled rule merged into episodes per key."""
    rules = read_table(spark, tables_dir, "detection_rules")
    sources = {
        "audit_stream": read_table(spark, tables_dir, "audit_stream"),
        "flat_audit_stream": read_table(spark, tables_dir, "flat_audit_stream"),
    }
    return rule_burst_episodes(rules, sources)
