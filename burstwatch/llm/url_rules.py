"""Judge URLs by allow and block rules with a sort-merge range join.

A host written backwards, label by label, starts with the key of every domain
above it, so all hosts under a rule's host form one interval of the key order.
These intervals nest or are apart, never cross. Sorting the interval ends
together with the URLs and carrying the last end's stack of open rules down the
order gives each URL the rules around its host; of these, the one with the
longest fitting path and host wins.

Everything is DataFrame functions. The URLs are dealt over lanes by a hash, and
each lane sweeps a copy of the interval ends, so a host with most of the URLs is
spread evenly; the rules may be many, because lanes sort and spill them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ends each label in a key; sorts before everything that a host may hold.
_END_OF_LABEL, _AFTER_LABEL = "\u0001", "\u0002"


def url_host(url: Column) -> Column:
    """The part between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The part from the host's end up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each with an end mark."""
    clean = F.translate(host, _END_OF_LABEL + _AFTER_LABEL, "??")
    return F.concat(F.array_join(F.reverse(F.split(clean, r"\.")), _END_OF_LABEL), F.lit(_END_OF_LABEL))


def _interval_ends(rules: DataFrame) -> DataFrame:
    """Keys at which the set of open rules changes, with the stack of rules open from there on."""
    rule = F.struct("path", "verdict", F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"))
    own = rules.groupBy("host").agg(F.collect_set(rule).alias("own"))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    chains = (
        own.select("host", F.posexplode(above).alias("depth", "ancestor"))
        .join(own.select(F.col("host").alias("ancestor"), "own"), "ancestor")
        .groupBy("host")
        .agg(
            F.flatten(F.collect_list("own")).alias("inside"),
            F.flatten(F.collect_list(F.when(F.col("depth") > 0, F.col("own")))).alias("outside"),
        )
    )
    key = host_key(F.col("host"))
    after = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit(_AFTER_LABEL))
    opening = chains.select(key.alias("key"), F.col("inside").alias("stack"))
    closing = chains.select(key.alias("key"), "outside").select(after.alias("key"), F.col("outside").alias("stack"))
    return opening.unionByName(closing)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", lanes: int | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, the winning ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. The deepest host
    wins, then the longest path, then the smaller verdict. A URL that no rule fits,
    a null one or one without ``://`` gets a null rule and the ``default`` verdict.
    Rules with a null in any column are ignored and repeated ones count once.
    Columns of the result's names in ``pages`` are replaced.
    """
    lanes = lanes or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    added = ("host", "path", "rule", "verdict")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in added]
    parts = pages.select(F.struct(*kept).alias("page"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = parts.select(
        F.pmod(F.xxhash64("page"), F.lit(lanes)).cast("int").alias("lane"), host_key(F.col("host")).alias("key"), F.lit(True).alias("is_page"), "page", "host", "path"
    )
    ends = _interval_ends(rules.select("host", "path", "verdict").dropna().distinct()).select(
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), "key", F.lit(False).alias("is_page"), "stack"
    )
    sweep = Window.partitionBy("lane").orderBy("key", "is_page").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = urls.unionByName(ends, allowMissingColumns=True).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
    fitting = F.filter(F.coalesce("stack", F.array()), lambda r: F.startswith(F.col("path"), r["path"]))
    ranked = F.transform(fitting, lambda r: F.struct(r["host_length"], F.length(r["path"]), r["rule"], -F.ascii(r["verdict"]), r["verdict"].alias("verdict")))
    best = F.array_max(ranked)
    judged = swept.where("is_page").select("page", "host", "path", best.alias("best"))
    return judged.select("page.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
