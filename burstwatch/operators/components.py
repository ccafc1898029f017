"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstwatch.session import checkpointed


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node of distinct ``node`` to ``low`` edges has one edge, to a node without any of its own."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(edges.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    degrees = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return degrees.where("up + down > 1 and up > 0").count() == 0


def connected_components(links: DataFrame, keep: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links``.

    ``links`` has two columns of one sortable type. Each round points every node's
    neighbours at the smallest of them (first the larger neighbours, then the
    smaller ones), until all components are stars; the number of rounds grows with
    the logarithm of the longest chain. Minima are aggregated before they move, so a
    node with most of the links does no harm. The joins are merge joins: Spark would
    judge the edges by their compressed files and send them through the driver. Links
    with a null end or to the node itself are ignored. ``keep`` stores the edges of each round and reads them back.
    """
    a, b = links.columns
    ends = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    edges = keep(ends.distinct())
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), "node").alias("least"))
        larger = both.where("low > node").join(least.hint("merge"), "node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        turned = larger.join(least.hint("merge"), "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        edges = keep(turned.unionByName(least.select("node", F.col("least").alias("low"))).distinct())
    return edges.select("node", F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
