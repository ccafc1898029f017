"""Link nearly equal embeddings by comparing all vectors of a label, block by block.

1. Equal vectors with equal labels become one node.
2. The nodes of a label are dealt into blocks, and each pair of blocks is compared
   in full, so no link is missed however the vectors lie. A pair of blocks returns
   one row per node, never a list of pairs: how many vectors the node links with
   there, and the first node that it is connected with.
3. The rows' sums are the link counts, and their connections give the components.

The number of comparisons grows with the square of a label's distinct vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstwatch.llm.components import connected_components
from burstwatch.llm.storage import stored

#: Vectors compared at once, and from which a label is dealt into blocks.
TILE = 2048
#: Blocks of a label, until they would hold more than ``BLOCK_VALUES`` numbers each.
BLOCKS = 8
BLOCK_VALUES = 1 << 21


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a list column whose lists have one length."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _nodes(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ids with their node (null if the vector links with nothing), and the nodes."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.withColumn("node", F.when(usable, F.xxhash64("label", F.size("embedding"), "embedding")))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.any_value("label").alias("label"), F.any_value("embedding").alias("embedding")
    )
    return rows.select("vec_id", "node"), nodes.withColumn("dims", F.size("embedding"))


def _connect(first: np.ndarray, one: slice, two: slice, linked: np.ndarray) -> np.ndarray:
    """``first``, the first vector that each is connected with, after adding the links between two ranges."""
    while True:
        apart = linked & (first[one, None] != first[two])
        rows, columns = np.flatnonzero(apart.any(axis=1)), np.flatnonzero(apart.any(axis=0))
        if not len(rows):
            return first
        a = np.concatenate([first[one][rows], first[one][apart[:, columns].argmax(axis=0)]])
        b = np.concatenate([first[two][apart[rows].argmax(axis=1)], first[two][columns]])
        np.minimum.at(first, np.maximum(a, b), np.minimum(a, b))
        while (first[first] != first).any():
            first = first[first]


def _block_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """For each node and pair of blocks, the number of vectors it links with and a node it is connected with."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("block").combine_chunks()
        unit, copies, node = _matrix(table["embedding"].combine_chunks()), table["copies"].to_numpy(), table["node"].to_numpy()
        same = table["first_block"][0].as_py() == table["second_block"][0].as_py()
        middle = int((table["block"].to_numpy() == table["first_block"][0].as_py()).sum())
        links, first = np.zeros(len(unit), np.int64), np.arange(len(unit))
        for i in range(0, middle, TILE):
            one = slice(i, min(i + TILE, middle))
            for j in range(i if same else middle, len(unit), TILE):
                two = slice(j, min(j + TILE, len(unit)))
                linked = unit[one] @ unit[two].T >= threshold
                if one == two:
                    np.fill_diagonal(linked, False)
                if linked.any():
                    links[one] += linked @ copies[two]
                    if one != two:
                        links[two] += copies[one] @ linked
                    first = _connect(first, one, two, linked)
        some = links > 0
        return pa.table({"node": node[some], "links": links[some], "first": node[first][some]})

    sizes = nodes.groupBy("label", "dims").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.greatest(F.least(F.ceil(F.col("n") / TILE), F.lit(BLOCKS)), F.ceil(F.col("n") * F.col("dims") / BLOCK_VALUES)).cast("int")
    placed = nodes.join(sizes.withColumn("blocks", blocks), ["label", "dims"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = [F.least("block", "other").alias("first_block"), F.greatest("block", "other").alias("second_block")]
    placed = placed.select("label", "dims", *pair, "block", "node", "copies", "embedding")
    return placed.groupBy("label", "dims", "first_block", "second_block").applyInArrow(compare, "node bigint, links bigint, first bigint")


def link_embeddings(vectors: DataFrame, vec_id: str = "vec_id", threshold: float = 0.98) -> DataFrame:
    """Per vector row the number of vectors it links with and its component.

    ``vectors`` has an id, an ``embedding`` array and a ``label``. Two vectors link
    when their labels are equal and their cosine is at least ``threshold``.
    ``component_id`` is the smallest id reachable by links, itself included. Vectors
    that are null, zero or of another length, that hold null or non-finite
    components, or have a null label or id link with nothing. Rows that share an id
    keep a row each. Other columns are ignored.
    """
    given = vectors.select(F.col(vec_id).alias("vec_id"), "embedding", "label")
    rows, nodes = _nodes(given)
    nodes = stored(nodes, "vector-nodes")
    links = stored(_block_links(nodes, threshold), "vector-links")
    components = stored(connected_components(links.select("node", "first")), "vector-components")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    smallest = components.join(nodes.select("node", "vec_id"), "node").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    placed = components.join(smallest, "component").select("node", "component_id")
    linked = nodes.where("copies > 1").select("node").unionByName(components.select("node")).distinct().join(nodes.drop("embedding"), "node")
    linked = linked.join(placed, "node", "left").join(counts, "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(linked, "node", "left").select(
        F.col("vec_id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
