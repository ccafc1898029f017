"""Link documents whose sets of word shingles are nearly equal, with a grouped prefix join.

The join is exact. All sets are ordered by shingle fingerprint. Two sets with a
Jaccard similarity of at least ``t`` share an element among the first
``n - ceil(t n) + 1`` of each (the prefix), and their sizes differ by a factor of
at most ``1 / t``. The steps:

1. Equal sets become one class, which every later step handles once.
2. A set with more elements of its own than a partner may lack has no partner.
   This is counted on a fixed share of all shingles, chosen by fingerprint, and
   leaves only the few sets that may have partners.
3. Sets with equal prefixes and sizes are collapsed into one group. Groups meet at
   each prefix shingle and size range; a meeting is named by its smallest group,
   so near copies that meet at many shingles gather under a few names.
4. The members of each gathering are expanded. Their prefixes alone rule out most
   that only share a common phrase; the others are verified. Only links that
   connect something new are kept, so a family of near copies yields one link for
   each member instead of all pairs. A gathering too large for one task is cut
   into blocks, and every pair of blocks is verified.

All joins are merge joins, since every table here grows with the documents and a
broadcast would gather it in the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstwatch.llm.bitmap import key_bitmap, may_hold
from burstwatch.llm.components import connected_components
from burstwatch.llm.storage import stored
from burstwatch.llm.words import NON_SPACE, in_slices, lists, mix, shingles, signed, words_of

#: Shingles that a task may hold of one gathering, at eight bytes each.
BLOCK_SHINGLES = 1 << 22


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; all words make one shingle if they are fewer than ``width``."""
    for run in words_of(column, NON_SPACE):
        keys = shingles(run.hashes, width)
        for a, b in zip(run.bounds, run.bounds[1:], strict=False):
            yield np.unique(keys[a : b - width + 1] if b - a >= width else shingles(run.hashes[a:b], int(b - a))[: b - a])


def _digest(values: np.ndarray) -> int:
    """A 64-bit digest of a set, the same in any order."""
    return int(mix(mix(values + np.uint64(1)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(values))).view(np.int64)[0])


def _prefix(n: int, percent: int) -> int:
    """How many of a set's first elements must hold one of every partner's."""
    return n - -(-percent * n // 100) + 1


def _sketch(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document the size and digest of its set, and the set's share of the sampled fingerprints."""
    below = np.uint64(min(1.0, 2 * (1 - percent / 100)) * (2**64 - 2**12))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sizes, digests, samples = [], [], []
            for own in _sets(batch["text"], width):
                sizes.append(len(own))
                digests.append(_digest(own))
                samples.append(own[: np.searchsorted(own, below)])
            sample = lists(signed(np.concatenate(samples or [np.zeros(0, np.uint64)])), np.array([len(s) for s in samples], np.int64), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), sample], names)

    names = ["doc_id", "n_shingles", "digest", "sample"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(sketch, f"doc_id {kind}, n_shingles bigint, digest bigint, sample array<bigint>")


def _members(texts: DataFrame, candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """The sets of the candidate classes, with their prefixes.

    A bitmap of the candidates' ids keeps almost all other texts from being cut
    into shingles. The few that pass by chance do no harm: they are verified too.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            batch = batch.filter(pa.array(may_hold(bitmap, batch["key"].to_numpy().view(np.uint64))))
            sets = list(_sets(batch["text"], width))
            filled = np.array([len(own) > 0 for own in sets], bool)
            batch, sets = batch.filter(pa.array(filled)), [own for own in sets if len(own)]
            parts = [[own[: _prefix(len(own), percent)] for own in sets], sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["class_id"],
                    pa.array([len(own) for own in sets], pa.int64()),
                    *(lists(signed(np.concatenate([np.zeros(0, np.uint64), *part])), np.array([len(x) for x in part], np.int64), pa.int64()) for part in parts),
                ],
                ["class_id", "n", "prefix", "shingles"],
            )

    bitmap = key_bitmap(candidates.select(F.xxhash64("class_id").alias("key")))
    kind = candidates.schema["class_id"].dataType.simpleString()
    keyed = texts.where("doc_id is not null").select(F.col("doc_id").alias("class_id"), F.xxhash64("doc_id").alias("key"), "text")
    return keyed.mapInArrow(members, f"class_id {kind}, n bigint, prefix array<bigint>, shingles array<bigint>")


def spanning_links(sizes: np.ndarray, lengths: np.ndarray, values: np.ndarray, percent: int, linked: Callable) -> np.ndarray:
    """For each of some sets the first set of its component; the sets must be sorted by size.

    ``values`` holds ``lengths[i]`` elements of each set ``i``, one set after
    another. Every set is compared with all sets of a fitting size that no component
    has reached yet; ``linked(own, others, common)`` judges by the elements in common.
    """
    codes = np.unique(values, return_inverse=True)[1]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    # The sets with element c are holders[first[c]:first[c + 1]].
    holders = np.repeat(np.arange(len(sizes)), lengths)[np.argsort(codes, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(codes))])
    root = np.full(len(sizes), -1)
    left, reached = len(sizes), 0
    for seed in range(len(sizes)):
        if root[seed] >= 0:
            continue
        root[seed] = seed
        reached += 1
        waiting = [seed]
        while waiting:
            own = waiting.pop()
            low = np.searchsorted(sizes, -(-percent * sizes[own] // 100))
            high = np.searchsorted(sizes, 100 * sizes[own] // percent, side="right")
            mine = codes[bounds[own] : bounds[own + 1]]
            counts = first[mine + 1] - first[mine]
            met = holders[np.repeat(first[mine] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
            common = np.bincount(met[(met >= low) & (met < high)] - low)
            others = np.flatnonzero(common)
            common, others = common[others], others + low
            new = others[linked(own, others, common) & (root[others] < 0)]
            root[new] = seed
            reached += len(new)
            waiting.extend(new.tolist())
            if reached * 4 > left:  # drop what has been reached, now and then
                stay = root[holders] < 0
                holders, first = holders[stay], np.concatenate([[0], np.cumsum(stay)])[first]
                left, reached = left - reached, 0
    return root


def _in_blocks(gathered: DataFrame, load: Column, limit: int) -> DataFrame:
    """Members (``hub``, ``class_id``, ``n``) dealt to tasks that hold at most about ``limit`` of ``load``.

    A gathering that is larger is cut into blocks, and each member goes to every
    pair of blocks with its own. Gatherings of one member are left out.
    """
    blocks = gathered.groupBy("hub").agg(F.ceil(F.sum(load) * 2 / limit).cast("int").alias("blocks"), F.count("*").alias("met"))
    placed = gathered.join(blocks.where("met > 1").hint("merge"), "hub")
    block = F.pmod(F.xxhash64("class_id"), "blocks").cast("int")
    placed = placed.select("hub", "class_id", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return placed.select("hub", "class_id", F.least("block", "other").alias("first_block"), F.greatest("block", "other").alias("second_block"))


def _sorted_sets(table: pa.Table, column: str) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    table = table.sort_by([("n", "ascending"), ("class_id", "ascending")]).combine_chunks()
    lengths = pc.list_value_length(table[column]).to_numpy()
    return table, table["n"].to_numpy(), lengths.astype(np.int64), table[column].combine_chunks().flatten().to_numpy()


def _as_links(table: pa.Table, root: np.ndarray) -> pa.Table:
    """Every member that is not the first of its component, with the first one."""
    moved = np.flatnonzero(root != np.arange(len(root)))
    ids = table["class_id"].combine_chunks()
    return pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(root[moved]))})


def _plausible(gathered: DataFrame, members: DataFrame, percent: int, limit: int) -> DataFrame:
    """Links that are possible within each gathering as far as the prefixes tell, as in ``_verified``.

    The set whose prefix ends first in the order of all shingles can share no more
    than the shingles common to both prefixes and all that follow its own prefix.
    """

    def screen(table: pa.Table) -> pa.Table:
        table, sizes, lengths, values = _sorted_sets(table, "prefix")
        last = values.view(np.uint64)[np.cumsum(lengths) - 1]

        def may_link(own: int, others: np.ndarray, common: np.ndarray) -> np.ndarray:
            rest = np.where(last[others] <= last[own], sizes[others] - lengths[others], sizes[own] - lengths[own])
            return (common > 0) & ((100 + percent) * (common + rest) >= percent * (sizes[own] + sizes[others]))

        root = spanning_links(sizes, lengths, values, percent, may_link)
        return _as_links(table, root)

    kind = members.schema["class_id"].dataType.simpleString()
    prefix_length = F.col("n") * (100 - percent) / 100 + 1
    placed = _in_blocks(gathered, prefix_length, limit).join(members.select("class_id", "n", "prefix").hint("merge"), "class_id")
    return placed.groupBy("hub", "first_block", "second_block").applyInArrow(screen, f"a {kind}, b {kind}")


def _verified(gathered: DataFrame, members: DataFrame, percent: int, limit: int) -> DataFrame:
    """Links within each gathering, as (class, first class of its component)."""

    def verify(table: pa.Table) -> pa.Table:
        table, sizes, lengths, values = _sorted_sets(table, "shingles")

        def similar(own: int, others: np.ndarray, common: np.ndarray) -> np.ndarray:
            return 100 * common >= percent * (sizes[own] + sizes[others] - common)

        root = spanning_links(sizes, lengths, values, percent, similar)
        return _as_links(table, root)

    kind = members.schema["class_id"].dataType.simpleString()
    placed = _in_blocks(gathered, F.col("n"), limit).join(members.select("class_id", "n", "shingles").hint("merge"), "class_id")
    return placed.groupBy("hub", "first_block", "second_block").applyInArrow(verify, f"a {kind}, b {kind}")


def link_similar_documents(
    documents: DataFrame, doc_id: str = "doc_id", width: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Per document row its number of distinct shingles and its component of linked documents.

    Shingles are ``width`` consecutive words (runs of non-space characters, A-Z in
    lower case) of ``text``; a text of fewer words is one shingle. Two documents
    link when ``100 * |intersection| >= percent * |union|``. ``component_id`` is the
    smallest id reachable by links, itself included. Null and empty texts have no
    shingles and link with nothing. Rows with a null id link with nothing and get a
    null component. Rows that share an id count as one document for the links and
    keep a row each. Other columns are ignored.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), "text")
    # The samples are cut from the texts a second time: stored, they would fill more disk than all else here.
    sampled = _sketch(texts, width, percent)
    sketch = stored(sampled.drop("sample"), "shingle-sketch")
    some = "n_shingles > 0 and doc_id is not null"
    known = sketch.where(some)
    classes = known.groupBy("digest").agg(F.min("doc_id").alias("class_id"), F.min("n_shingles").alias("n"), F.count("*").alias("copies"))
    classes = stored(classes, "shingle-classes")

    holders = sampled.where(some).select("digest", F.explode("sample").alias("shingle")).groupBy("shingle")
    own = holders.agg(F.min("digest").alias("digest"), F.max("digest").alias("last")).where("digest = last")
    own = own.groupBy("digest").agg(F.count("*").alias("own"))
    spare = F.col("n") - F.ceil(F.lit(percent) * F.col("n") / 100)
    candidates = classes.join(own.hint("merge"), "digest", "left").where(F.coalesce("own", F.lit(0)) <= spare).select("class_id")
    members = _members(texts, candidates, width, percent)
    members = stored(members.withColumn("prefix_digest", F.xxhash64("n", "prefix")), "shingle-members")

    groups = members.groupBy("n", "prefix_digest").agg(F.min("class_id").alias("group_id"), F.count("*").alias("size"), F.any_value("prefix").alias("prefix"))
    # Sizes that may link fall into the same or neighbouring ranges, so each group joins its own and the next.
    size_range = F.floor(F.log("n") / max(1e-9, math.log(100 / percent)) + 1e-9)
    ranges = F.explode(F.array(size_range, size_range + 1)).alias("range")
    meeting = groups.select("group_id", "size", F.explode("prefix").alias("shingle"), "n").select("group_id", "size", "shingle", ranges)
    hubs = meeting.groupBy("shingle", "range").agg(F.min("group_id").alias("hub"), F.sum("size").alias("met")).where("met > 1")
    gatherings = meeting.join(hubs.hint("merge"), ["shingle", "range"]).select("hub", "group_id").distinct()

    named = groups.select("n", "prefix_digest", "group_id").join(gatherings.hint("merge"), "group_id")
    met = members.select("class_id", "n", "prefix_digest").join(named.hint("merge"), ["n", "prefix_digest"]).select("hub", "class_id", "n")
    # Gatherings that overlap become one, so each set travels to its verification once.
    plausible = connected_components(_plausible(stored(met, "gatherings"), members, percent, block_shingles))
    plausible = plausible.select(F.col("component").alias("hub"), F.col("node").alias("class_id"))
    plausible = stored(plausible.join(members.select("class_id", "n").hint("merge"), "class_id"), "plausible-gatherings")
    links = _verified(plausible, members, percent, block_shingles)

    components = connected_components(links)
    linked = classes.join(components.hint("merge"), classes.class_id == components.node, "left").where("copies > 1 or component is not null")
    linked = linked.select("digest", F.coalesce("component", "class_id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component"))
    return sketch.select("doc_id", "n_shingles", "digest").join(linked.hint("merge"), "digest", "left").select(
        F.col("doc_id").alias(doc_id), "n_shingles", F.coalesce(component, "doc_id").alias("component_id")
    )
