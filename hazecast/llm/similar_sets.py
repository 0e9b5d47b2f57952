"""Exact Jaccard clustering of sets within candidate groups, without materializing a row per pair.

Each task compares the sets in one block pairwise and returns one edge per set. For groups larger than one block:

1. Compare each set with its hub only. Sets matching the same hub form a cluster (`family`) and need no pairwise
   comparison. This handles any number of large near-duplicate groups in linear time.
2. Rank the clusters by size. Any other edge connects a lower-ranked cluster to a higher-ranked one, so its lower-ranked
   set has most of its elements in higher-ranked clusters. Counting those elements prunes nearly all sets, such as those
   that share only one passage.
3. Replicate the few remaining probe sets (`is_guest`) to every block of potential matches.

No edge is missed, and no task holds more than two blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
    run_offsets,
)
from hazecast.llm.components import connected_components
from hazecast.llm.frames import hint_shuffle_hash, materialize

_ELEMENTS_PER_SET = 1 << 10
_RARE_ELEMENT_THRESHOLD = 8
_COLUMNS_PER_BATCH = 1 << 11


def cluster_similar_sets(
    members: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return the connected `component` of each `node`, linking sets with Jaccard similarity of at least `threshold`.

    Each component is identified by one of its nodes. `members` must be materialized and contain a `group`, a unique
    `node`, its distinct `elements`, and a `hub` (the member it most likely matches). The choice of hub affects only
    performance, not the result.
    """
    groups = materialize(
        members.groupBy("group").agg(_blocks_needed(block_size).alias("blocks"))
    )
    members = materialize(members.join(hint_shuffle_hash(groups), "group"))
    single_block_roots = _roots(members.where("blocks = 1"), threshold)
    if groups.where("blocks > 1").isEmpty():
        return single_block_roots

    multi_block = materialize(
        _with_hub_clusters(members.where("blocks > 1"), threshold)
    )
    candidates = materialize(
        multi_block.join(
            hint_shuffle_hash(_cross_cluster_candidates(multi_block, threshold)), "node"
        )
    )
    aggs = _blocks_needed(block_size).alias("blocks"), _blocks_needed(
        block_size, "is_guest"
    ).alias("parties")
    targets = candidates.join(
        hint_shuffle_hash(
            materialize(candidates.groupBy("group").agg(*aggs).where("parties > 0"))
        ),
        "group",
    )
    probes = targets.where("is_guest").withColumns(
        {"party": _block_id("parties"), "block": F.explode(_all_block_ids("blocks"))}
    )
    targets = targets.withColumns(
        {"party": F.explode(_all_block_ids("parties")), "block": _block_id("blocks")}
    )
    edges = _roots(probes.unionByName(targets), threshold, "block", "party")

    components = connected_components(
        edges.union(multi_block.select("node", "family")).toDF("node", "other")
    )
    return single_block_roots.union(
        multi_block.join(components, "node", "left").select(
            "node", F.coalesce("component", "node")
        )
    )


def intersection_sizes(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes, using matrix products for frequent elements and pair counts for rare ones."""
    num_sets = len(offsets) - 1
    order = np.argsort(elements)
    runs = run_offsets(elements[order])
    set_ids = list_parent_indices(offsets)[order]
    starts, freqs = runs[:-1], np.diff(runs)
    overlaps = np.zeros((num_sets, num_sets), np.int64)
    for freq in range(2, min(_RARE_ELEMENT_THRESHOLD, num_sets) + 1):
        postings = set_ids[starts[freqs == freq] + np.arange(freq)[:, None]]
        for left_ids in postings:
            np.add.at(overlaps.ravel(), (left_ids * num_sets + postings).ravel(), 1)

    starts, freqs = (
        starts[freqs > _RARE_ELEMENT_THRESHOLD],
        freqs[freqs > _RARE_ELEMENT_THRESHOLD],
    )
    for batch in (
        slice(i, i + _COLUMNS_PER_BATCH)
        for i in range(0, len(starts), _COLUMNS_PER_BATCH)
    ):
        incidence = np.zeros((num_sets, len(starts[batch])), np.float32)
        incidence[
            set_ids[ranges(starts[batch], freqs[batch])],
            list_parent_indices(lengths_to_offsets(freqs[batch])),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, np.diff(offsets))
    return overlaps


def _roots(members: DataFrame, threshold: float, *task: str) -> DataFrame:
    """Return each set's local `component` among the sets with the same group and `task` column values."""

    def find_components(sets: pa.Table) -> pa.Table:
        sets = sets.sort_by("node")
        elements, offsets = flatten_list_array(sets["elements"].combine_chunks())
        overlaps = intersection_sizes(elements, offsets)
        sizes = np.diff(offsets)
        adjacency = overlaps / (sizes[:, None] + sizes - overlaps) >= threshold
        roots = np.arange(len(sets))
        while (
            (min_roots := np.where(adjacency, roots, len(sets)).min(axis=1)) != roots
        ).any():
            roots = min_roots[min_roots]
        return pa.table({"node": sets["node"], "component": sets["node"].take(roots)})

    # Repartition explicitly: input already partitioned by group would otherwise keep all of a group's blocks in one task.
    blocks = members.select("group", *task, "node", "elements").repartition(
        "group", *task
    )
    return blocks.groupBy("group", *task).applyInArrow(
        find_components, "node BIGINT, component BIGINT"
    )


def _with_hub_clusters(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each set a cluster ID (`family`): its hub if the two are similar, otherwise its own node."""
    hubs = members.select("node", "elements").toDF("hub", "hub_elements")
    overlap = F.size(F.array_intersect("elements", "hub_elements"))
    is_similar = (
        overlap / (F.size("elements") + F.size("hub_elements") - overlap) >= threshold
    )
    cluster_id = (
        F.when(is_similar, F.col("hub")).otherwise(F.col("node")).alias("family")
    )
    return members.join(hubs.hint("merge"), "hub").select(
        "group", "node", "elements", cluster_id
    )


def _cross_cluster_candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Return each `node` that could match another cluster, setting `is_guest` if it could match a higher-ranked one.

    Pruning uses an upper bound on similarity: the best possible match contains every element the set shares with
    those clusters, and is as small as the smallest set containing any of those elements.
    """
    rank = F.expr(
        "shiftleft(BIGINT(log2(count)), 56) + shiftrightunsigned(xxhash64(family), 8) AS rank"
    )
    ranked = members.join(
        hint_shuffle_hash(
            materialize(members.groupBy("family").count().select("family", rank))
        ),
        "family",
    )
    exploded = ranked.selectExpr(
        "node",
        "rank",
        "size(elements) AS size",
        "explode(elements) AS element",
        "group",
    )
    exploded = exploded.withColumn("element", F.xxhash64("group", "element")).drop(
        "group"
    )
    stats = exploded.groupBy("element").agg(
        *map(F.expr, ("min(rank) lowest", "max(rank) highest", "min(size) smallest"))
    )
    cross_cluster = exploded.join(
        hint_shuffle_hash(materialize(stats.where("lowest < highest").drop("lowest"))),
        "element",
    )
    aggs = (
        "count(*) with_any",
        "count_if(rank < highest) with_higher",
        "min(smallest) smallest",
    )
    overlaps = cross_cluster.groupBy("node", "size").agg(*map(F.expr, aggs))

    def can_meet_threshold(overlap_col: str) -> Column:
        return (
            F.expr(
                f"{overlap_col} / (size - {overlap_col} + greatest(smallest, {overlap_col}))"
            )
            >= threshold
        )

    return overlaps.where(can_meet_threshold("with_any")).select(
        "node", can_meet_threshold("with_higher").alias("is_guest")
    )


def _blocks_needed(block_size: int, condition: str = "true") -> Column:
    """Compute the required block count. Each set uses one slot, or more if it is large, capped at one full block."""
    slots = F.least(F.ceil(F.size("elements") / _ELEMENTS_PER_SET), F.lit(block_size))
    return F.ceil(F.sum(F.when(F.expr(condition), slots)) / block_size)


def _block_id(count: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(count), "node"), F.col(count))


def _all_block_ids(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)
