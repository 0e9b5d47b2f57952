"""Scalable connected components using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.frames import hint_shuffle_hash, materialize


def connected_components(links: DataFrame, task_links: int = 1 << 18) -> DataFrame:
    """Label each node in the (`node`, `other`) edge list with a `component`, identified by one of its node IDs.

    Each iteration splits the edges into partitions of about `task_links` and replaces each partition with star graphs
    that preserve its connectivity. Every node is then mapped to the node with the smallest hash among itself and its
    neighbours. This removes a constant fraction of the nodes on average, so even long chains converge quickly. Each
    iteration is materialized. A node's neighbours are only aggregated, never collected into a list.
    """
    links = materialize(_deduplicate_edges(links, F.col("node"), F.col("other")))
    mappings = []
    while num_edges := links.count():
        hash_cols = {
            f"{endpoint}_hash": F.xxhash64(F.lit(len(mappings)), endpoint)
            for endpoint in ("node", "other")
        }
        partition_id = F.pmod(
            F.xxhash64(*hash_cols), F.lit(num_edges // task_links + 1)
        )
        partitions = (
            links.withColumns(hash_cols)
            .withColumn("part", partition_id)
            .groupBy("part")
        )
        stars = materialize(
            partitions.applyInArrow(
                _contract_to_stars, "node BIGINT, other BIGINT, other_hash BIGINT"
            )
        )
        mappings.append(
            mapping := materialize(
                stars.groupBy("node").agg(
                    F.min_by("other", "other_hash").alias("component")
                )
            )
        )
        relabelled = stars.join(hint_shuffle_hash(mapping), "node").join(
            hint_shuffle_hash(mapping.toDF("other", "other_component")), "other"
        )
        links = materialize(
            _deduplicate_edges(relabelled, F.col("component"), F.col("other_component"))
        )

    components = mappings.pop() if mappings else links.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _deduplicate_edges(links: DataFrame, src: Column, dst: Column) -> DataFrame:
    canonical_edges = links.where(src != dst).select(
        F.least(src, dst).alias("node"), F.greatest(src, dst).alias("other")
    )
    return canonical_edges.distinct()


def _contract_to_stars(links: pa.Table) -> pa.Table:
    """Map each node to the node with the smallest hash in its local component, which may be the node itself."""
    nodes, hashes = (
        np.concatenate([links[f"node{suffix}"], links[f"other{suffix}"]])
        for suffix in ("", "_hash")
    )
    hashes, first_indices, edges = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    root = np.arange(len(hashes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    return pa.table(
        {
            "node": nodes[first_indices],
            "other": nodes[first_indices[root]],
            "other_hash": hashes[root],
        }
    )
