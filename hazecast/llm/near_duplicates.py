"""Clusters near-duplicate documents using DartMinHash signatures of their word shingles.

Exact duplicates are first collapsed into a single node. Texts that match on an LSH band are each linked to that
bucket's most central text, which needs one row per text rather than one per pair. The connected components of these
edges form candidate groups, which `similar_sets` then clusters by exact similarity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    GOLDEN,
    hash_tuples,
    to_list_array,
    lengths_to_offsets,
    ranges,
)
from hazecast.llm.components import connected_components
from hazecast.llm.dart_minhash import dart_signatures, shingle_counts
from hazecast.llm.frames import hint_shuffle_hash, materialize, sanitize_text
from hazecast.llm.similar_sets import cluster_similar_sets
from hazecast.llm.text_arrays import text_slices

# This composite key identifies a row even if its id is null or reused, and avoids join skew from duplicate texts.
_ROW_KEY_COLUMNS = ["doc_key", "digest"]
_NULL_ID_SENTINEL = 2**63 - 1


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 6,
    block_texts: int = 512,
) -> DataFrame:
    """Return each row's `doc_id`, its cluster's smallest id as `class_id`, and whether it `is_duplicate` of that row.

    Two texts match if the weighted Jaccard similarity of their shingle counts is at least `threshold`, and clusters are
    the connected components of those matches. Similarities are exact, so there are no false positives. A match with
    similarity s is missed with probability at most (1 - s^band_size)^bands: with the defaults, 6 in 100,000 at 0.8 and
    3 in 10^7 at 0.85.

    A null text is treated as empty, and a text without words matches only its exact duplicates. Null ids sort last.
    Rows with the same id and text get the same result. Texts are never truncated, other columns are ignored, and empty
    input returns no rows.
    """
    row_keys, assignments, representatives = _classes(
        docs, threshold, shingle_words, bands, band_size, block_texts
    )
    return (
        row_keys.join(assignments, "digest")
        .join(representatives, "component")
        .select(
            F.nullif("doc_key", F.lit(_NULL_ID_SENTINEL)).alias("doc_id"),
            F.nullif("leader.doc_key", F.lit(_NULL_ID_SENTINEL)).alias("class_id"),
            (F.struct(*_ROW_KEY_COLUMNS) != F.col("leader")).alias("is_duplicate"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 6,
    block_texts: int = 512,
) -> DataFrame:
    """Keep exactly one unchanged row per cluster, choosing one with the smallest id. See `cluster_near_duplicates`."""
    *_, representatives = _classes(
        docs, threshold, shingle_words, bands, band_size, block_texts
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), *_row_key(docs))
    canonical_docs = keyed_docs.join(
        hint_shuffle_hash(representatives.select("leader.*")),
        _ROW_KEY_COLUMNS,
        "left_semi",
    )
    row_number = F.row_number().over(
        Window.partitionBy(_ROW_KEY_COLUMNS).orderBy("digest")
    )
    return (
        canonical_docs.withColumn("number", row_number)
        .where("number = 1")
        .select("doc.*")
    )


def _row_key(docs: DataFrame) -> list[Column]:
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [
        doc_key.alias("doc_key"),
        F.unhex(F.left(F.sha2(sanitize_text(docs), 256), F.lit(32))).alias("digest"),
    ]


def _classes(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    bands: int,
    band_size: int,
    block_texts: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row keys, the `component` of each text `digest`, and each component's representative (`leader`)."""

    def compute_lsh_buckets(texts: pa.Array) -> pa.Array:
        shingles, counts, offsets = shingle_counts(texts, shingle_words)
        signatures = dart_signatures(shingles, counts, offsets, bands * band_size)[
            np.diff(offsets) > 0
        ]
        buckets = hash_tuples(signatures.reshape(-1, band_size).T).view(np.int64)
        return to_list_array(buckets, lengths_to_offsets(np.diff(offsets) > 0) * bands)

    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        """Number each shingle's occurrences so that weighted Jaccard similarity reduces to set Jaccard similarity."""
        shingles, counts, offsets = shingle_counts(texts, shingle_words)
        occurrence_hashes = (
            np.repeat(shingles, counts) + ranges(0, counts).view(np.uint64) * GOLDEN
        )
        return to_list_array(
            occurrence_hashes.view(np.int64), lengths_to_offsets(counts)[offsets]
        )

    def hash_texts(hash_fn) -> Column:
        @F.arrow_udf("ARRAY<BIGINT>")
        def hash_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [hash_fn(texts[text_slice]) for text_slice in text_slices(texts)]
            )

        return hash_udf("text")

    texts = docs.select(*_row_key(docs), sanitize_text(docs).alias("text"))
    hashed_docs = materialize(
        texts.select(
            *_ROW_KEY_COLUMNS, hash_texts(compute_lsh_buckets).alias("buckets")
        )
    )
    nodes = hashed_docs.groupBy("digest").agg(
        F.min("doc_key").alias("doc_key"), F.first("buckets").alias("buckets")
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    candidates = materialize(
        _candidate_groups(nodes).join(nodes.drop("buckets"), "node")
    )
    members = texts.join(
        hint_shuffle_hash(candidates), _ROW_KEY_COLUMNS
    ).dropDuplicates(_ROW_KEY_COLUMNS)
    members = materialize(
        members.select(
            "group", "node", "hub", hash_texts(build_shingle_sets).alias("elements")
        )
    )

    assignments = nodes.join(
        cluster_similar_sets(members, threshold, block_texts), "node", "left"
    )
    assignments = materialize(
        assignments.select(
            *_ROW_KEY_COLUMNS, F.coalesce("component", "node").alias("component")
        )
    )
    representatives = materialize(
        assignments.groupBy("component").agg(
            F.min(F.struct(*_ROW_KEY_COLUMNS)).alias("leader")
        )
    )
    return (
        hashed_docs.select(*_ROW_KEY_COLUMNS),
        assignments.drop("doc_key"),
        representatives,
    )


def _candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return the candidate `group` and `hub` of each `node` that shares an LSH bucket.

    A bucket's centre is the node with the largest total bucket size, which among near-duplicates is one close to the
    original. A node's `hub` is the other node that is most often the centre of its buckets.
    """
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = entries.join(
        hint_shuffle_hash(
            materialize(entries.groupBy("bucket").count().where("count > 1"))
        ),
        "bucket",
    )
    shared = materialize(
        shared.withColumn(
            "centrality", F.sum("count").over(Window.partitionBy("node"))
        ).drop("count")
    )
    centres = materialize(
        shared.groupBy("bucket").agg(
            F.max_by("node", F.struct("centrality", "node")).alias("other")
        )
    )
    edges = materialize(
        shared.join(hint_shuffle_hash(centres), "bucket")
        .groupBy("node", "other")
        .count()
    )
    hubs = edges.groupBy("node").agg(
        F.expr("max_by(other, struct(other != node, count, other)) AS hub")
    )
    return (
        connected_components(edges.select("node", "other"))
        .toDF("node", "group")
        .join(hubs, "node")
    )
