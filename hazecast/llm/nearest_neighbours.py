"""Approximate nearest neighbour search using randomly rotated one-bit codes (RaBitQ: Gao and Long, 2024).

Each vector is encoded as its distance from a centroid, the sign bits of its rotated residual, and a bias correction
factor. These give an estimate of its inner product with any query, with a known error bound. The exact distance is
computed only if that bound does not rule the vector out of the top k.

Query blocks are cogrouped with index blocks, so a task holds at most one of each, and only the top-k results of each
block pair are shuffled further. Only the bounded sample used to fit the quantizer is collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.arrays import flatten_list_array
from hazecast.llm.frames import materialize
from hazecast.llm.text_arrays import to_binary_array, to_utf8_buffers
from hazecast.session import create_empty_df

NEIGHBOURS_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"
_CODE_SCHEMA = (
    "cell INT, radius DOUBLE, bits BINARY, alignment DOUBLE, centre_product DOUBLE"
)
_KMEANS_ITERATIONS = 10
_CELLS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Quantizer:
    """RaBitQ centroids and a matrix of orthonormal rows that rotates a zero-padded vector to one dimension per bit."""

    centroids: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        """Quantize vectors. Estimates are divided by `alignment`, the cosine between a residual and its sign vector."""
        cell = _squared_distances(vectors, self.centroids).argmin(axis=1)
        rotated = (vectors - self.centroids[cell]) @ self.rotation
        radius = np.linalg.norm(rotated, axis=1)
        packed = np.packbits(rotated > 0, axis=1)
        signs = self.signs(packed)
        return {
            "cell": cell.astype(np.int32),
            "radius": radius,
            "bits": to_binary_array(
                packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1]
            ),
            "alignment": np.divide(
                (signs * rotated).sum(axis=1),
                radius,
                out=np.ones(len(radius)),
                where=radius > 0,
            ),
            "centre_product": (signs * (self.centroids @ self.rotation)[cell]).sum(
                axis=1
            ),
        }

    def signs(self, packed: np.ndarray) -> np.ndarray:
        """Unpack rows of sign bits into unit vectors."""
        n_bits = self.rotation.shape[1]
        return np.where(
            np.unpackbits(packed, axis=1, count=n_bits), 1.0, -1.0
        ) / math.sqrt(n_bits)

    def estimate(
        self, queries: np.ndarray, codes: pa.RecordBatch, confidence: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated squared distances as [query, code], and error bounds of `confidence` standard deviations."""
        cell, radius, alignment = (
            codes[name].to_numpy() for name in ("cell", "radius", "alignment")
        )
        signs = self.signs(to_utf8_buffers(codes["bits"])[0].reshape(len(codes), -1))
        products = (
            (queries @ self.rotation) @ signs.T - codes["centre_product"].to_numpy()
        ) / alignment
        centre_dist = np.stack(
            [np.linalg.norm(queries - centre, axis=1) for centre in self.centroids],
            axis=1,
        )[:, cell]
        std_error = np.sqrt(
            np.maximum(alignment**-2 - 1, 0) / (self.rotation.shape[1] - 1)
        )
        return (
            radius**2 + centre_dist**2 - 2 * radius * products,
            2 * confidence * radius * std_error * centre_dist,
        )


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of `size` vectors (`vec_id`, `embedding` and code), and the quantizer that encoded them."""

    rows: DataFrame
    size: int
    quantizer: Quantizer | None


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` from valid rows.

    Drops null ids and vectors that are null, all zero, or contain null or non-finite values.
    """
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.where(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def build_vector_index(
    vectors: DataFrame,
    min_bits: int = 256,
    n_centroids: int = 64,
    sample_rows: int = 8192,
    seed: int = 42,
) -> VectorIndex:
    """Index all valid vectors with the most common dimensionality, preferring the smallest in a tie.

    Centroids are fitted on a sample of at most `sample_rows` rows. They affect only how tight the error bounds are.
    """
    valid_vectors = filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("dimensions")
    ).count()
    if not (
        most_common := dimension_counts.orderBy(F.desc("count"), "dimensions").first()
    ):
        return VectorIndex(valid_vectors, 0, None)
    dimensions, size = most_common
    valid_vectors = valid_vectors.where(F.size("embedding") == dimensions)

    sample_key = F.pmod(F.xxhash64("vec_id", "embedding", F.lit(seed)), F.lit(size))
    sample = (
        valid_vectors.where(sample_key < 2 * sample_rows)
        .orderBy(sample_key, "vec_id")
        .limit(sample_rows)
        .toArrow()
    )
    points = (
        _to_matrix(sample["embedding"].combine_chunks())
        if len(sample)
        else np.zeros((1, dimensions))
    )
    gaussian_matrix = np.random.default_rng(seed).standard_normal(
        (max(min_bits, dimensions), dimensions)
    )
    quantizer = Quantizer(
        _k_means(points, n_centroids), np.linalg.qr(gaussian_matrix).Q.T
    )

    @F.arrow_udf(_CODE_SCHEMA)
    def encode_udf(embeddings: pa.Array) -> pa.Array:
        batch_size = max(1, _CELLS_PER_BATCH // quantizer.rotation.shape[1])
        batches = (
            quantizer.encode(_to_matrix(embeddings[i : i + batch_size]))
            for i in range(0, len(embeddings), batch_size)
        )
        return pa.concat_arrays(
            [pa.record_batch(batch).to_struct_array() for batch in batches]
        )

    encoded = valid_vectors.withColumn("code", encode_udf("embedding")).select(
        "vec_id", "embedding", "code.*"
    )
    return VectorIndex(materialize(encoded), size, quantizer)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 2.5,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return each query's `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    `score` is the exact Euclidean distance. Ties go to the smaller id, and rows with the query's own id are excluded.
    Queries that are invalid or do not match the index dimensionality return no rows. Duplicate rows count once.
    Different vectors with the same id are separate candidates, but as queries they share one result list. Other columns
    are ignored, and the result is empty if either input is empty.

    Higher `confidence` improves recall at the cost of more exact distance computations. `block_values` is the number of
    vector components per block.
    """
    if not index.size:
        return create_empty_df(queries.sparkSession, NEIGHBOURS_SCHEMA)
    quantizer = index.quantizer
    dimensions = len(quantizer.rotation)
    query_df = materialize(
        filter_valid_vectors(queries)
        .where(F.size("embedding") == dimensions)
        .distinct()
    )
    query_blocks, index_blocks = (
        math.ceil(max(n, 1) * dimensions / block_values)
        for n in (query_df.count(), index.size)
    )

    # Only the k + 1 smallest ids of identical vectors can be in a result. Spark also limits them before the shuffle.
    id_rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    index_df = (
        index.rows.withColumn("copy", id_rank)
        .where(F.col("copy") <= k + 1)
        .dropDuplicates(["embedding", "vec_id"])
    )
    index_df = index_df.withColumn("index_block", _block_id(index_blocks)).withColumn(
        "query_block", _explode_block_ids(query_blocks)
    )
    query_df = query_df.withColumn("query_block", _block_id(query_blocks)).withColumn(
        "index_block", _explode_block_ids(index_blocks)
    )

    def search(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        return pa.Table.from_batches(
            _search_block(query_rows, index_rows, quantizer, k, confidence), schema
        )

    block_keys = ["query_block", "index_block"]
    candidates = query_df.groupBy(block_keys).cogroup(index_df.groupBy(block_keys))
    candidates = candidates.applyInArrow(
        search, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return (
        flatten_list_array(embeddings)[0]
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ others.T
        + (others**2).sum(axis=1)
    )


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[:n_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        for cell in np.unique(assignments):
            centroids[cell] = points[assignments == cell].mean(axis=0)
    return centroids


def _search_block(
    query_rows: pa.Table,
    index_rows: pa.Table,
    quantizer: Quantizer,
    k: int,
    confidence: float,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k rows, pruning candidates whose lower bound exceeds the current k-th exact distance."""
    batch_size = math.isqrt(_CELLS_PER_BATCH)
    index_batches = index_rows.combine_chunks().to_batches(batch_size)
    for query_batch in query_rows.combine_chunks().to_batches(batch_size):
        query_ids = query_batch["vec_id"].to_numpy()
        query_vectors = _to_matrix(query_batch["embedding"])
        top_k = _TopKNeighbours(query_vectors, k)
        for index_batch in index_batches:
            ids = index_batch["vec_id"].to_numpy()
            vectors = _to_matrix(index_batch["embedding"])
            estimates, error_bounds = quantizer.estimate(
                query_vectors, index_batch, confidence
            )
            pending = query_ids[:, None] != ids
            if np.isinf(top_k.limits).any():
                initial_candidates = np.zeros_like(pending)
                np.put_along_axis(
                    initial_candidates,
                    np.argsort(estimates, axis=1)[:, : k + 1],
                    True,
                    axis=1,
                )
                top_k.measure(initial_candidates & pending, ids, vectors)
                pending &= ~initial_candidates
            # The tolerance covers floating-point rounding when the error bound is zero.
            pruned = estimates - error_bounds > top_k.limits[:, None] ** 2 * (1 + 1e-9)
            top_k.measure(pending & ~pruned, ids, vectors)
        yield pa.record_batch(
            {
                "query_id": query_ids[top_k.query],
                "vec_id": top_k.ids,
                "score": top_k.scores,
            }
        )


class _TopKNeighbours:
    """Tracks the k nearest neighbours found so far, and the k-th distance, for each query in a batch."""

    def __init__(self, query_vectors: np.ndarray, k: int):
        self._points, self._k = query_vectors, k
        self.query = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.limits = np.full(len(query_vectors), np.inf)

    def measure(self, mask: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compute exact distances for the [query, row] pairs selected by `mask`, and update the top k."""
        pairs = np.stack(np.nonzero(mask))
        batch_size = max(1, _CELLS_PER_BATCH // vectors.shape[1])
        for query_idx, row_idx in (
            pairs[:, i : i + batch_size] for i in range(0, pairs.shape[1], batch_size)
        ):
            scores = np.append(
                self.scores,
                np.linalg.norm(self._points[query_idx] - vectors[row_idx], axis=1),
            )
            query_idx = np.append(self.query, query_idx)
            candidate_ids = np.append(self.ids, ids[row_idx])
            order = np.lexsort((candidate_ids, scores, query_idx))
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            top_k_idx = order[rank < self._k]
            kth_idx = order[rank == self._k - 1]
            self.query, self.ids, self.scores = (
                query_idx[top_k_idx],
                candidate_ids[top_k_idx],
                scores[top_k_idx],
            )
            self.limits[query_idx[kth_idx]] = scores[kth_idx]
