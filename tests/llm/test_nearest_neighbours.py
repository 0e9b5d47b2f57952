"""Tests for nearest-neighbour recall against brute force, exact distances and quantization error bounds."""

import math

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm import queries
from hazecast.llm.nearest_neighbours import build_vector_index, nearest_neighbours
from tests.llm.corpora import make_df, read_input_rows, tables, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))
    )


def validate_and_compute_recall(results, vectors, query_ids):
    """Assert that neighbours are ranked correctly and have exact distances, then return recall@10."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        neighbours = sorted(
            (row.rank, row.score, row.vec_id)
            for row in results
            if row.query_id == query_id
        )
        ranks, scores, ids = map(list, zip(*neighbours))
        assert ranks == list(range(1, 11)) and list(zip(scores, ids)) == sorted(
            zip(scores, ids)
        )
        assert scores == pytest.approx(distances[ids], rel=1e-13)
        hits += len({*ids} & {*np.argsort(distances, kind="stable")[:10]})
    return hits / (10 * len(query_ids))


def test_recall_with_clustered_and_duplicate_vectors_in_small_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(100, 8, (12, 20))[rng.integers(0, 12, 2400)] + rng.normal(
        0, 1, (2400, 20)
    )
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(np.float64)
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    index = build_vector_index(vectors_df, sample_rows=300)
    assert index.rows.count() == len(vectors)
    results = nearest_neighbours(
        index, vectors_df.where("vec_id % 7 = 0"), block_values=6000
    ).collect()
    assert validate_and_compute_recall(results, vectors, range(0, 2400, 7)) >= 0.98


def test_distance_estimates_stay_within_bounds_and_prune_most_candidates(spark):
    vectors = np.random.default_rng(2).normal(0, 1, (3000, 64)).astype(np.float32)
    index = build_vector_index(make_vectors_df(spark, enumerate(vectors.tolist())))
    codes = index.rows.toArrow().sort_by("vec_id").combine_chunks().to_batches()[0]
    estimates, error_bounds = index.quantizer.estimate(
        vectors[:30].astype(np.float64), codes, confidence=2.5
    )
    exact = ((vectors[:30, None] - vectors) ** 2).sum(axis=2)
    assert (np.abs(estimates - exact) <= error_bounds).mean() > 0.98
    assert abs((estimates - exact).mean()) < 0.01 * error_bounds.mean()
    assert (estimates - error_bounds > np.sort(exact, axis=1)[:, 10:11]).mean() > 0.9


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1, 0]), (2, [1, 3]), (2, [1, 3]), (3, [1, -3]), (4, [1, 0])]
    invalid_rows = [
        *enumerate([None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1], [1]], 5),
        (None, [1, 1]),
    ]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows)
    index = build_vector_index(vectors_df)
    neighbours_df = nearest_neighbours(
        index, vectors_df.where("vec_id = 1 OR vec_id > 4")
    )
    assert sorted(neighbours_df.collect()) == [(1, 1, 4, 0), (1, 2, 2, 3), (1, 3, 3, 3)]
    assert nearest_neighbours(index, make_vectors_df(spark, [])).collect() == []
    assert (
        nearest_neighbours(
            build_vector_index(make_vectors_df(spark, [])), vectors_df
        ).collect()
        == []
    )


def test_embedding_neighbours_query_meets_recall_target(spark):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(
                read_input_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
            )
        ]
    )
    results = queries.embedding_neighbours(spark, tables("sf0.1")).collect()
    assert (
        validate_and_compute_recall(results, vectors, range(0, len(vectors), 100))
        >= 0.97
    )
