"""Tests that clusters match exact all-pairs clustering and that MinHash signatures estimate similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm import queries, similar_sets
from hazecast.llm.components import connected_components
from hazecast.llm.dart_minhash import dart_signatures
from hazecast.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    read_input_rows,
    generate_text,
    tables,
    words,
)


def cluster_brute_force(texts):
    def build_shingles(text):
        tokens = text.lower().split()
        counts = Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        )
        return {
            (shingle, occurrence)
            for shingle, count in counts.items()
            for occurrence in range(count)
        }

    shingles, clusters = {
        doc_id: build_shingles(text) for doc_id, text in texts.items()
    }, {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            min_label, max_label = sorted((clusters[left], clusters[right]))
            clusters = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in clusters.items()
            }
    return clusters


def apply_random_edits(rng, tokens, num_edits):
    """Return a copy of the tokens with random word substitutions."""
    tokens = list(tokens)
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = words(rng, 1, "ru")[0]
    return tokens


@pytest.mark.parametrize("block_texts", [512, 16])
def test_clusters_match_brute_force(spark, block_texts):
    rng = random.Random(1)
    base = words(rng, 130)
    passage = words(rng, 80)
    chain = [words(rng, 120)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], rng.choice([1, 2, 2, 3])))
    at_threshold = words(rng, 104)
    token_lists = (
        [base] * 50
        + [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(150)]
        + chain
    )
    token_lists += [passage + words(rng, rng.randint(2, 40)) for _ in range(60)] + [
        words(rng, 60) for _ in range(40)
    ]
    token_lists += [at_threshold, at_threshold[:84], at_threshold[21:]]
    token_lists += [["la"] * 50, ["la"] * 55, ["la"] * 500, ["Hi"], ["hi"]]
    rng.shuffle(token_lists)
    texts = dict(enumerate(map(" ".join, token_lists)))
    actual = cluster_near_duplicates(
        make_documents_df(spark, texts.items()), block_texts=block_texts
    ).collect()
    assert sorted(actual) == [
        (doc_id, label, doc_id != label)
        for doc_id, label in cluster_brute_force(texts).items()
    ]


def test_large_clusters_and_shared_passages_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(4)
    passage = words(rng, 210)
    bases = [passage + words(rng, 90) for _ in range(3)]
    token_lists = [
        apply_random_edits(rng, base, 1) for base in bases for _ in range(400)
    ]
    token_lists += [passage + words(rng, 90) for _ in range(400)]
    compared_counts = []
    original_roots = similar_sets._roots

    def count_and_compare(members_df, *args):
        compared_counts.append(members_df.count())
        return original_roots(members_df, *args)

    monkeypatch.setattr(similar_sets, "_roots", count_and_compare)
    actual = cluster_near_duplicates(
        make_documents_df(spark, enumerate(map(" ".join, token_lists))), block_texts=50
    ).collect()
    assert [row.class_id for row in sorted(actual)] == [0] * 400 + [400] * 400 + [
        800
    ] * 400 + [*range(1200, 1600)]
    assert sum(compared_counts) < len(token_lists)


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rng = random.Random(2)
    long_tokens = words(rng, 100_000)
    duplicate_text = generate_text(rng, 30)
    expected_rows = [
        (1, " ".join(long_tokens)),
        (2, duplicate_text),
        (2, generate_text(rng, 30)),
        (3, None),
        (5, " "),
        (None, generate_text(rng, 30)),
    ]
    duplicate_rows = [
        (9, " ".join(apply_random_edits(rng, long_tokens, 500))),
        (2, duplicate_text),
        (None, duplicate_text),
        (4, ""),
    ]
    docs_df = make_documents_df(spark, duplicate_rows + expected_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected_rows)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(("elements", "heaviest"), [(1, 9), (6, 5000), (3000, 3)])
def test_signature_match_rate_estimates_weighted_jaccard(elements, heaviest):
    rng = np.random.default_rng(3)
    element_ids = rng.integers(0, 2**48, elements, np.uint64)
    weights = rng.integers(1, heaviest + 1, (2, elements))
    left, right, empty = dart_signatures(
        np.tile(element_ids, 2),
        weights.ravel(),
        np.array([0, 1, 2, 2]) * elements,
        4096,
    )
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.025
    )
    assert (
        left
        == dart_signatures(element_ids, weights[0], np.array([0, elements]), 4096)[0]
    ).all()
    assert left.all() and not empty.any()


def test_connected_components_of_long_chain_and_large_star(spark):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(1000, node) for node in range(1000, 3000)]
        + [(-1, -2)] * 2
    )
    actual = connected_components(
        make_df(spark, edges, node=pa.int64(), other=pa.int64()), task_links=20
    ).collect()
    assert sorted(Counter(row.component for row in actual).values()) == [2, 61, 2000]


def test_duplicate_classes_query_matches_brute_force(spark):
    expected = cluster_brute_force(
        {doc["doc_id"]: doc["text"] for doc in read_input_rows("documents")}
    )
    assert (
        dict(
            queries.duplicate_classes(spark, tables())
            .select("doc_id", "class_id")
            .collect()
        )
        == expected
    )
