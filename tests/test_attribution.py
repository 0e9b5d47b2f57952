"""Tests for Shapley attributions against a brute-force reference implementation."""

import math
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from hazecast.columns import FEATURES
from hazecast.models.attribution import (
    compute_attributions,
    sample_background,
    summarise_background,
)
from hazecast.models.trees import Split, TreeEnsemble
from tests.helpers import data_folder, make_features_df, started_together, values

A, B, C, D = FEATURES[:4]
# Covers a feature repeated along a path, an unreachable leaf and a single-leaf tree.
REPEATED_FEATURE_TREES = [
    Split(
        A,
        1.0,
        Split(B, 0.0, 1.0, Split(A, 0.0, -2.0, 7.0)),
        Split(C, 1.0, Split(A, 0.5, 99.0, 3.0), 11.0),
    ),
    Split(D, 0.0, Split(C, 0.0, 4.0, -4.0), Split(B, 1.0, 0.5, 6.0)),
    2.5,
]


def make_chain_tree(feature_names):
    """Build a tree that splits on every given feature along a single path."""
    return (
        Split(
            feature_names[0],
            1.5,
            make_chain_tree(feature_names[1:]),
            -1.0 * len(feature_names),
        )
        if feature_names
        else 50.0
    )


def compute_shapley_brute_force(model, num_features, row, background):
    def evaluate_coalition(coalition):
        samples = background.copy()
        samples[:, list(coalition)] = row[list(coalition)]
        return model.predict(dict(zip(FEATURES, samples.T))).mean()

    coalitions = [
        coalition
        for size in range(num_features + 1)
        for coalition in combinations(range(num_features), size)
    ]
    coalition_values = {
        frozenset(coalition): evaluate_coalition(coalition) for coalition in coalitions
    }
    phi = np.zeros(len(FEATURES))
    for coalition, value in coalition_values.items():
        for feature_index in set(range(num_features)) - coalition:
            phi[feature_index] += (
                coalition_values[coalition | {feature_index}] - value
            ) / (num_features * math.comb(num_features - 1, len(coalition)))
    return phi, coalition_values[frozenset()]


@pytest.mark.parametrize(
    ("trees", "used", "counts_per_pass"),
    [
        (REPEATED_FEATURE_TREES, 4, 1000),
        (REPEATED_FEATURE_TREES, 4, 12),
        ([make_chain_tree(FEATURES[:10])], 10, 1000),
    ],
)
def test_attributions_match_brute_force_shapley_values(
    spark, monkeypatch, trees, used, counts_per_pass
):
    monkeypatch.setattr("hazecast.models.attribution.COUNTS_PER_PASS", counts_per_pass)
    model = TreeEnsemble(FEATURES, 80.0, trees)
    background, samples = np.split(
        np.random.default_rng(0).integers(0, 3, (46, len(FEATURES))).astype(float), [40]
    )
    samples[0] = 0
    explainer = summarise_background(
        model, make_features_df(spark, background, np.zeros(40)).repartition(3)
    )
    actual = compute_attributions(
        make_features_df(spark, samples, np.zeros(6)), explainer
    ).collect()
    expected = [
        compute_shapley_brute_force(model, used, row, background) for row in samples
    ]
    assert len(actual) == 6 * 42 and explainer.rows == 40
    for row in actual:
        (phi, base), feature_index = expected[row.location_id], FEATURES.index(
            row.feature
        )
        assert (row.feature_value, row.phi, row.base) == approx(
            (samples[row.location_id, feature_index], phi[feature_index], base)
        )


def test_background_sample_has_no_duplicates_and_is_independent_of_partitioning(spark):
    features_df = make_features_df(spark, np.zeros((300, len(FEATURES))), np.zeros(300))
    first, second = (
        values(
            sample_background(features_df.repartition(n)),
            "location_id",
            by="location_id",
        )
        for n in (1, 7)
    )
    assert first == second and len(set(first)) == 100
    assert sample_background(features_df.limit(5)).count() == 5


@pytest.fixture(scope="module")
def served(spark):
    query_names = [
        "feature_attributions",
        "batch_predict",
        "attribution_importance",
        "sampled_attribution_importance",
    ]
    with started_together(
        spark, [*query_names, "attribution_beeswarm"], data_folder("sf0.01")
    ) as futures:
        return {name: future.result().to_pandas() for name, future in futures.items()}


def test_served_model_attributions_sum_to_predictions(served):
    by_day = served["feature_attributions"].groupby(["location_id", "date"])
    totals = by_day.phi.sum() + by_day.base.first()
    predicted = (
        served["batch_predict"]
        .set_index(["location_id", "date"])
        .prediction[totals.index]
    )
    assert totals.to_numpy() == approx(predicted.to_numpy(), abs=1e-9)


def test_importance_and_beeswarm_summarise_attributions(served):
    ranked = served["attribution_importance"].sort_values("importance_rank")
    assert (
        list(ranked.importance_rank) == list(range(1, 43))
        and ranked.mean_abs_phi.is_monotonic_decreasing
    )
    for row in ranked.itertuples():
        attributions = served["feature_attributions"].query("feature == @row.feature")
        direction = (
            attributions.phi.corr(attributions.feature_value)
            if np.ptp(attributions.phi) > 1e-9
            else math.nan
        )
        assert (row.mean_abs_phi, row.direction) == approx(
            (attributions.phi.abs().mean(), direction), nan_ok=True
        )
        bins = (
            served["attribution_beeswarm"]
            .query("feature == @row.feature")
            .sort_values("phi")
        )
        expected = attributions.feature_value.groupby(
            np.floor(attributions.phi + 0.5)
        ).agg(["size", "min", "mean", "max"])
        assert bins.drop(columns="feature").to_numpy() == approx(
            expected.reset_index().to_numpy()
        )


def test_sampled_background_approximates_exact_importance(served):
    exact = served["attribution_importance"].set_index("feature").mean_abs_phi
    sampled = served["sampled_attribution_importance"].set_index("feature")
    assert set(sampled.background_rows) == {100}
    assert (
        (sampled.mean_abs_phi[exact.index] - exact).abs()
        <= 0.25 * exact + 0.1 * exact.max()
    ).all()
