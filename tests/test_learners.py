"""Tests for the learners on small synthetic datasets with a known relationship."""

from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from hazecast.columns import FEATURES
from hazecast.models.growing import grow_trees
from hazecast.models.per_location import fit_per_location, holdout_predictions
from hazecast.models.scoring import MissingInputError, with_predictions
from hazecast.models.trees import Split, TreeEnsemble
from tests.helpers import make_features_df, values


def sample(num_rows, seed=0):
    """Generate random features and a label that is a nonlinear function of the first three."""
    features = np.random.default_rng(seed).normal(size=(num_rows, len(FEATURES)))
    return features, 80 + 30 * np.maximum(features[:, 0], features[:, 1]) + 10 * (
        features[:, 2] > 0
    )


def columns(features):
    return dict(zip(FEATURES, features.T))


def test_decision_stump_minimizes_squared_error():
    features, labels = sample(60)
    features = features.round()
    (stump,) = grow_trees(FEATURES, features.T, labels, count=1, depth=1, rate=1.0)
    left_masks = [
        feature <= threshold
        for feature in features.T
        for threshold in np.unique(feature)[:-1]
    ]
    min_sse = min(
        labels[left].var() * left.sum() + labels[~left].var() * (~left).sum()
        for left in left_masks
    )
    assert np.sum(
        (TreeEnsemble(FEATURES, 0.0, [stump]).predict(columns(features)) - labels) ** 2
    ) == approx(min_sse)


def test_each_location_is_fitted_only_on_its_own_training_rows(spark):
    features, labels = sample(131)
    labels[:25] = 0.1
    split_df = make_features_df(spark, features, labels).selectExpr(
        "* EXCEPT (location_id, date)",
        "date + INT(location_id) AS date",
        "CASE WHEN location_id < 30 THEN 1L WHEN location_id < 130 THEN 2L ELSE 3L END AS location_id",
        "IF(location_id < 25 OR location_id BETWEEN 30 AND 109, 'train', 'holdout') AS split",
    )
    models_df = fit_per_location(split_df)
    _, trained, untrained = models_df.orderBy("location_id").collect()
    predictions = values(holdout_predictions(models_df), "prediction")
    assert predictions[:5] + predictions[-1:] == [0.1] * 5 + [None]
    assert (trained.train_rows, untrained.train_rows, untrained.nodes) == (80, 0, None)
    restored_model = TreeEnsemble.from_nodes(
        trained.feature_names, trained.base_value, trained.nodes
    )
    assert restored_model.base_value == approx(labels[30:110].mean())
    assert restored_model.predict(columns(features[110:130])) == approx(
        predictions[5:25]
    )
    assert trained.mse == approx(np.mean((labels[110:130] - predictions[5:25]) ** 2))
    assert (
        trained.r2 == approx(1 - trained.mse / labels[110:130].var())
        and trained.r2 > 0.5
    )


def test_scoring_resolves_features_by_name_and_propagates_nulls(spark):
    model = TreeEnsemble(
        ("month", "temp"),
        100.0,
        [Split("temp", 1.0, -1.0, Split("month", 0.0, 2.0, 3.0)), 0.5],
    )
    features = np.ones((3, len(FEATURES)))
    features[1, 0], features[2, 5] = 1.5, np.nan
    features_df = make_features_df(spark, features, np.zeros(3))
    scored_df = with_predictions(
        features_df.select(*reversed(features_df.columns)), {"prediction": model}
    )
    assert values(scored_df, "prediction", by="location_id") == [99.5, 103.5, None]
    with pytest.raises(MissingInputError, match="month"):
        with_predictions(features_df.drop("month"), {"prediction": model})


def test_large_tree_round_trips_through_registry_format():
    features, _ = sample(600)
    trees = grow_trees(
        FEATURES, features.T, features[:, 0], count=1, depth=25, rate=1.0
    )
    model = TreeEnsemble.from_nodes(
        FEATURES, 0.0, reversed(TreeEnsemble(FEATURES, 0.0, trees).nodes())
    )
    assert len(model.leaves()) == 600
    assert model.predict(columns(features)) == approx(features[:, 0])
