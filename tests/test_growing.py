"""Tests that batched tree training shares split-search calls while fitting each series independently."""

import numpy as np

from hazecast.models import growing
from tests.test_learners import sample


def fit_and_predict(features, labels, series_sizes):
    series_ids = np.arange(len(series_sizes)).repeat(series_sizes)
    trees = growing.grow_trees_batched(
        features.T, labels, np.array(series_sizes), count=5, depth=3, rate=0.1
    )
    return sum(tree.predict(features.T, series_ids) for tree in trees)


def test_batched_training_matches_per_series_training():
    series_sizes = [1, 2, 30, 30, 7, 200]
    features, labels = sample(sum(series_sizes))
    series_data = zip(
        *(
            np.split(array, np.cumsum(series_sizes)[:-1])
            for array in (features.round(1), labels)
        )
    )
    expected = np.concatenate(
        [
            fit_and_predict(rows, targets, [len(targets)])
            for rows, targets in series_data
        ]
    )
    assert (
        fit_and_predict(features.round(1), labels, series_sizes).tolist()
        == expected.tolist()
    )


def test_split_search_calls_do_not_scale_with_series_count(monkeypatch):
    calls = []
    original_best_splits = growing._best_splits
    monkeypatch.setattr(
        growing,
        "_best_splits",
        lambda *args: calls.append(1) or original_best_splits(*args),
    )
    fit_and_predict(*sample(2_000), [10] * 200)
    assert len(calls) <= 5 * 3 * 10
