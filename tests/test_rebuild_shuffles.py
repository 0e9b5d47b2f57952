"""Tests that a rebuild shuffles daily rows rather than the much wider feature rows."""

from hazecast.queries.feature_table import feature_table_rebuild
from tests.helpers import data_folder
from tests.written_plans import record_written_plans


def test_feature_rows_are_not_shuffled_after_lag_window(spark, monkeypatch):
    plans = record_written_plans(monkeypatch, "/daily_features/")
    assert not feature_table_rebuild(spark, data_folder("sf0.001")).isEmpty()
    assert [plan[: plan.index("Window")].count("Exchange") for plan in plans] == [0, 0]
