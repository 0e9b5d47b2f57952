"""Tests that queries handle empty input tables and a missing model."""

import shutil

import pytest

from hazecast.queries.catalog import get_all_queries
from hazecast.sources.schemas import INPUT_TABLE_SCHEMAS
from tests.helpers import data_folder, append_input_files, started_together

FIXED_ROW_COUNTS = {
    "correlation_matrix": 144,
    "feature_profile": 42,
    "forecast_skill_by_horizon": 3,
}
QUERIES_REQUIRING_SERVED_MODEL = (
    "batch_predict",
    "holdout_metrics_by_location",
    "feature_attributions",
    "attribution_importance",
    "sampled_attribution_importance",
    "three_day_forecast",
    "recursive_forecast_backtest",
    "stream_forecast_refresh",
    "stream_forecast_rollover",
    "stream_model_monitor",
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = append_input_files(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_TABLE_SCHEMAS}
    )
    with started_together(spark, get_all_queries(), input_dir) as futures:
        yield futures


@pytest.mark.parametrize("name", get_all_queries())
def test_empty_inputs_return_zero_or_fixed_row_count(results, name):
    assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)


def test_model_queries_return_no_rows_without_served_model(spark, landing):
    append_input_files(landing, model_versions=[])
    for name in INPUT_TABLE_SCHEMAS.keys() - {"model_versions"}:
        shutil.copy(f"{data_folder('sf0.001')}/{name}.parquet", landing)
    with started_together(
        spark, QUERIES_REQUIRING_SERVED_MODEL, str(landing)
    ) as futures:
        assert {
            name: len(future.result()) for name, future in futures.items()
        } == dict.fromkeys(QUERIES_REQUIRING_SERVED_MODEL, 0)
