"""Tests for batch job outputs, idempotency and recovery after interruption."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from hazecast.models.trees import Split, TreeEnsemble
from hazecast.operators.features import build_row_lag_features
from hazecast.operators.pairing import compute_daily_means_with_aqi
from hazecast.plans.backfill import backfill
from hazecast.plans.forecasting import forecast
from hazecast.plans.repairs import repair_after_uploads, repair_late_readings
from hazecast.queries import TODAY
from hazecast.queries.daily import lag_features
from hazecast.queries.sql import render_statement
from hazecast.sources.feature_store import UnknownTableError
from hazecast.sources.inputs import Inputs
from hazecast.sources.registry import load_model
from hazecast.sources.schemas import MODEL_VERSIONS_SCHEMA
from tests.helpers import (
    assert_same_rows,
    data_folder,
    day,
    pollution,
    make_registry_row,
    run_duckdb,
    stopping_at,
    table,
    values,
    weather,
)

STUMP = TreeEnsemble(("temp", "co"), 1.0, (Split("co", 0.1, -2.0, 2.0),))


@pytest.fixture
def inputs(spark):
    return Inputs(spark, data_folder("sf0.001"))


def test_interrupted_backfill_completes_on_rerun(spark, warehouse):
    inputs = Inputs(spark, data_folder("sf0.01"))
    with stopping_at("/features/"):
        backfill(inputs, warehouse)
    assert not warehouse.feature_store.exists(
        warehouse.feature_table, warehouse.feature_version
    )
    assert_same_rows(
        backfill(inputs, warehouse).read(),
        run_duckdb(render_statement("backfill_features"), inputs.folder),
    )
    invalid_responses_sql = f"SELECT feed, response_id, body FROM ({render_statement('all_responses')}) WHERE document IS NULL"
    quarantined_df = warehouse.quarantined_responses.read().select(
        "feed", "response_id", "body"
    )
    assert_same_rows(quarantined_df, run_duckdb(invalid_responses_sql, inputs.folder))
    scan_queries = (
        render_statement(f"{feed}_history_scan") for feed in ("weather", "pollution")
    )
    expected_timestamps = run_duckdb(
        "SELECT dt FROM ({}) JOIN ({}) USING (location_id, dt)".format(*scan_queries),
        inputs.folder,
    )
    assert_same_rows(warehouse.hourly_csv.read().select("dt"), expected_timestamps)


@pytest.mark.parametrize(
    "job",
    [
        lambda inputs, warehouse: forecast(inputs, warehouse.features, None, TODAY),
        lambda inputs, warehouse: backfill(inputs, warehouse, keep_stored=True),
    ],
)
def test_unknown_table_version_raises_before_any_write(inputs, warehouse, job):
    with pytest.raises(
        UnknownTableError, match="Version 7 of the feature table daily_features"
    ):
        job(inputs, replace(warehouse, feature_version=7))
    assert not Path(warehouse.root).exists()


def test_repair_after_uploads_is_idempotent(spark, inputs, warehouse):
    feature_table = warehouse.load_features(
        lag_features(spark, inputs.folder), "archive"
    )
    repair_after_uploads(inputs.table("daily_uploads"), warehouse)
    first_features_df = feature_table.read()
    first_quarantined_df = warehouse.quarantined_lines.read()
    repair_after_uploads(inputs.table("daily_uploads"), warehouse)
    assert_same_rows(feature_table.read(), first_features_df)
    assert_same_rows(warehouse.quarantined_lines.read(), first_quarantined_df)
    assert first_quarantined_df.count() > 0


def test_registry_versions_by_exact_name_and_serves_latest_version(spark, warehouse):
    registry = warehouse.registry
    existing_versions = [
        make_registry_row(STUMP, 2, r2=0.9),
        make_registry_row(STUMP, 10, r2=0.1),
        make_registry_row(STUMP, 14, "Daily_Index"),
    ]
    registry.start_from(table(spark, MODEL_VERSIONS_SCHEMA, existing_versions))
    assert load_model(registry.versions()).version == 10
    assert registry.publish("daily_index", STUMP, 1.0, 0.5, "next") == 11
    assert registry.publish("daily_index ", STUMP, 1.0, 0.5, "first") == 1
    registry.start_from(table(spark, MODEL_VERSIONS_SCHEMA, existing_versions))
    assert values(registry.versions(), "model_id", by="model_id") == [2, 10, 14, 15, 16]
    assert load_model(registry.versions(), version=11).model == STUMP
    assert load_model(registry.versions(), version=3) is None
