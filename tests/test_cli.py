"""End-to-end tests for the command-line interface."""

import pyarrow as pa
import pytest

from hazecast.cli import main
from hazecast.queries.sql import render_statement
from tests.helpers import assert_same_rows, data_folder, day, run_duckdb, stopping_at


@pytest.fixture
def run(warehouse):
    return lambda *args: main(
        [*args, "--input", data_folder("sf0.001"), "--output", warehouse.root]
    )


def run_reference_sql(query_name):
    return run_duckdb(render_statement(query_name), data_folder("sf0.001"))


def test_backfill_adds_locations_to_existing_table(run, warehouse):
    run("load", "--source", "archive", "--before", "2026-03-05")
    run("backfill", "--keep-stored")
    expected = pa.concat_tables(
        [
            run_reference_sql("feature_table_load"),
            run_reference_sql("backfill_features"),
        ]
    )
    assert_same_rows(warehouse.features.read(), expected)


def test_merge_uploads_is_idempotent(run, warehouse):
    run("merge-uploads")
    run("merge-uploads")
    assert_same_rows(
        warehouse.daily_archive.read(), run_reference_sql("daily_archive_upsert")
    )


def test_stream_parses_now_as_utc(run, warehouse):
    run("stream", "daily-rollup", "--now", "2026-03-05T06:00", "--landing-delay", "0")
    assert_same_rows(
        warehouse.closed_days.read(), run_reference_sql("stream_daily_rollup")
    )


def test_query_writes_results_without_overwriting_existing_output(
    spark, run, warehouse
):
    run("query", "feed_gaps")
    with pytest.raises(Exception, match="already exists"):
        run("query", "daily_us_aqi")
    assert_same_rows(spark.read.parquet(warehouse.root), run_reference_sql("feed_gaps"))


def test_rebuild_creates_separate_version_that_accepts_incremental_loads(
    run, warehouse
):
    run("load", "--source", "archive", "--before", "2026-03-05")
    with stopping_at("/v2/"):
        run("rebuild", "--new-version", "2", "--today", "2026-03-04")
    assert not warehouse.feature_store.exists(warehouse.feature_table, 2)
    run("rebuild", "--new-version", "2", "--today", "2026-03-04")
    run("add-day", "--day", "2026-03-04", "--table-version", "2")
    assert_same_rows(warehouse.features.read(), run_reference_sql("feature_table_load"))
    added_df = warehouse.feature_store.table(warehouse.feature_table, 2).read(day(4))
    assert not added_df.where("temp_7_day_avg > 0").isEmpty()
