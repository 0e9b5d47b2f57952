"""Tests that the pairing stream bounds readings per task regardless of the session's partition count."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazecast.operators import pairing, weeks
from hazecast.sources.inputs import FeedPair, StreamingInputs
from hazecast.streaming.pairs import pairing_stream
from tests.helpers import (
    append_input_files,
    timestamp_at,
    pollution,
    epoch_second_at,
    values,
    weather,
)
from tests.test_second_totals import readings
from tests.test_task_sizes import count_rows_per_partition
from tests.written_plans import record_written_plans


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(weeks, "ROWS_PER_TASK", 400)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_rows_per_file(folder):
    return [pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")]


def test_large_week_is_written_by_multiple_tasks_without_shuffling_pairs(
    spark, landing, warehouse, monkeypatch
):
    keys = [(1, hour, location) for location in range(1_000) for hour in (0, 1)]
    folder = append_input_files(
        landing,
        weather_hourly=[weather(*k) for k in keys],
        pollution_hourly=[pollution(*k) for k in keys],
    )
    plans = record_written_plans(monkeypatch, "/paired_readings/")
    pairing_stream(StreamingInputs(spark, folder), warehouse).run()
    buffered_counts = count_rows_per_file(warehouse.stream_folder("pairing"))
    paired_counts = count_rows_per_file(warehouse.paired_readings.path)
    assert sum(buffered_counts) == 4_000 and max(buffered_counts) < 500
    assert sum(paired_counts) == 2_000 and max(paired_counts) < 250
    assert [plan.count("Exchange") for plan in plans] == [2]


@pytest.mark.parametrize("count", [2_000, 10_000])
def test_skewed_location_and_sparse_weeks_are_partitioned_evenly(spark, count):
    readings_df = readings(spark, count, "1L", "IF(id < 100, id * -604800, id)")
    (partitioned_df,) = weeks.dealt_by_week([readings_df], "location_id", "dt")
    partition_sizes = count_rows_per_partition(partitioned_df)
    assert sum(partition_sizes) == 2 * count and max(partition_sizes) < 520
    assert partitioned_df.select(
        "task", F.expr("floor(dt / 604800)")
    ).distinct().count() <= 100 + len(partition_sizes)


def test_unmatched_hot_key_is_filtered_out_before_join(spark, monkeypatch):
    row_counts = []

    def partitioning_spy(dfs, *key_columns):
        row_counts.extend(df.count() for df in dfs)
        return weeks.dealt_by_week(dfs, *key_columns)

    monkeypatch.setattr(pairing, "dealt_by_week", partitioning_spy)
    feeds = FeedPair.unstacked(readings(spark, 70_010, "1L", "least(id, 10)"))
    pairs_df = pairing.join_readings(
        FeedPair(feeds.weather, feeds.pollution.where("dt < 10")), by_week=True
    )
    assert values(pairs_df, "dt", by="dt") == list(range(10))
    assert row_counts == [10, 10]


def test_pairing_matches_inner_join_for_edge_case_keys_duplicates_and_empty_batches(
    spark, landing, warehouse
):
    early_timestamp = timestamp_at(-30_000)
    edge_cases = [
        {"dt": None},
        {"location_id": None},
        {"dt": -1, "fetched_at": early_timestamp},
        {"dt": 2**63 - 1},
        {},
        {},
    ]
    append_input_files(landing, weather_hourly=[], pollution_hourly=[])
    pairing_stream(StreamingInputs(spark, str(landing)), warehouse).run()
    append_input_files(
        landing,
        weather_hourly=[weather(1) | case for case in edge_cases],
        pollution_hourly=[pollution(1) | case for case in edge_cases],
    )
    pairing_stream(StreamingInputs(spark, str(landing)), warehouse).run()
    assert values(warehouse.paired_readings.read(), "dt", by="dt") == [
        -1,
        *[epoch_second_at(1)] * 4,
    ]
