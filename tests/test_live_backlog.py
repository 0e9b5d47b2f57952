"""Tests that the live estimate processes a backlog without aggregating or sorting older readings."""

import re

import pytest

from hazecast.operators.pairing import SECOND_TOTALS_SCHEMA, second_totals
from hazecast.sources.inputs import StreamingInputs
from hazecast.sources.journal import WeeklyPartitionedLog
from hazecast.streaming import live_estimate
from tests.helpers import (
    day,
    append_input_files,
    pollution,
    epoch_second_at,
    values,
    weather,
)


@pytest.fixture
def summed(monkeypatch):
    """Record the row count and executed plan of the readings aggregated in each micro-batch."""
    recorded = []

    def second_totals_spy(readings, **kwargs):
        recorded.append(
            (
                len(readings.collect()),
                readings._jdf.queryExecution().executedPlan().toString(),
            )
        )
        return second_totals(readings, **kwargs)

    monkeypatch.setattr(live_estimate, "second_totals", second_totals_spy)
    return recorded


@pytest.mark.parametrize(
    ("threshold", "join"), [("10m", "BroadcastHashJoin"), ("-1", "ShuffledHashJoin")]
)
def test_aggregates_only_latest_days_without_sorting_readings(
    spark, landing, warehouse, summed, threshold, join
):
    days = range(-95, 5)
    folder = append_input_files(
        landing,
        weather_hourly=map(weather, [*days, 5]),
        pollution_hourly=map(pollution, days),
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        live_estimate.live_estimate_stream(
            StreamingInputs(spark, folder), warehouse
        ).run()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    ((row_count, plan),) = summed
    assert row_count == 3
    assert re.search(r"\w+Join", plan)[0] == join
    assert values(warehouse.live_estimates.read(), "date", "pairs") == [(day(4), 1)]


def test_handles_edge_case_keys_duplicates_and_unmatched_locations(
    spark, landing, warehouse
):
    def run_batch(weather_rows, pollution_rows):
        folder = append_input_files(
            landing, weather_hourly=weather_rows, pollution_hourly=pollution_rows
        )
        live_estimate.live_estimate_stream(
            StreamingInputs(spark, folder), warehouse
        ).run()
        return values(
            warehouse.live_estimates.read(),
            "location_id",
            "date",
            "pairs",
            "temp",
            by="location_id",
        )

    assert run_batch([], []) == []
    edge_cases = [{"dt": None}, {"dt": 2**63 - 1}, {"location_id": None}, {}, {}]
    unmatched = [
        weather(-20, 0, 2, temp=float("nan")),
        weather(-20, 0, 2, temp=7),
        weather(3, 0, 2),
    ]
    assert run_batch(
        [*(weather(1) | case for case in edge_cases), *unmatched],
        [pollution(1) | case for case in edge_cases],
    ) == [(1, day(1), 4, 290)]
    assert run_batch([], [pollution(-20, 0, 2)]) == [
        (1, day(1), 4, 290),
        (2, day(-20), 2, 7),
    ]
    journal = WeeklyPartitionedLog(
        spark,
        f"{warehouse.stream_folder('live_estimate')}/totals",
        SECOND_TOTALS_SCHEMA,
    )
    assert values(journal.read().where("location_id IS NULL"), "dt", by="dt") == [
        epoch_second_at(1)
    ]
