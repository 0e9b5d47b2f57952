"""Tests that closing days reshuffles only the per-second totals that may span multiple micro-batches."""

import pytest

from hazecast.operators.pairing import add_totals
from hazecast.queries import NOW
from hazecast.sources.inputs import StreamingInputs
from hazecast.streaming import closed_days
from tests.helpers import (
    day,
    append_input_files,
    pollution,
    epoch_second_at,
    values,
    weather,
)


@pytest.fixture
def added_up(monkeypatch):
    """Return a list that records the epoch second of each re-aggregated journal row."""
    timestamps = []

    def spy_add_totals(totals_df):
        timestamps.extend(values(totals_df, "dt", by="dt"))
        return add_totals(totals_df)

    monkeypatch.setattr(closed_days, "add_totals", spy_add_totals)
    return timestamps


def test_single_batch_backlog_is_not_reaggregated(spark, landing, warehouse, added_up):
    pollution_rows = [pollution(-1, co=1), pollution(-1, co=3), pollution(1, co=5)]
    input_dir = append_input_files(
        landing, weather_hourly=map(weather, [-1, 1]), pollution_hourly=pollution_rows
    )
    closed_days.feature_stream(StreamingInputs(spark, input_dir), warehouse).run(NOW)
    assert values(warehouse.features.read(), "date", "co", "co_lag_1_day") == [
        (day(-1), 2, None),
        (day(1), 5, 2),
    ]
    assert added_up == []


def test_only_weeks_spanning_multiple_batches_are_reaggregated(
    spark, landing, warehouse, added_up
):
    input_dir = append_input_files(
        landing,
        weather_hourly=map(weather, [-20, 1]),
        pollution_hourly=[pollution(-20, co=7)],
    )
    closed_days.daily_rollup_stream(StreamingInputs(spark, input_dir), warehouse).run()
    append_input_files(
        landing,
        weather_hourly=[weather(1)],
        pollution_hourly=[pollution(1, co=1), pollution(1, co=3)],
    )
    closed_days.daily_rollup_stream(StreamingInputs(spark, input_dir), warehouse).run(
        NOW
    )
    assert values(warehouse.closed_days.read(), "date", "pairs", "co") == [
        (day(-20), 1, 7),
        (day(1), 4, 2),
    ]
    assert added_up == [epoch_second_at(1)] * 2
