"""Tests for the inputs to recursive forecasting."""

import math

import pytest
from hazecast.operators.forecasting import backtest
from hazecast.queries import forecasts
from hazecast.sources.schemas import DAILY_MEANS_SCHEMA
from tests.helpers import (
    make_daily_row,
    day,
    make_fetch,
    append_input_files,
    timestamp_at,
    pollution,
    table,
    values,
    weather,
)

DAILY_SCHEMA = f"{DAILY_MEANS_SCHEMA}, us_aqi DOUBLE"
TODAY = day(5)


def make_constant_aqi_df(spark, day_numbers, location_id=1):
    return table(
        spark,
        DAILY_SCHEMA,
        [make_daily_row(n, location_id, us_aqi=100) for n in day_numbers],
    )


def test_future_inputs_average_feeds_separately_and_fill_only_from_shared_dates(
    spark, landing
):
    temps = [
        (5, 99),
        (6, None),
        (7, 1),
        (7, 1),
        (7, 4),
        (7, math.nan),
        (8, None),
        (9, 6),
    ]
    weather_rows = [weather(n, temp=temp) for n, temp in temps] + [weather(7, dt=None)]
    pollution_rows = [pollution(n, hour=1, nh3=None) for n in range(6, 11)]
    input_dir = append_input_files(
        landing,
        weather_forecasts=[
            make_fetch(9, timestamp_at(4), [weather(7)]),
            make_fetch(1, timestamp_at(5), [weather(7)]),
            make_fetch(2, timestamp_at(5), weather_rows),
            make_fetch(3, timestamp_at(4), weather_rows, location_id=2),
            make_fetch(4, timestamp_at(5), None, location_id=2),
            make_fetch(5, timestamp_at(5), weather_rows, location_id=3),
        ],
        pollution_forecasts=[
            make_fetch(n, timestamp_at(1), pollution_rows, location_id=n)
            for n in (1, 2)
        ],
    )
    actual = values(
        forecasts.future_inputs(spark, input_dir), "location_id", "date", "temp", "nh3"
    )
    assert actual == [
        (1, day(n), temp, None) for n, temp in [(6, 2), (7, 2), (8, 2), (9, 6)]
    ]


def test_today_estimate_uses_hourly_readings_or_falls_back_to_recent_complete_day(
    spark, landing
):
    days_by_location = {
        1: range(-9, 6),
        2: range(-9, 3),
        3: range(-11, -3),
        4: range(-12, -4),
        5: range(0, 5),
        6: range(5, 8),
    }
    input_dir = append_input_files(
        landing,
        weather_hourly=[
            weather(n, location_id=location_id, temp=n)
            for location_id, days in days_by_location.items()
            for n in days
        ],
        pollution_hourly=[
            pollution(n, location_id=location_id, nh3=None if n in (2, 5) else 1)
            for location_id, days in days_by_location.items()
            for n in days
        ],
    )
    estimates_df = forecasts.today_estimate(spark, input_dir)
    assert set(values(estimates_df, "date")) == {TODAY}
    assert values(
        estimates_df, "location_id", "temp", "nh3", "is_carried", by="location_id"
    ) == [
        (1, 5, None, False),
        (2, 1, 1, True),
        (3, -4, 1, True),
        (6, 5, None, False),
    ]
