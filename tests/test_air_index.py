"""Tests for the US AQI calculation, its breakpoint bands and AQI reports."""

from pytest import approx

from hazecast.operators.air_index import band_coverage, daily_index, sub_indexes
from hazecast.operators.index_reports import (
    find_exceedance_episodes,
    aggregate_monthly_aqi,
    rank_worst_locations,
)
from hazecast.sources.schemas import DAILY_MEANS_SCHEMA
from tests.helpers import make_daily_row, day, table, values

AQI_SCHEMA = "location_id BIGINT, date DATE, us_aqi DOUBLE, main_pollutant STRING"


def test_bands_and_sub_indexes(spark):
    cases = [
        ("pm2_5", 0.0, 1, 0),
        ("pm2_5", 12.0, 1, 50),
        ("pm2_5", 12.1, 2, 51),
        ("pm2_5", 35.4, 2, 100),
        ("pm2_5", 500.4, 7, 500),
        ("pm2_5", 40.0, 3, 112.080402),
        ("pm10", 100.0, 2, 73.272727),
        ("o3", 0.06, 2, 67.333333),
        ("no2", 80.0, 2, 78.695652),
        ("so2", 50.0, 2, 68.589744),
        ("co", 5.0, 2, 56),
        ("pm2_5", 12.05, None, None),
        ("pm10", 54.5, None, None),
        ("pm2_5", -1.0, None, None),
        ("pm2_5", 500.5, None, None),
        ("o3", 0.201, None, None),
        ("co", None, None, None),
    ]
    daily_df = table(
        spark,
        DAILY_MEANS_SCHEMA,
        [
            make_daily_row(n, **{pollutant: value})
            for n, (pollutant, value, *_) in enumerate(cases)
        ],
    )
    actual = {
        (row.date, row.pollutant): (row.band, row.sub_index)
        for row in sub_indexes(daily_df).collect()
    }
    for n, (pollutant, _, band, sub_index) in enumerate(cases):
        assert actual[day(n), pollutant] == (band, approx(sub_index))


def test_values_within_tolerance_snap_to_breakpoint(spark):
    boundary_values = [12 - 5e-10, 12 + 5e-10, 12.1 - 5e-10, -5e-10, 12 + 5e-9]
    daily_df = table(
        spark,
        DAILY_MEANS_SCHEMA,
        [make_daily_row(n, pm2_5=value) for n, value in enumerate(boundary_values)],
    )
    assert values(sub_indexes(daily_df).where("pollutant = 'pm2_5'"), "sub_index") == [
        50,
        50,
        51,
        0,
        None,
    ]


def test_aqi_is_max_non_null_sub_index(spark):
    rows = [
        make_daily_row(1),
        make_daily_row(2, pm2_5=500.5),
        make_daily_row(3, pm2_5=None, pm10=-9999.0, no2=None, so2=35.5),
        make_daily_row(4, pm2_5=1.0, pm10=54.0, no2=53.0),
    ]
    assert values(
        daily_index(table(spark, DAILY_MEANS_SCHEMA, rows)), "us_aqi", "main_pollutant"
    ) == [
        (approx(112.080402), "pm2_5"),
        (approx(73.272727), "pm10"),
        (None, None),
        (approx(50), "pm10"),
    ]


def test_coverage_counts_each_day_once(spark):
    daily_df = table(
        spark,
        DAILY_MEANS_SCHEMA,
        [
            make_daily_row(n, pm2_5=v)
            for n, v in enumerate([None, 40, 1, -1, 600, 12.05])
        ],
    )
    actual = band_coverage(daily_df).where("pollutant = 'pm2_5'").first()
    assert actual[2:] == (1, 2, 1, 1, 1, 1)


def test_episode_ends_on_missing_null_or_low_aqi_day(spark):
    aqi_by_day = {1: 160, 2: 180, 3: 180, 5: 151, 6: None, 7: 200, 8: 150, 9: 300}
    aqi_df = table(
        spark,
        AQI_SCHEMA,
        [(1, day(n), value, f"cause {n}") for n, value in aqi_by_day.items()],
    )
    assert values(
        find_exceedance_episodes(aqi_df),
        "start_date",
        "episode_days",
        "peak_date",
        "main_pollutant",
        by="start_date",
    ) == [
        (day(1), 3, day(2), "cause 2"),
        (day(5), 1, day(5), "cause 5"),
        (day(7), 1, day(7), "cause 7"),
        (day(9), 1, day(9), "cause 9"),
    ]


def test_monthly_aggregate_keeps_months_with_only_null_aqi(spark):
    aqi_df = table(
        spark,
        AQI_SCHEMA,
        [(1, day(0), None, None), (1, day(1), 80 - 1e-12, "co"), (1, day(2), 80, "co")],
    )
    actual = values(
        aggregate_monthly_aqi(aqi_df),
        "day_rows",
        "indexed_days",
        "peak_date",
        by="month_start",
    )
    assert actual == [(1, 0, None), (2, 2, day(1))]


def test_ranking_breaks_near_ties_by_lower_id_and_keeps_unmatched_locations(spark):
    aqi_by_location = {1: 90, 2: 90 + 1e-8, 3: None, 4: 10}
    aqi_df = table(
        spark,
        AQI_SCHEMA,
        [
            (location_id, day(1), value, "co")
            for location_id, value in aqi_by_location.items()
        ],
    )
    locations_df = table(spark, "location_id BIGINT, name STRING", [(2, "Ásh, Vale ")])
    actual = values(
        rank_worst_locations(aqi_df, locations_df, places=2),
        "location_id",
        "name",
        by="place",
    )
    assert actual == [(1, None), (2, "Ásh, Vale ")]
