"""Query tests on small tables with hand-computed expected results."""

import math

import pytest
from pytest import approx

from hazecast.columns import POLLUTION_MEASURES
from hazecast.models.trees import Split, TreeEnsemble
from hazecast.queries import (
    daily,
    exploration,
    feature_table,
    forecasts,
    ingest,
    monitoring,
    serving,
)
from hazecast.sources.schemas import INPUT_TABLE_SCHEMAS
from tests.helpers import (
    make_daily_row,
    day,
    make_fetch,
    append_input_files,
    timestamp_at,
    pollution,
    make_registry_row,
    values,
    weather,
)

# Upper PM2.5 breakpoints, keyed by the corresponding AQI.
PM2_5_FOR_INDEX = {50: 12.0, 100: 35.4, 150: 55.4, 200: 150.4, None: None}
# Predicts 130 if the previous day's AQI is at most 120, and 60 otherwise.
OSCILLATING_MODEL = TreeEnsemble(
    ("aqi_lag_1_day",), 0.0, (Split("aqi_lag_1_day", 120.0, 130.0, 60.0),)
)


def concentrations_for_aqi(aqi):
    """Return concentrations that yield the given AQI, with all pollutants except PM2.5 out of range."""
    return {"pm2_5": PM2_5_FOR_INDEX[aqi], "pm10": -1.0, "no2": -1.0, "so2": -1.0}


def make_paired_readings(*reading_specs):
    """Build hourly weather and pollution tables with one row each per (day, location, pollution overrides)."""
    return {
        "weather_hourly": [
            weather(day_number, 0, location_id)
            for day_number, location_id, _ in reading_specs
        ],
        "pollution_hourly": [
            pollution(day_number, 0, location_id, **overrides)
            for day_number, location_id, overrides in reading_specs
        ],
    }


@pytest.fixture
def run(spark, landing):
    return lambda query, **tables: query(
        spark,
        append_input_files(
            landing, **{**dict.fromkeys(INPUT_TABLE_SCHEMAS, []), **tables}
        ),
    )


def test_forecast_scans_preserve_duplicates_and_nulls(run):
    entries = [
        weather(1, 23.5),
        weather(1, 23.5),
        weather(1, 24, temp=math.nan),
        weather(1, dt=None),
    ]
    fetches = [
        make_fetch(1, timestamp_at(1), entries),
        make_fetch(2, timestamp_at(1), None),
    ]
    result_df = run(ingest.weather_forecast_scan, weather_forecasts=fetches)
    expected = [(0, day(1), 290), (1, day(1), 290), (2, day(2), None), (3, None, 290)]
    assert values(result_df, "entry_no", "date", "temp", by="entry_no") == expected

    malformed_fetch = {
        **make_fetch(4, timestamp_at(1), []),
        "list": [None, {"dt": -1, "main": {"aqi": 5}, "components": None}],
    }
    result_df = run(
        ingest.pollution_forecast_scan,
        pollution_forecasts=[
            make_fetch(3, timestamp_at(1), [pollution(2)]),
            malformed_fetch,
        ],
    )
    assert values(
        result_df, "date", *POLLUTION_MEASURES, by=["forecast_id", "entry_no"]
    ) == [
        (day(2), 3, 400, 20, 80, 10, 40, 100, 2),
        (None,) * 9,
        (day(1).replace(1969, 12, 31), 5, *[None] * 7),
    ]


def test_forecast_daily_means_and_accuracy_by_lead_time(spark, run, landing):
    entries = [
        weather(2, hour, temp=temp)
        for hour, temp in [(-1, 1), (0, 291), (3, 295), (6, None), (72, 290)]
    ]
    fetches = [
        make_fetch(1, timestamp_at(1, 22), entries),
        make_fetch(2, timestamp_at(1), [weather(2, temp=289)]),
    ]
    fetches.append(make_fetch(3, timestamp_at(4), [weather(5)]))
    means_df = run(
        forecasts.forecast_daily_means,
        weather_forecasts=fetches,
        **make_paired_readings((1, 1, {}), (2, 1, {}), (5, 1, {})),
    )
    actual = values(
        means_df.where("forecast_id = 1"), "lead_days", "entries", "temp", "co"
    )
    assert actual == [(0, 1, 1, None), (1, 3, 293, None), (4, 1, 290, None)]
    # Day 2 was observed at 290 K and forecast at 293 K and 289 K. Day 5 is incomplete, so it is excluded.
    actual = sorted(forecasts.forecast_feed_accuracy(spark, str(landing)).collect())
    assert actual == [
        ("humidity", 1, 2, 0, 0, 0),
        ("temp", 1, 2, 1, 2, 5),
        ("wind_speed", 1, 2, 0, 0, 0),
    ]


def test_forecast_skill_counts_only_completed_days_with_non_null_aqi(run):
    aqi_by_day = {**dict.fromkeys(range(-4, 3), 100), 3: 150, 4: 50, 5: 200}
    reading_specs = [
        (n, 1, concentrations_for_aqi(aqi)) for n, aqi in aqi_by_day.items()
    ]
    reading_specs += [
        (n, 2, concentrations_for_aqi(aqi))
        for n, aqi in {**aqi_by_day, 2: 150, 3: 100, 4: None}.items()
    ]
    result_df = run(
        forecasts.forecast_skill_by_horizon,
        model_versions=[make_registry_row(OSCILLATING_MODEL)],
        weather_forecasts=[
            make_fetch(
                location_id, timestamp_at(2, 9), map(weather, (3, 4, 5)), location_id
            )
            for location_id in (1, 2)
        ],
        pollution_forecasts=[
            make_fetch(
                location_id, timestamp_at(2, 9), map(pollution, (3, 4, 5)), location_id
            )
            for location_id in (1, 2)
        ],
        **make_paired_readings(*reading_specs),
    )
    # Starting from AQI 100, predictions are 130 and 60 (actuals 150 and 50). From 150, the prediction is 60 (actual 100).
    expected = [
        (2, 30, (20**2 + 40**2) / 2, 50**2),
        (1, 10, 10**2, 50**2),
        (0, None, None, None),
    ]
    assert values(
        result_df, "n", "mae", "mse", "persistence_mse", by="horizon"
    ) == list(map(approx, expected))


def test_issued_forecast_accuracy_deduplicates_and_prefers_archive_actuals(run):
    def make_issued_forecast(
        issue_id, location_id, prediction, horizon=1, version=7, hour=8
    ):
        return (
            issue_id,
            location_id,
            day(2),
            horizon,
            prediction,
            version,
            timestamp_at(2, hour),
        )

    reruns = [
        make_issued_forecast(9, 1, 999, version=6, hour=7),
        make_issued_forecast(1, 1, 999),
        make_issued_forecast(2, 1, 110),
    ]
    result_df = run(
        forecasts.issued_forecast_accuracy,
        issued_forecasts=[
            *reruns,
            make_issued_forecast(3, 2, 170),
            make_issued_forecast(4, 3, None),
            make_issued_forecast(5, 4, 50),
            make_issued_forecast(6, 1, 50, 3, 8),
        ],
        daily_archive=[
            make_daily_row(3, 1, **concentrations_for_aqi(100)),
            make_daily_row(3, 3),
            make_daily_row(3, 4, **concentrations_for_aqi(None)),
        ],
        model_versions=[
            make_registry_row(OSCILLATING_MODEL, 7, mse=2.5),
            make_registry_row(OSCILLATING_MODEL, 8, "Daily_Index", mse=1.0),
        ],
        **make_paired_readings(
            (3, 1, concentrations_for_aqi(50)),
            (3, 2, concentrations_for_aqi(200)),
            (3, 4, {}),
            (5, 1, {}),
        ),
    )
    expected = [
        (7, 1, 4, 1, 1, 2, -10, 20, 500, 1 - 500 / 50**2, 2.5),
        (8, 3, 1, 0, 1, 0, *[None] * 5),
    ]
    assert values(result_df, *result_df.columns, by="version") == list(
        map(approx, expected)
    )


def test_dashboard_series_forward_fills_today_when_readings_are_missing(run):
    result_df = run(
        forecasts.dashboard_series,
        model_versions=[make_registry_row(OSCILLATING_MODEL)],
        weather_forecasts=[make_fetch(1, timestamp_at(5), map(weather, (6, 7)))],
        pollution_forecasts=[make_fetch(1, timestamp_at(5), map(pollution, (6, 7, 8)))],
        **make_paired_readings(
            *(
                (n, 1, concentrations_for_aqi(150 if n == 4 else 50))
                for n in range(-8, 5)
            )
        ),
    )
    assert values(result_df, "date") == [day(n) for n in range(-1, 9)]
    assert (
        values(result_df, "kind") == ["observed"] * 6 + ["estimated"] + ["forecast"] * 3
    )
    assert values(result_df, "us_aqi") == approx([50] * 5 + [150, 150, 60, 130, None])


def test_target_correlations_rank_by_signed_value_then_name_with_constants_last(run):
    series = zip(
        (50, 100, 150, None),
        (1, 2, 3, 9),
        (6, 4, 2, 9),
        (1, 3, 2, 9),
        (5, math.nan, 7, 9),
    )
    rows = [
        make_daily_row(
            n,
            temp=temp,
            humidity=humidity,
            wind_speed=wind_speed,
            nh3=nh3,
            **concentrations_for_aqi(aqi),
        )
        for n, (aqi, temp, humidity, wind_speed, nh3) in enumerate(series)
    ]
    ranked_df = run(exploration.target_correlations, daily_archive=rows)
    actual = values(ranked_df, "measure", "n", "correlation", by="correlation_rank")
    expected_non_constant = [
        ("humidity", 3, -1),
        ("wind_speed", 3, 0.5),
        ("pm2_5", 3, 0.998979),
        ("nh3", 2, 1),
        ("temp", 3, 1),
    ]
    assert actual[:6] == list(map(approx, [*expected_non_constant, ("us_aqi", 3, 1)]))
    assert actual[6:] == [
        (name, 3, None) for name in ("aqi", "co", "no2", "o3", "pm10", "so2")
    ]


def test_feature_profile_and_holdout_metrics_on_short_history(spark, run, landing):
    # Seven warm-up rows for the lag features, four training rows and two holdout rows.
    aqi_values = [50] * 7 + [50, 50, 150, 150, 100, 200]
    temps = [0] * 7 + [1, 1, 5, 5, 6, 8]
    rows = [
        make_daily_row(n, temp=temp, **concentrations_for_aqi(aqi))
        for n, (aqi, temp) in enumerate(zip(aqi_values, temps), 1)
    ]
    profile_df = run(
        exploration.feature_profile,
        daily_archive=rows,
        model_versions=[make_registry_row(OSCILLATING_MODEL)],
    )
    stats_by_feature = {row.feature: row[1:] for row in profile_df.collect()}
    assert (
        len(stats_by_feature),
        stats_by_feature["temp"],
        stats_by_feature["month"],
    ) == (42, approx((3, 2, 7, 1, 2, 1)), (3, 0, 3, 0, None, None))
    # The model predicts 60 and 130 for actuals of 100 and 200. The persistence baseline predicts 150 and 100.
    (metrics,) = serving.holdout_metrics_by_location(spark, str(landing)).collect()
    assert tuple(metrics) == approx((1, 2, -55, 3250, 1 - 3250 / 2500, 6250))


def test_series_preview_returns_head_and_tail_without_duplicates(run):
    rows = [
        make_daily_row(2 * n, location_id, temp=math.nan)
        for location_id, row_count in ((1, 12), (2, 6))
        for n in range(row_count)
    ]
    result_df = run(exploration.series_preview, daily_archive=rows[::-1])
    expected = [(n, 12, day(2 * n), None) for n in (0, 1, 2, 3, 4, 7, 8, 9, 10, 11)]
    expected += [(n, 6, day(2 * n), None) for n in range(6)]
    assert (
        values(
            result_df,
            "row_no",
            "total_rows",
            "date",
            "temp",
            by=["location_id", "date"],
        )
        == expected
    )


def test_history_combines_archive_and_hourly_feeds(spark, run, landing):
    archive_rows = [make_daily_row(n, co=n) for n in range(-20, -13)] + [
        make_daily_row(3, o3=None),
        make_daily_row(1, 9),
    ]
    hourly_tables = make_paired_readings(
        *((n, 1, {"co": 100 + n}) for n in (-5, -4, 3, 4, 5))
    )
    location_rows = [{"location_id": location_id} for location_id in (1, 2)]
    combined_df = run(
        daily.combined_daily_history,
        daily_archive=archive_rows,
        locations=location_rows,
        **hourly_tables,
    )
    assert values(
        combined_df.where("location_id = 1"),
        "source",
        "co_lag_1_day",
        "co_lag_7_day",
        "o3",
    )[6:] == [
        ("archive", -15, None, 80),
        ("hourly", -14, -20, 80),
        ("hourly", 95, -19, 80),
        ("archive", 96, -18, None),
        ("hourly", 400, -17, 80),
        ("hourly", 104, -16, 80),
    ]
    # Excluded: day -5 is ten days old, day 3 contains a null and day 5 is today.
    assert values(
        feature_table.recent_history(spark, str(landing)), "date", "recency"
    ) == [(day(-4), 2), (day(4), 1)]
    assert sorted(monitoring.history_summary(spark, str(landing)).collect()) == [
        (1, 11, 3, day(-20), day(4), day(4), 25 - 11, True),
        (2, 0, 0, None, None, None, 0, False),
    ]


def test_latest_model_version_selects_highest_version_per_case_sensitive_name(run):
    versions = [
        make_registry_row(OSCILLATING_MODEL, 9, mse=1.0, created_at=timestamp_at(4)),
        make_registry_row(OSCILLATING_MODEL, 10),
    ]
    latest_df = run(
        serving.latest_model_version,
        model_versions=[
            *versions,
            make_registry_row(OSCILLATING_MODEL, 2, "Daily_index", r2=0.5),
        ],
    )
    actual = values(latest_df, "name", "version", "mse", "r2", "versions", by="name")
    assert actual == [
        ("Daily_index", 2, None, 0.5, 1),
        ("daily_index", 10, None, None, 2),
    ]


def test_today_estimate_forward_fills_even_if_lag_7_row_is_a_year_old(run):
    reading_specs = [(n, 1, {"co": n}) for n in (-365, *range(-3, 4))] + [
        (n, 2, {}) for n in range(-3, 4)
    ]
    estimates_df = run(
        forecasts.today_estimate,
        **make_paired_readings(*reading_specs, (5, 3, {"co": None})),
    )
    actual = values(
        estimates_df, "location_id", "date", "co", "is_carried", by="location_id"
    )
    assert actual == [(1, day(5), 3, True), (3, day(5), None, False)]
