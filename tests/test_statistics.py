"""Tests for correlations, error metrics and sketch-based estimates."""

import numpy as np
import pytest
from pytest import approx

from hazecast.operators.correlations import autocorrelation, correlation_matrix
from hazecast.operators.feed_health import estimate_coverage
from hazecast.operators.quantiles import (
    compute_concentration_quantiles,
    compute_aqi_quantiles,
)
from hazecast.queries import exploration, monitoring
from hazecast.queries.sql import render_statement
from hazecast.sources.inputs import FeedPair, Inputs
from tests.helpers import (
    data_folder,
    day,
    append_input_files,
    pollution,
    run_duckdb,
    table,
    values,
    weather,
)


def assert_quantiles(row, population):
    """Assert that each `p<percent>` column has a rank error of at most 0.5% in the population."""
    population = np.asarray(population)
    assert row.n == len(population)
    for name, estimate in row.asDict().items():
        if name[1:].isdigit():
            assert np.mean(population < estimate) <= int(name[1:]) / 100 + 0.005
            assert np.mean(population <= estimate) >= int(name[1:]) / 100 - 0.005


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        (1, 2, 0.1, 7, "a"),
        (2, 1, 0.1, 7, "b"),
        (3, 0, 0.1, None, "c"),
        (9, None, 0.1, 8, "d"),
    ] * 7
    partitioned_df = table(
        spark, "x INT, y DOUBLE, flat DOUBLE, z DOUBLE, text STRING", rows
    ).repartition(5)
    actual = {
        (row.column_a, row.column_b): (row.n, row.correlation)
        for row in correlation_matrix(partitioned_df).collect()
    }
    assert len(actual) == 16
    assert actual["x", "y"] == actual["y", "x"] == (21, approx(-1))
    assert actual["z", "z"] == (21, approx(1))
    assert actual["flat", "flat"] == actual["x", "flat"] == (28, None)
    assert actual["y", "z"] == (14, None)


def test_autocorrelation_uses_row_lags_and_is_null_for_constant_series(spark):
    series = {1: [1, 2, None, 3, 4, 5], 2: [0.1] * 3, 3: [None]}
    rows = [
        (location, day(3 * n), value)
        for location in series
        for n, value in enumerate(series[location])
    ]
    acf_df = autocorrelation(
        table(spark, "location_id BIGINT, date DATE, us_aqi DOUBLE", rows)
    )
    assert values(acf_df, "acf", by=["location_id", "lag"]) == approx(
        [1, 0.4, -0.1, -0.4, -0.4, None, None, None]
    )
    bands = values(acf_df, "band", by=["location_id", "lag"])
    assert bands[:3] + bands[5:] == approx(
        [0, 1.959964 * 0.2**0.5, 1.959964 * (1.32 / 5) ** 0.5, None, None, None]
    )


def test_quantiles_handle_small_groups_nulls_and_nans(spark, landing):
    rows = [
        pollution(1, no2=value, nh3=None) for value in (-9999, 1, 1, 5, np.nan, None)
    ]
    readings_df = Inputs(
        spark, append_input_files(landing, pollution_hourly=rows)
    ).table("pollution_hourly")
    actual = {
        row.pollutant: row
        for row in compute_concentration_quantiles(readings_df).collect()
    }
    assert "nh3" not in actual
    assert_quantiles(actual["no2"], [-9999, 1, 1, 5])
    aqi_df = table(
        spark, "date DATE, us_aqi DOUBLE", [(day(-70), 3), (day(0), None), (day(1), 5)]
    )
    periods = values(compute_aqi_quantiles(aqi_df), "period", "n", by="period")
    assert periods == [
        ("2025", 1),
        ("2025-12", 1),
        ("2026", 1),
        ("2026-03", 1),
        ("all", 2),
    ]


def test_duplicates_affect_only_delivered_row_count(spark, landing):
    rows = [weather(0), weather(1), weather(1, 1), weather(1, location_id=2)]
    readings = Inputs(
        spark, append_input_files(landing, weather_hourly=rows * 2, pollution_hourly=[])
    ).readings()
    actual = {row.period: row[2:] for row in estimate_coverage(readings).collect()}
    assert (actual["2026-02-28"], actual["2026-03"], actual["all"]) == (
        (2, 1, 1),
        (6, 2, 3),
        (8, 2, 4),
    )


def test_distinct_counts_ignore_order_duplicates_and_partitioning(spark):
    def get_estimates(start, stop, step, num_partitions):
        df = spark.range(start, stop, step, num_partitions).selectExpr(
            "id % 50000 AS location_id", "0L AS dt"
        )
        return {row[3:] for row in estimate_coverage(FeedPair(df, df)).collect()}

    assert (
        get_estimates(0, 50_000, 1, 1)
        == get_estimates(50_000, 0, -1, 1)
        == get_estimates(0, 150_000, 1, 7)
    )


@pytest.fixture(scope="module")
def largest():
    return data_folder("sf0.1")


def test_concentration_quantiles_are_within_error_bound_for_every_location(
    spark, largest
):
    readings_pdf = run_duckdb("FROM pollution_hourly", largest).to_pandas()
    by_location = dict(list(readings_pdf.groupby("location_id")))
    actual = exploration.approx_pollutant_quantiles(spark, largest).collect()
    assert {row.location_id for row in actual} == by_location.keys()
    for row in actual:
        assert_quantiles(row, by_location[row.location_id][row.pollutant].dropna())


def test_aqi_quantiles_are_within_error_bound_for_every_period(spark, largest):
    aqi_pdf = run_duckdb(
        f"SELECT date::TEXT AS date, us_aqi FROM ({render_statement('daily_us_aqi')})",
        largest,
    ).to_pandas()
    for row in exploration.approx_monthly_aqi_quantiles(spark, largest).collect():
        assert_quantiles(
            row,
            aqi_pdf.us_aqi[
                aqi_pdf.date.str.startswith(row.period.replace("all", ""))
            ].dropna(),
        )


def test_distinct_counts_are_within_five_percent(spark, largest):
    exact_sql = f"""SELECT feed, period, count(*), count(DISTINCT location_id), count(DISTINCT (location_id, dt))
        FROM (SELECT *, unnest([date::TEXT, left(date::TEXT, 7), 'all']) AS period FROM ({render_statement("deliveries")}))
        GROUP BY ALL"""
    expected = {
        row[:2]: row[2:]
        for row in run_duckdb(exact_sql, largest).to_pandas().itertuples(index=False)
    }
    actual = {
        row[:2]: row[2:]
        for row in monitoring.approx_feed_coverage(spark, largest).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (row_count, *estimates) in actual.items():
        assert row_count == expected[key][0]
        assert estimates == approx(expected[key][1:], rel=0.05, abs=2)
