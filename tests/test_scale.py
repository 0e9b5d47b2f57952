"""Tests for the query plan properties that keep jobs fast on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pytest import approx

from hazecast.columns import POLLUTION_MEASURES, WEATHER_MEASURES
from hazecast.operators.pairing import compute_daily_means_with_aqi, join_readings
from hazecast.plans import forecasting, repairs
from hazecast.queries import daily, exploration, forecasts, monitoring, serving
from hazecast.sources.inputs import FeedPair, Inputs
from hazecast.workspace import materialize
from tests.helpers import (
    data_folder,
    day,
    append_input_files,
    pollution,
    epoch_second_at,
    weather,
)


def get_executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


@pytest.fixture
def folder(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    yield data_folder("sf0.001")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    ("query", "scans", "shuffles", "python_steps"),
    [
        (daily.daily_us_aqi, 1, 0, 0),
        (daily.daily_means, 2, 2, 0),
        (daily.calendar_lags, 1, 1, 0),
        (daily.chronological_split, 1, 1, 0),
        (daily.fill_pollution_readings, 1, 3, 0),
        (daily.combined_daily_history, 3, 3, 0),
        (exploration.autocorrelation, 1, 1, 0),
        (exploration.correlation_matrix, 1, 1, 0),
        (exploration.pollution_episodes, 1, 1, 0),
        (forecasts.future_inputs, 2, 1, 0),
        (forecasts.recursive_forecast_backtest, 1, 1, 1),
        (serving.holdout_metrics_by_location, 1, 2, 1),
    ],
)
def test_plan_has_no_redundant_scans_shuffles_or_udfs(
    spark, folder, query, scans, shuffles, python_steps
):
    plan = get_executed_plan(query(spark, folder))
    node_counts = [
        len(re.findall(node, plan))
        for node in ("FileScan", "- Exchange ", "EvalPython")
    ]
    assert node_counts == [scans, shuffles, python_steps]
    assert not re.search("Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan)


def test_forecast_scans_only_today_and_recent_month_partitions(spark, folder):
    scans = re.findall(
        "FileScan.*", get_executed_plan(forecasts.three_day_forecast(spark, folder))
    )
    hourly_scans, feature_scans = (
        [scan for scan in scans if name in scan]
        for name in ("_hourly", "daily_features")
    )
    assert len(hourly_scans) == 2 and all(
        "GreaterThanOrEqual(dt,1772668800)" in scan for scan in hourly_scans
    )
    assert feature_scans and all(
        re.search(r"PartitionFilters: [^]]*>= 202602", scan) for scan in feature_scans
    )


@pytest.mark.parametrize("query", [monitoring.input_availability, monitoring.feed_gaps])
def test_feed_audits_prune_measure_columns(spark, folder, query):
    schemas = set(
        re.findall("ReadSchema: (.*)", get_executed_plan(query(spark, folder)))
    )
    assert schemas == {"struct<location_id:bigint,dt:bigint>"}


def test_daily_ranking_applies_group_limit_before_shuffle(spark, folder):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(exploration.worst_locations_daily(spark, folder)),
    )


def test_aqi_codegen_methods_stay_small_with_filter(spark, folder, capsys):
    filtered_df = daily.daily_us_aqi(spark, folder).where("us_aqi > 100")
    filtered_df.collect()
    filtered_df.explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert method_sizes and all(0 < size < 4000 for size in method_sizes)


def test_daily_means_average_a_trillion_pairs_without_join_explosion(spark):
    def make_duplicate_key_df(measures):
        return spark.range(1_000_000).selectExpr(
            "1L location_id", "0L dt", *(f"id % 3 * 1D {m}" for m in measures)
        )

    (actual,) = compute_daily_means_with_aqi(
        FeedPair(
            make_duplicate_key_df(WEATHER_MEASURES),
            make_duplicate_key_df(POLLUTION_MEASURES),
        )
    ).collect()
    assert (actual.pairs, actual.temp, actual.pm10) == (
        10**12,
        approx(0.999999),
        approx(0.999999),
    )


def test_hot_join_key_is_spread_across_partitions(spark):
    def make_skewed_df(measures):
        measure_exprs = (f"id * 1D {measure}" for measure in measures)
        return spark.range(3_100).selectExpr(
            "1L location_id", "greatest(id, 2999) dt", *measure_exprs
        )

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        pairs_df = join_readings(
            FeedPair(
                make_skewed_df(WEATHER_MEASURES), make_skewed_df(POLLUTION_MEASURES)
            )
        )
        partition_stats = (
            pairs_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.expr("sum(temp * co)"))
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    _, counts, product_sums = zip(*partition_stats)
    assert sum(counts) == 3_000**2 + 100
    assert sum(product_sums) == sum(range(3_000)) ** 2 + sum(
        n * n for n in range(3_000, 3_100)
    )
    assert max(counts) < sum(counts) / 5


@pytest.fixture
def scans(folder, monkeypatch):
    """Record the file scans of each DataFrame materialized by the estimate and repair jobs."""
    recorded = []

    def materialize_spy(df):
        recorded.append(
            re.findall("FileScan.*", df._jdf.queryExecution().executedPlan().toString())
        )
        return materialize(df)

    for module in (forecasting, repairs):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return recorded


def test_estimate_skips_old_readings_when_recent_ones_suffice(spark, landing, scans):
    days = range(-60, 5)
    folder = append_input_files(
        landing,
        weather_hourly=map(weather, days),
        pollution_hourly=map(pollution, days),
    )
    assert "_hourly" not in get_executed_plan(forecasts.today_estimate(spark, folder))
    hourly_scans = [
        scan for plan_scans in scans for scan in plan_scans if "_hourly" in scan
    ]
    lower_bounds = [
        int(re.search(r"GreaterThanOrEqual\(dt,(\d+)", scan)[1])
        for scan in hourly_scans
    ]
    assert lower_bounds == [epoch_second_at(5)] * 2 + [epoch_second_at(-18)] * 2


def test_reader_batch_size_is_reduced_only_for_raw_payload_tables(spark, folder):
    inputs = Inputs(spark.newSession(), folder)
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    inputs.readings()
    assert inputs.spark.conf.get(conf_key) == "4096"
    inputs.responses()
    assert inputs.spark.conf.get(conf_key) == "128"
