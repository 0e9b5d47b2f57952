"""Tests for how readings are partitioned for per-second aggregation."""

import pytest
from pyspark.sql import functions as F

from hazecast.columns import POLLUTION_MEASURES, WEATHER_MEASURES
from hazecast.operators import pairing
from hazecast.sources.inputs import FeedPair


def readings(spark, num_rows, location_expr, dt_expr):
    def make_feed_df(measures):
        return spark.range(num_rows).selectExpr(
            f"{location_expr} location_id",
            f"{dt_expr} dt",
            *(f"1D {m}" for m in measures),
        )

    return FeedPair(
        make_feed_df(WEATHER_MEASURES), make_feed_df(POLLUTION_MEASURES)
    ).stacked()


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(pairing, "READINGS_PER_TASK", 1_000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("count", [2_400, 12_000])
def test_partitions_contain_whole_days_and_stay_bounded_as_input_grows(
    spark, small_tasks, count
):
    totals_df = pairing.second_totals(
        readings(spark, count, "id DIV 24", "id % 24 * 3600")
    )
    totals_pdf = totals_df.select(
        "location_id", F.spark_partition_id().alias("task")
    ).toPandas()
    assert len(totals_pdf) == count and totals_pdf.task.value_counts().max() <= 1_000
    assert set(totals_pdf.groupby("location_id").task.nunique()) == {1}


def test_skewed_day_is_spread_across_partitions_without_data_loss(spark, small_tasks):
    totals_df = pairing.second_totals(
        readings(spark, 5_100, "greatest(id, 4999)", "id % 2500")
    )
    totals_pdf = totals_df.select(
        "location_id", "temp_sum", F.spark_partition_id().alias("task")
    ).toPandas()
    assert totals_pdf.temp_sum.value_counts().to_dict() == {2: 2_500, 1: 100}
    assert totals_pdf.task.value_counts().max() < 500
