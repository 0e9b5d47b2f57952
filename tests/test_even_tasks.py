"""Tests that a high-volume location's days are spread across partitions to avoid skew."""

from pyspark.sql import functions as F

from hazecast.operators import pairing
from tests.test_scale import get_executed_plan
from tests.test_second_totals import readings
from tests.test_task_sizes import count_rows_per_partition


def test_skewed_location_is_partitioned_evenly_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(pairing, "READINGS_PER_TASK", 400)
    skewed_df = readings(spark, 10_000, "-1L", "id DIV 100 * 86400 + id % 100")
    totals_df = pairing.second_totals(
        skewed_df.union(readings(spark, 10_000, "id", "0L")).coalesce(2)
    )
    partition_sizes = count_rows_per_partition(totals_df)
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) <= 220
    assert get_executed_plan(totals_df).count("- Exchange ") == 1


def test_balanced_partitioning_preserves_totals_for_hot_keys_and_null_timestamps(
    spark, monkeypatch
):
    monkeypatch.setattr(pairing, "READINGS_PER_TASK", 400)
    skewed_df = readings(spark, 3_000, "-1L", "id % 1000")
    null_timestamp_df = readings(spark, 5, "BIGINT(NULL)", "BIGINT(NULL)")
    totals_df = pairing.second_totals(
        readings(spark, 10_000, "id", "86400L")
        .union(skewed_df)
        .union(null_timestamp_df)
        .coalesce(2)
    )
    actual = (
        totals_df.groupBy(F.unix_date("date"), "weather_rows", "co_sum")
        .count()
        .collect()
    )
    assert set(map(tuple, actual)) == {
        (1, 1, 1, 10_000),
        (0, 3, 3, 1_000),
        (None, 5, 5, 1),
    }
