"""Tests that partition sizes stay bounded as tables grow."""

from pyspark.sql import functions as F

from hazecast.operators import pairing
from tests.test_second_totals import readings


def count_rows_per_partition(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_partition_count_scales_with_readings_without_upper_limit(spark, monkeypatch):
    monkeypatch.setattr(pairing, "READINGS_PER_TASK", 100)
    partition_sizes = count_rows_per_partition(
        pairing.second_totals(readings(spark, 120_000, "id", "0L"))
    )
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 500


def test_high_shuffle_partitions_setting_does_not_inflate_partition_count(
    spark, monkeypatch
):
    monkeypatch.setattr(pairing, "READINGS_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 600)
    partition_sizes = count_rows_per_partition(
        pairing.second_totals(readings(session, 20_000, "id", "0L"))
    )
    assert sum(partition_sizes) == 20_000 and len(partition_sizes) == 200
