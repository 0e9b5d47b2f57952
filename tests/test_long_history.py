"""Tests that the partition count for sorting a history scales with its number of days."""

import pytest

from hazecast.columns import MEASURES
from hazecast.operators import history
from hazecast.sources.inputs import FeedPair
from tests.test_second_totals import readings
from tests.test_task_sizes import count_rows_per_partition


@pytest.mark.parametrize(("archived", "live"), [(20_000, 10), (10, 20_000)])
def test_partition_size_is_bounded_when_either_source_is_large(
    spark, monkeypatch, archived, live
):
    monkeypatch.setattr(history, "DAYS_PER_TASK", 500, raising=False)
    key_exprs = ("id DIV 2 location_id", "date_from_unix_date(INT(id % 2)) date")
    archive_df = spark.range(archived).selectExpr(
        *key_exprs, *(f"2D {measure}" for measure in MEASURES)
    )
    feeds = FeedPair.unstacked(
        readings(spark, live, "id DIV 2", "(2 + id % 2) * 86400")
    )
    combined_df = history.build_combined_history(archive_df, feeds)
    partition_sizes = count_rows_per_partition(combined_df)
    assert sum(partition_sizes) == 20_010 and max(partition_sizes) < 750
    assert combined_df.where("source = 'hourly' AND co_lag_3_day = 2").count() == 5
