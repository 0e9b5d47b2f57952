"""Tests that a backlog of forecast fetches is scanned and stored in partitions of bounded size."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazecast.operators.forecast_feeds import newest_fetches
from hazecast.queries import NOW, TODAY
from hazecast.session import create_empty_df
from hazecast.sources.inputs import FeedPair, StreamingInputs
from hazecast.sources.schemas import FEATURE_ROWS_SCHEMA
from hazecast.streaming import forecasts
from tests.helpers import make_fetch, append_input_files, pollution, weather


@pytest.fixture
def backlog(spark, landing, warehouse, monkeypatch):
    """Write one file per feed with one fetch for each of 60 locations, in row groups of five."""
    monkeypatch.setattr(forecasts, "SPLIT_SIZE", "2k", raising=False)
    monkeypatch.setattr(forecasts, "FETCHES_PER_STORE", 10, raising=False)
    for feed in (weather, pollution):
        fetches = [
            make_fetch(location_id, NOW, [feed(6)], location_id)
            for location_id in range(60)
        ]
        append_input_files(
            landing,
            **{f"{feed.__name__}_hourly": [], f"{feed.__name__}_forecasts": fetches},
        )
    for path in landing.glob("*_forecasts.parquet/*"):
        pq.write_table(pq.read_table(path), path, row_group_size=5)
    warehouse.load_features(create_empty_df(spark, FEATURE_ROWS_SCHEMA), "No days yet")
    return StreamingInputs(spark, str(landing))


def test_large_file_scan_is_split_across_tasks(spark, backlog, warehouse, monkeypatch):
    def get_latest_with_partition_id(fetches):
        partition_id = F.spark_partition_id().cast("long")
        return newest_fetches(
            FeedPair(*(df.withColumn("forecast_id", partition_id) for df in fetches))
        )

    monkeypatch.setattr(forecasts, "newest_fetches", get_latest_with_partition_id)
    forecasts.forecast_stream(backlog, warehouse, TODAY).run()
    stored_df = spark.read.parquet(f"{warehouse.stream_folder('forecasts')}/fetches")
    partition_sizes = [
        row["count"]
        for row in stored_df.groupBy("pollution.forecast_id").count().collect()
    ]
    assert sum(partition_sizes) == 60 and max(partition_sizes) <= 15
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


@pytest.mark.parametrize(("asked", "stores"), [(None, 12), (3, 3)])
def test_state_store_count_scales_with_backlog_unless_overridden(
    spark, backlog, warehouse, asked, stores
):
    forecasts.forecast_stream(backlog, warehouse, TODAY).run(state_stores=asked)
    assert (
        len(
            list(
                Path(warehouse.stream_folder("forecasts")).glob(
                    "checkpoint/state/0/[0-9]*"
                )
            )
        )
        == stores
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
