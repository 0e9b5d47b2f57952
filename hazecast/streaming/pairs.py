"""Join the live weather and pollution feeds as readings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.calendar import is_late, utc_date
from hazecast.operators.pairing import join_readings
from hazecast.operators.time_spans import get_covering_spans
from hazecast.operators.weeks import dealt_by_week
from hazecast.sources.inputs import FeedPair, StreamingInputs
from hazecast.sources.journal import WeeklyPartitionedLog
from hazecast.sources.schemas import PAIRED_READINGS_SCHEMA
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming.running import Stream
from hazecast.workspace import cached


def pairing_stream(inputs: StreamingInputs, warehouse: Warehouse) -> Stream:
    """Build a stream that appends each pair of on-time readings exactly once, as soon as both sides have arrived.

    Join state is stored in a log with no watermark, so an on-time reading is paired no matter how late its file lands.
    Each micro-batch reads back only the affected hours, and skewed join keys are split as they are in a batch job.
    """
    folder = warehouse.stream_folder("pairing")
    readings_log = WeeklyPartitionedLog(
        inputs.spark, f"{folder}/readings", f"feed STRING, {PAIRED_READINGS_SCHEMA}"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Include the partition ID so that a day read by many scan tasks need not be written by a single task.
            (repartitioned,) = dealt_by_week(
                [batch], "location_id", utc_date(), F.spark_partition_id()
            )
            readings_log.append(repartitioned, batch_id, rebalance=False)
            new = FeedPair.unstacked(batch)
            existing = FeedPair.unstacked(
                readings_log.read(get_covering_spans(batch), without_batch=batch_id)
            )
            pairs = join_readings(
                FeedPair(new.weather, existing.pollution.unionByName(new.pollution)),
                by_week=True,
            )
            if not existing.weather.isEmpty():
                pairs = pairs.union(
                    join_readings(
                        FeedPair(existing.weather, new.pollution), by_week=True
                    )
                )
            warehouse.paired_readings.append(pairs, batch_id, rebalance=False)

    on_time_readings = inputs.readings().stacked().where(~is_late()).drop("fetched_at")
    return Stream(
        inputs.spark, on_time_readings.writeStream.foreachBatch(process_batch), folder
    )
