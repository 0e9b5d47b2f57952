"""Incrementally update the estimate for each location's latest day as readings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.columns import DAY_KEY, READING_KEY
from hazecast.functions.calendar import utc_date
from hazecast.operators.air_index import with_us_aqi
from hazecast.operators.pairing import (
    SECOND_TOTALS_SCHEMA,
    add_totals,
    compute_means_from_totals,
    find_paired_seconds,
    second_totals,
)
from hazecast.operators.time_spans import get_day_spans
from hazecast.operators.versions import deduplicate_by_key
from hazecast.sources.inputs import StreamingInputs
from hazecast.sources.journal import WeeklyPartitionedLog
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming.running import Stream
from hazecast.workspace import cached, materialize

# When there are too many locations to broadcast, use a shuffled hash join to avoid sorting the readings.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def live_estimate_stream(inputs: StreamingInputs, warehouse: Warehouse) -> Stream:
    """Build a stream that upserts the means and AQI of the latest paired day for each location in a micro-batch.

    Readings may arrive arbitrarily late, so a watermark cannot bound the state. Instead, each micro-batch appends its
    per-second totals to a log. Readings before a location's latest paired day cannot affect the result and are dropped.
    That day is computed from the key columns alone, so older measures in a backlog are never aggregated or sorted.
    """
    folder = warehouse.stream_folder("live_estimate")
    totals_log = WeeklyPartitionedLog(
        inputs.spark, f"{folder}/totals", SECOND_TOTALS_SCHEMA
    )

    def get_latest_days(readings: DataFrame) -> DataFrame:
        with cached(readings.select("feed", *READING_KEY)) as keys:
            paired_days = (
                find_paired_seconds(keys)
                .select(*DAY_KEY)
                .union(warehouse.live_estimates.read().select(*DAY_KEY))
            )
            return materialize(
                paired_days.groupBy("location_id").agg(
                    F.max("date").alias("newest_day")
                )
            )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        dated_readings = (
            readings.drop("fetched_at")
            .withColumn("date", utc_date())
            .where("date IS NOT NULL")
        )
        joined = dated_readings.join(
            get_latest_days(dated_readings), "location_id", "left"
        )
        with cached(
            joined.where("newest_day IS NULL OR date >= newest_day").drop("newest_day")
        ) as recent_readings:
            totals_log.append(
                second_totals(recent_readings, by_date=True), batch_id, rebalance=False
            )

            with cached(recent_readings.select(*DAY_KEY).distinct()) as affected_days:
                totals = totals_log.read(get_day_spans(affected_days)).withColumn(
                    "date", utc_date()
                )
                totals = add_totals(
                    totals.join(affected_days, list(DAY_KEY), "left_semi")
                )
                daily_means = compute_means_from_totals(
                    totals, F.expr("max(dt) AS last_dt")
                )
                warehouse.live_estimates.upsert(
                    with_us_aqi(
                        deduplicate_by_key(daily_means, ["location_id"], ["date"])
                    )
                )

    writer = inputs.readings().stacked().writeStream.foreachBatch(process_batch)
    return Stream(inputs.spark, writer, folder, defaults=_HASH_JOIN_CONF)
