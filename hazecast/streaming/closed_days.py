"""Streams that process each UTC day once, when it closes.

Each micro-batch aggregates its on-time readings into per-second totals and appends them to a log, so duplicates take no
extra storage and a backlog needs no streaming state. Once a run has consumed all available input, the days that are due
are rolled up from the log for all locations. Each stream upserts by key, so closing a day is idempotent across restarts.

A day accepts readings until 06:00 the next day, and closes after a further `delay` to let their files arrive. If an
on-time reading arrives after that, its day is recorded in the `stragglers` table for the repair job.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.calendar import (
    ALL_TIME,
    CLOSE_AFTER_SECONDS,
    EpochRange,
    day_start,
    is_late,
    is_before_day,
    utc_date,
)
from hazecast.models.scoring import with_predictions
from hazecast.operators.air_index import with_us_aqi
from hazecast.operators.evaluation import error_metrics
from hazecast.operators.features import filter_complete_rows
from hazecast.operators.pairing import (
    SECOND_TOTALS_SCHEMA,
    add_totals,
    compute_means_from_totals,
    second_totals,
)
from hazecast.plans.daily_features import store_days
from hazecast.session import create_empty_df
from hazecast.sources.folders import list_names_descending, write_text
from hazecast.sources.inputs import StreamingInputs
from hazecast.sources.journal import WeeklyPartitionedLog
from hazecast.sources.registry import load_model
from hazecast.sources.schemas import FEATURE_ROWS_SCHEMA
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming.running import Stream
from hazecast.workspace import cached

LANDING_DELAY = timedelta(hours=1)

ClosedDaysHandler = Callable[[DataFrame, date, date], None]


def daily_rollup_stream(
    inputs: StreamingInputs, warehouse: Warehouse, delay: timedelta = LANDING_DELAY
) -> Stream:
    """Build a stream that upserts each location's daily means and AQI."""

    def upsert_rollups(daily_df: DataFrame, _first_day: date, _last_day: date) -> None:
        warehouse.closed_days.upsert(daily_df)

    return _build_closed_days_stream(
        inputs, warehouse, "daily_rollup", delay, upsert_rollups
    )


def feature_stream(
    inputs: StreamingInputs, warehouse: Warehouse, delay: timedelta = LANDING_DELAY
) -> Stream:
    """Build a stream that upserts daily feature rows. Lags come from the feature table, which is created if missing."""

    def upsert_features(daily_df: DataFrame, first_day: date, last_day: date) -> None:
        store_days(daily_df, warehouse.features, first_day, last_day)

    _ensure_feature_table(warehouse)
    return _build_closed_days_stream(
        inputs, warehouse, "features", delay, upsert_features
    )


def model_monitor_stream(
    inputs: StreamingInputs, warehouse: Warehouse, delay: timedelta = LANDING_DELAY
) -> Stream:
    """Build a stream like `feature_stream` that also records error metrics for the model served when each day closes."""

    def upsert_and_evaluate(
        daily_df: DataFrame, first_day: date, last_day: date
    ) -> None:
        store_days(daily_df, warehouse.features, first_day, last_day)
        if served_model := load_model(warehouse.registry.versions()):
            features_df = filter_complete_rows(
                warehouse.features.read(first_day, last_day)
            )
            metrics_df = error_metrics(
                with_predictions(features_df, {"prediction": served_model.model}),
                ["date"],
            )
            warehouse.model_errors.upsert(
                metrics_df.withColumn("version", F.lit(served_model.version))
            )

    _ensure_feature_table(warehouse)
    return _build_closed_days_stream(
        inputs, warehouse, "model_monitor", delay, upsert_and_evaluate
    )


def _ensure_feature_table(warehouse: Warehouse) -> None:
    if not warehouse.feature_store.exists(
        warehouse.feature_table, warehouse.feature_version
    ):
        warehouse.load_features(
            create_empty_df(warehouse.spark, FEATURE_ROWS_SCHEMA),
            "Daily feature rows from the live feeds",
        )


def _build_closed_days_stream(
    inputs: StreamingInputs,
    warehouse: Warehouse,
    name: str,
    delay: timedelta,
    handler: ClosedDaysHandler,
) -> Stream:
    """Build a stream that calls `handler` with the daily rows of newly closed days and their first and last dates."""
    spark = inputs.spark
    folder = warehouse.stream_folder(name)
    totals_log = WeeklyPartitionedLog(spark, f"{folder}/totals", SECOND_TOTALS_SCHEMA)

    def get_first_open_day() -> date | None:
        return next(
            map(
                date.fromisoformat,
                list_names_descending(spark, f"{folder}/closed_before"),
            ),
            None,
        )

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_log.append(
            second_totals(batch_df, by_date=True), batch_id, rebalance=False
        )
        if (first_open_day := get_first_open_day()) and not (
            late_df := batch_df.where(is_before_day(first_open_day))
        ).isEmpty():
            affected_days_df = late_df.select(
                "location_id", utc_date().alias("date")
            ).distinct()
            warehouse.stragglers.upsert(
                affected_days_df.withColumn("noticed_at", F.current_timestamp())
            )

    def close_days(now: datetime) -> None:
        last_due_day = (
            now.astimezone(UTC) - delay - timedelta(seconds=CLOSE_AFTER_SECONDS)
        ).date()
        first_open_day = get_first_open_day()
        next_open_day = last_due_day + timedelta(days=1)
        if first_open_day and first_open_day >= next_open_day:
            return
        due_range = EpochRange(
            day_start(first_open_day) if first_open_day else ALL_TIME.first,
            day_start(next_open_day) - 1,
        )
        with cached(
            compute_means_from_totals(totals_log.read_merged([due_range], add_totals))
        ) as daily_df:
            first_day, last_day = daily_df.agg(F.min("date"), F.max("date")).first()
            if first_day:
                handler(with_us_aqi(daily_df), first_day, last_day)
        write_text(spark, f"{folder}/closed_before/{next_open_day}", "")

    on_time_df = inputs.readings().stacked().where(~is_late())
    return Stream(
        spark,
        on_time_df.writeStream.foreachBatch(stage_batch),
        folder,
        after_run=close_days,
    )
