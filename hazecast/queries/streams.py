"""Run each streaming job over all available input and return its sink table."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazecast.columns import DAILY_SERIES, DAY_KEY
from hazecast.operators.feed_health import with_staleness_flag
from hazecast.plans.daily_features import load_from_readings
from hazecast.queries import NOW, TODAY
from hazecast.sources.inputs import Inputs, StreamingInputs
from hazecast.sources.registry import SERVED_MODEL_NAME, load_model
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming.closed_days import (
    daily_rollup_stream,
    feature_stream,
    model_monitor_stream,
)
from hazecast.streaming.forecasts import forecast_stream
from hazecast.streaming.freshness import freshness_stream
from hazecast.streaming.live_estimate import live_estimate_stream
from hazecast.streaming.pairs import pairing_stream
from hazecast.streaming.responses import response_stream


def stream_response_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the history responses and return the latest reading per feed, location and second."""
    warehouse = Warehouse.scratch(spark)
    response_stream(StreamingInputs(spark, folder), warehouse).run()
    return warehouse.history_readings.read().drop("fetched_at", "entry_no")


def stream_hourly_join(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Join the weather and pollution readings that arrived on time."""
    warehouse = Warehouse.scratch(spark)
    pairing_stream(StreamingInputs(spark, folder), warehouse).run(now)
    return warehouse.paired_readings.read()


def stream_daily_rollup(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Aggregate on-time readings into means and AQI per location and closed day."""
    warehouse = Warehouse.scratch(spark)
    daily_rollup_stream(StreamingInputs(spark, folder), warehouse).run(now)
    return warehouse.closed_days.read()


def stream_feature_upsert(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Upsert each closed day into the feature table and return the table."""
    warehouse = Warehouse.scratch(spark)
    feature_stream(StreamingInputs(spark, folder), warehouse).run(now)
    return warehouse.features.read()


def stream_model_monitor(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Compute the served model's error for each closed day across all locations."""
    warehouse = Warehouse.scratch(spark)
    warehouse.registry.start_from(Inputs(spark, folder).table("model_versions"))
    model_monitor_stream(StreamingInputs(spark, folder), warehouse).run(now)
    return warehouse.model_errors.read()


def stream_today_estimate(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return the running means and AQI for each location's latest day, with an `is_today` flag."""
    warehouse = Warehouse.scratch(spark)
    live_estimate_stream(StreamingInputs(spark, folder), warehouse).run()
    is_today = f"date = DATE'{today}' AS is_today"
    return warehouse.live_estimates.read().selectExpr(
        *DAY_KEY, "last_dt", is_today, "pairs", *DAILY_SERIES
    )


def stream_feed_freshness(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Report delivery volume, latency and staleness as of `today` for each feed and location."""
    warehouse = Warehouse.scratch(spark)
    freshness_stream(StreamingInputs(spark, folder), warehouse).run()
    return with_staleness_flag(warehouse.feed_deliveries.read(), today)


def stream_forecast_refresh(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return each location's three-day forecast from its latest fetches, with the IDs of those fetches."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.registry.start_from(inputs.table("model_versions"))
    load_from_readings(inputs.readings(), warehouse, before=today)
    forecast_stream(StreamingInputs(spark, folder), warehouse, today).run()
    return warehouse.live_forecasts.read()


def stream_forecast_rollover(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Snapshot the live forecast in three phases: before and after publishing the latest model, and on the next day."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    versions_df = inputs.table("model_versions")
    tomorrow = today + timedelta(days=1)
    latest_model = load_model(versions_df)
    is_latest = (
        f"name = '{SERVED_MODEL_NAME}' AND version = {latest_model.version}"
        if latest_model
        else "false"
    )

    def run_phase(phase: int, run_date: date) -> DataFrame:
        forecast_stream(StreamingInputs(spark, folder), warehouse, run_date).run()
        return warehouse.live_forecasts.read().selectExpr(f"{phase} AS phase", "*")

    warehouse.registry.start_from(versions_df.where(f"NOT ({is_latest})"))
    load_from_readings(inputs.readings(), warehouse, before=today)
    before_publish_df = run_phase(1, today)
    warehouse.registry.take_over(versions_df.where(is_latest))
    after_publish_df = run_phase(2, today)
    load_from_readings(
        inputs.readings(), warehouse, before=tomorrow, loaded_before=today
    )
    return before_publish_df.union(after_publish_df).union(run_phase(3, tomorrow))
