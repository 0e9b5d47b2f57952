"""Forecast queries: model inputs, the current three-day forecast, backtests and accuracy metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.columns import MEASURES
from hazecast.functions.calendar import fetch_date, in_date_range
from hazecast.models.recursion import DAYS_BEFORE
from hazecast.operators import forecast_feeds, forecasting
from hazecast.operators.air_index import with_us_aqi
from hazecast.operators.features import merge_by_priority
from hazecast.operators.pairing import (
    compute_daily_means_with_aqi,
    compute_daily_measures,
)
from hazecast.plans.daily_cycle import run_daily_cycle
from hazecast.plans.daily_features import load_from_readings
from hazecast.plans.forecasting import (
    load_known_days,
    estimate_from_readings,
    forecast,
    forecast_from_known_days,
)
from hazecast.queries import TODAY
from hazecast.queries.daily import archived_days
from hazecast.session import create_empty_df
from hazecast.sources.inputs import FeedPair, Inputs
from hazecast.sources.registry import SERVED_MODEL_NAME, load_model
from hazecast.sources.warehouse import Warehouse
from hazecast.workspace import materialize

_FORECAST_STEPS_SCHEMA = """location_id BIGINT, origin_date DATE, horizon INT, date DATE, predicted_aqi BIGINT, status STRING,
    us_aqi DOUBLE"""


def today_estimate(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return each location's means and AQI for today so far, falling back to its last complete day if recent."""
    return estimate_from_readings(Inputs(spark, folder).readings(), today)


def forecast_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily means per fetch for both forecast feeds, to show how each day's forecast was revised."""
    return forecast_feeds.compute_daily_means_by_fetch(
        Inputs(spark, folder).forecasts()
    )


def future_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Build gap-filled daily model inputs from each location's latest weather and pollution forecasts."""
    return forecast_feeds.build_future_inputs(
        forecast_feeds.newest_fetches(Inputs(spark, folder).forecasts())
    )


def three_day_forecast(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Recursively forecast each location's AQI for the next three days with the served model."""
    inputs = Inputs(spark, folder)
    feature_table = load_from_readings(
        inputs.readings(), Warehouse.scratch(spark), before=today
    )
    return forecast(
        inputs, feature_table, load_model(inputs.table("model_versions")), today
    )


def dashboard_series(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Build each location's dashboard time series: recent AQI, today's estimate and the three-day forecast."""
    inputs = Inputs(spark, folder)
    feature_table = load_from_readings(
        inputs.readings(), Warehouse.scratch(spark), before=today
    )
    known_days_df = materialize(
        load_known_days(inputs.readings(), feature_table, today)
    )
    forecast_df = forecast_from_known_days(
        known_days_df, inputs, load_model(inputs.table("model_versions")), today
    )
    return forecasting.build_chart_series(known_days_df, forecast_df, today)


def daily_cycle(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Run the daily pipeline (load yesterday, retrain, publish) and return the resulting model's forecast."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.registry.start_from(inputs.table("model_versions"))
    load_from_readings(inputs.readings(), warehouse, before=today - timedelta(days=1))
    return run_daily_cycle(inputs, warehouse, today)


def recursive_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the three-day forecast from every archived day, assuming perfect provider forecasts."""
    served = load_model(Inputs(spark, folder).table("model_versions"))
    return (
        forecasting.backtest(archived_days(spark, folder), served.model)
        if served
        else create_empty_df(spark, _FORECAST_STEPS_SCHEMA)
    )


def forecast_skill_by_horizon(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Replay past forecasts with the provider's actual fetches and compare their error to a persistence baseline."""
    inputs = Inputs(spark, folder)
    if served := load_model(inputs.table("model_versions")):
        steps_df = forecasting.replay_forecasts(
            compute_daily_means_with_aqi(_load_readings_for_fetches(inputs, today)),
            inputs.forecasts(),
            served.model,
        )
    else:
        steps_df = create_empty_df(
            spark, f"{_FORECAST_STEPS_SCHEMA}, origin_aqi DOUBLE"
        )
    return forecasting.compute_skill_by_horizon(steps_df)


def forecast_feed_accuracy(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Compute the provider's forecast error against the daily means observed one to three days later."""
    inputs = Inputs(spark, folder)
    return forecast_feeds.compute_feed_accuracy(
        inputs.forecasts(),
        compute_daily_measures(_load_readings_for_fetches(inputs, today)),
    )


def issued_forecast_accuracy(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Evaluate previously issued forecasts against the observed AQI, alongside each model's recorded MSE."""
    inputs = Inputs(spark, folder)
    yesterday = today - timedelta(days=1)
    issued_df = inputs.table("issued_forecasts")
    start_date = (
        issued_df.agg(F.min(F.date_add("issue_date", "horizon"))).first()[0] or today
    )
    archive_df = inputs.archive().where(F.col("date").between(start_date, yesterday))
    live_df = compute_daily_measures(
        inputs.readings().where(in_date_range(start_date, yesterday))
    )
    accuracy_df = forecasting.evaluate_issued_forecasts(
        issued_df, with_us_aqi(merge_by_priority([archive_df, live_df], MEASURES))
    )
    served_versions_df = inputs.table("model_versions").where(
        F.col("name") == SERVED_MODEL_NAME
    )
    return accuracy_df.join(
        served_versions_df.selectExpr("version", "mse AS recorded_mse"),
        "version",
        "left",
    )


def _load_readings_for_fetches(inputs: Inputs, today: date) -> FeedPair:
    """Load readings only for completed days relevant to a fetch. Fetches are retained for days, readings for years."""
    fetch_times_df = FeedPair(
        *(df.select("fetched_at") for df in inputs.forecasts())
    ).stacked()
    first_fetch_date = fetch_times_df.agg(F.min(fetch_date())).first()[0] or today
    start_date = first_fetch_date - timedelta(days=DAYS_BEFORE)
    end_date = today - timedelta(days=1)
    return inputs.readings().where(in_date_range(start_date, end_date))
