"""The forecast job."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.columns import FEATURES, LABEL, LAG_STEPS
from hazecast.functions.calendar import is_before_day, in_date_range
from hazecast.functions.missing import all_not_null
from hazecast.models.recursion import HORIZONS
from hazecast.operators.features import (
    LOCATION_DATE_WINDOW,
    filter_complete_rows,
    get_lookback_start,
    build_row_lag_features,
)
from hazecast.operators.forecast_feeds import build_future_inputs, newest_fetches
from hazecast.operators.forecasting import (
    estimate_today,
    generate_forecast,
    build_known_days,
)
from hazecast.operators.pairing import compute_daily_means_with_aqi
from hazecast.session import create_empty_df
from hazecast.sources.inputs import FeedPair, Inputs
from hazecast.sources.registry import RegisteredModel
from hazecast.sources.tables import KeyedTable
from hazecast.workspace import materialize

_FORECAST_SCHEMA = """location_id BIGINT, horizon INT, date DATE, day_label STRING, predicted_aqi BIGINT, status STRING,
    version BIGINT"""


def read_recent_history(features: KeyedTable, today: date) -> DataFrame:
    """Read the complete feature rows in the lookback window before today, scanning only those months' files."""
    return filter_complete_rows(
        features.read(get_lookback_start(today), today - timedelta(days=1))
    )


def load_known_days(readings: FeedPair, features: KeyedTable, today: date) -> DataFrame:
    """Combine recent history with today's estimate. Only today's readings are scanned."""
    today_means = compute_daily_means_with_aqi(
        readings.where(in_date_range(today, today))
    )
    return build_known_days(read_recent_history(features, today), today_means, today)


def estimate_from_readings(readings: FeedPair, today: date) -> DataFrame:
    """Return each location's means so far today, falling back to its latest complete day in the lookback window.

    No feature table is needed. A day's completeness depends on the seven preceding rows, however old they are, so the
    readings are scanned in stages: today's, then recent ones for locations with no pair today, then older ones for
    locations that still lack enough rows.
    """

    def compute_period_means(
        date_filter: Column, locations: DataFrame, join_type: str
    ) -> DataFrame:
        return compute_daily_means_with_aqi(
            FeedPair(
                *(
                    df.where(date_filter).join(locations, "location_id", join_type)
                    for df in readings
                )
            )
        )

    max_lag = max(LAG_STEPS)
    in_lookback = F.col("date") >= get_lookback_start(today)
    scan_start = get_lookback_start(today) - timedelta(days=2 * max_lag)
    today_means = materialize(
        compute_daily_means_with_aqi(readings.where(in_date_range(today, today)))
    )
    past_means = materialize(
        compute_period_means(
            in_date_range(scan_start, today - timedelta(days=1)),
            today_means,
            "left_anti",
        )
    )

    feature_rows = build_row_lag_features(past_means).selectExpr(
        "*", f"row_number() OVER ({LOCATION_DATE_WINDOW}) <= {max_lag} AS is_cut_off"
    )
    candidates = feature_rows.where(
        in_lookback & (all_not_null((LABEL, *FEATURES)) | F.col("is_cut_off"))
    )
    latest_candidates = candidates.groupBy("location_id").agg(
        F.expr("max_by(is_cut_off, date) AS is_cut_off")
    )
    unresolved_locations = materialize(latest_candidates.where("is_cut_off"))
    if not unresolved_locations.isEmpty():
        past_means = past_means.union(
            compute_period_means(
                is_before_day(scan_start), unresolved_locations, "left_semi"
            )
        )
    history = filter_complete_rows(build_row_lag_features(past_means)).where(
        in_lookback
    )
    return estimate_today(
        today_means.union(history.select(*today_means.columns)), today
    )


def forecast(
    inputs: Inputs,
    features: KeyedTable,
    served_model: RegisteredModel | None,
    today: date,
) -> DataFrame:
    """Forecast the next three days for every location with readings today or recent history.

    Returns an empty DataFrame if there is no model.
    """
    return forecast_from_known_days(
        load_known_days(inputs.readings(), features, today), inputs, served_model, today
    )


def forecast_from_known_days(
    known_days: DataFrame,
    inputs: Inputs,
    served_model: RegisteredModel | None,
    today: date,
) -> DataFrame:
    """Produce the same result as `forecast` from the precomputed output of `load_known_days`."""
    if served_model is None:
        return create_empty_df(inputs.spark, _FORECAST_SCHEMA)
    future_inputs = build_future_inputs(newest_fetches(inputs.forecasts()))
    return generate_forecast(
        today, known_days, future_inputs, served_model.model
    ).selectExpr("*", f"{served_model.version}L AS version")


def read_issued_forecast(forecasts: KeyedTable, today: date) -> DataFrame:
    """Read the stored forecast issued on `today`."""
    horizon_rows = forecasts.read(
        today + timedelta(days=1), today + timedelta(days=HORIZONS)
    )
    return horizon_rows.where(f"date_sub(date, horizon) = DATE'{today}'")
