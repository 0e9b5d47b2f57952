"""Generate and backtest three-day forecasts for all locations at once."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.columns import DAILY_SERIES, DAY_KEY, LABEL
from hazecast.functions.calendar import day_label, fetch_date
from hazecast.functions.statistics import mean_squared_error
from hazecast.models.recursion import (
    DAY_STRUCT_SQL,
    DAYS_BEFORE,
    HORIZONS,
    recursive_forecast,
)
from hazecast.models.scoring import Regressor
from hazecast.operators.evaluation import error_metrics
from hazecast.operators.features import LOCATION_DATE_WINDOW
from hazecast.operators.forecast_feeds import build_future_inputs, newest_fetches
from hazecast.operators.versions import deduplicate_by_key
from hazecast.sources.inputs import FeedPair

_DAY_COLUMNS = (*DAY_KEY, *DAILY_SERIES)
_ORIGIN_KEY = ("location_id", "origin_date")
_IS_NEWEST_SQL = f"lead(date) OVER ({LOCATION_DATE_WINDOW}) IS NULL AS is_newest"


def estimate_today(daily_df: DataFrame, today: date) -> DataFrame:
    """Return each location's latest row, dated `today`. `is_carried` flags rows carried forward from earlier dates."""
    latest_df = daily_df.selectExpr(*_DAY_COLUMNS, _IS_NEWEST_SQL).where("is_newest")
    select_exprs = (
        f"DATE'{today}' AS date",
        *DAILY_SERIES,
        f"date < DATE'{today}' AS is_carried",
    )
    return latest_df.selectExpr("location_id", *select_exprs)


def build_known_days(
    history_df: DataFrame, intraday_df: DataFrame, today: date
) -> DataFrame:
    """Append today's partial means to the earlier history, or carry a location's last row forward if it has none."""
    daily_df = (
        history_df.select(*_DAY_COLUMNS)
        .unionByName(intraday_df.select(*_DAY_COLUMNS))
        .selectExpr("*", _IS_NEWEST_SQL)
    )
    dates_sql = f"IF(is_newest AND date < DATE'{today}', array(date, DATE'{today}'), array(date))"
    return daily_df.selectExpr(
        "location_id", f"explode({dates_sql}) AS date", *DAILY_SERIES
    )


def generate_forecast(
    today: date, known_df: DataFrame, future_df: DataFrame, model: Regressor
) -> DataFrame:
    """Forecast three days for each location with a known row for `today`. Missing inputs affect only that location."""
    origin_sql = f"DATE'{today}'"
    lookback_df = known_df.where(
        f"date BETWEEN {origin_sql} - {DAYS_BEFORE} AND {origin_sql}"
    )
    horizon_inputs_df = future_df.where(
        f"date BETWEEN {origin_sql} + 1 AND {origin_sql} + {HORIZONS}"
    )
    daily_df = lookback_df.select(*_DAY_COLUMNS).unionByName(
        horizon_inputs_df.select(*_DAY_COLUMNS)
    )
    # The two date filters limit each collected list to ten days.
    collected_df = daily_df.groupBy("location_id").agg(
        F.expr(f"collect_list({DAY_STRUCT_SQL}) AS days")
    )
    origins_df = collected_df.where(
        f"array_contains(days.date, {origin_sql})"
    ).withColumn("origin_date", F.expr(origin_sql))
    predictions_df = recursive_forecast(origins_df, model).withColumn(
        "day_label", day_label()
    )
    return predictions_df.select(
        "location_id", "horizon", "date", "day_label", "predicted_aqi", "status"
    )


def build_chart_series(
    known_df: DataFrame, forecast_df: DataFrame, today: date
) -> DataFrame:
    """Union known and forecast AQI into one series, with `kind` 'observed', 'estimated' (today) or 'forecast'."""
    known_aqi_df = known_df.selectExpr(
        *DAY_KEY, f"IF(date < DATE'{today}', 'observed', 'estimated') AS kind", LABEL
    )
    return known_aqi_df.union(
        forecast_df.selectExpr(*DAY_KEY, "'forecast'", "DOUBLE(predicted_aqi)")
    )


def backtest(daily_df: DataFrame, model: Regressor) -> DataFrame:
    """Forecast from every date, using later observations as perfect-foresight inputs. `us_aqi` is the actual value."""
    predictions_df = _with_actuals(
        recursive_forecast(_build_forecast_origins(daily_df), model)
    )
    return predictions_df.select(
        *_ORIGIN_KEY, "horizon", "date", "predicted_aqi", "status", LABEL
    )


def replay_forecasts(
    daily_df: DataFrame, fetches: FeedPair, model: Regressor
) -> DataFrame:
    """Forecast from every observed date using that date's latest provider fetches. `us_aqi` is the actual value."""
    dated_fetches = FeedPair(
        *(df.withColumn("origin_date", fetch_date()) for df in fetches)
    )
    future_df = build_future_inputs(
        newest_fetches(dated_fetches, _ORIGIN_KEY), _ORIGIN_KEY
    )
    horizon_inputs_df = future_df.where(
        f"datediff(date, origin_date) BETWEEN 1 AND {HORIZONS}"
    )
    collected_df = horizon_inputs_df.groupBy(*_ORIGIN_KEY).agg(
        F.expr(f"collect_list({DAY_STRUCT_SQL}) AS expected")
    )
    point_in_time_days = F.expr(
        "concat(filter(days, day -> day.date <= origin_date), expected)"
    )
    origins_df = (
        _build_forecast_origins(daily_df)
        .join(collected_df, list(_ORIGIN_KEY))
        .withColumn("days", point_in_time_days)
        .drop("expected")
    )
    return _with_actuals(recursive_forecast(origins_df, model))


def compute_skill_by_horizon(predictions_df: DataFrame) -> DataFrame:
    """Compute error metrics per horizon for replayed forecasts with actuals, alongside a persistence baseline."""
    valid_df = predictions_df.where(f"status = 'ok' AND {LABEL} IS NOT NULL")
    # Pad with null rows so every horizon appears even with nothing to evaluate. The aggregates ignore them.
    horizons_df = predictions_df.sparkSession.sql(
        f"SELECT explode(sequence(1, {HORIZONS})) AS horizon"
    )
    padded_df = valid_df.unionByName(horizons_df, allowMissingColumns=True)
    persistence_mse = mean_squared_error(LABEL, "origin_aqi").alias("persistence_mse")
    metrics_df = error_metrics(
        padded_df, ["horizon"], persistence_mse, predicted="predicted_aqi"
    )
    return metrics_df.select("horizon", "n", "mae", "mse", "persistence_mse")


def evaluate_issued_forecasts(
    issued_df: DataFrame, observed_df: DataFrame
) -> DataFrame:
    """Compute error metrics for stored forecasts per model version and horizon, keeping only each one's latest run.

    `missing` counts null predictions, `unobserved` counts predictions with no observed AQI, and `n` counts the rest.
    """
    latest_df = deduplicate_by_key(
        issued_df, ["location_id", "issue_date", "horizon"], ["issued_at", "issue_id"]
    )
    dated_df = latest_df.withColumn("date", F.date_add("issue_date", "horizon"))
    joined_df = dated_df.join(
        observed_df.select(*DAY_KEY, LABEL), list(DAY_KEY), "left"
    )
    joined_df = joined_df.withColumn(
        LABEL, F.expr(f"IF(predicted_aqi IS NULL, NULL, {LABEL})")
    )
    count_exprs = (
        F.expr("count(*) AS forecasts"),
        F.expr("count_if(predicted_aqi IS NULL) AS missing"),
    )
    metrics_df = error_metrics(
        joined_df, ["version", "horizon"], *count_exprs, predicted="predicted_aqi"
    )
    unobserved_sql = "forecasts - missing - n AS unobserved"
    return metrics_df.selectExpr(
        "version",
        "horizon",
        "forecasts",
        "missing",
        unobserved_sql,
        "n",
        "bias",
        "mae",
        "mse",
        "r2",
    )


def _build_forecast_origins(daily_df: DataFrame) -> DataFrame:
    """Build one forecast origin per daily row, with the surrounding observations and a date-to-AQI map."""
    window = f"{LOCATION_DATE_WINDOW} RANGE BETWEEN {DAYS_BEFORE} PRECEDING AND {HORIZONS} FOLLOWING"
    origins_df = daily_df.selectExpr(
        "location_id",
        "date AS origin_date",
        f"collect_list({DAY_STRUCT_SQL}) OVER ({window}) AS days",
    )
    return origins_df.selectExpr(
        "*", f"map_from_arrays(days.date, days.{LABEL}) AS observed"
    )


def _with_actuals(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.selectExpr(
        "* EXCEPT (observed)",
        f"observed[date] AS {LABEL}",
        "observed[origin_date] AS origin_aqi",
    )
