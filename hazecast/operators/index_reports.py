"""Daily AQI reports. Inputs have `location_id`, `date`, `us_aqi` and `main_pollutant`, one row per location and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.air_index import TOLERANCE
from hazecast.operators.features import LOCATION_DATE_WINDOW

# Midway between the upper bound of the third AQI band (150) and the lower bound of the fourth (151).
UNHEALTHY_AQI_THRESHOLD = 150.5

_PEAK_DATE_SQL = f"IF(peak - us_aqi <= {TOLERANCE}D, date, NULL)"


def aggregate_monthly_aqi(daily_aqi: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum daily AQI and the earliest peak date per location and month."""
    with_month = daily_aqi.selectExpr(
        "location_id", "date", "us_aqi", "trunc(date, 'month') AS month_start"
    )
    with_peak = with_month.selectExpr(
        "*", "max(us_aqi) OVER (PARTITION BY location_id, month_start) AS peak"
    )
    return with_peak.groupBy("location_id", "month_start").agg(
        F.expr("count(*) AS day_rows"),
        F.expr("count(us_aqi) AS indexed_days"),
        F.expr("avg(us_aqi) AS mean_aqi"),
        F.expr("min(us_aqi) AS min_aqi"),
        F.expr("max(us_aqi) AS max_aqi"),
        F.expr(f"min({_PEAK_DATE_SQL}) AS peak_date"),
    )


def find_exceedance_episodes(
    daily_aqi: DataFrame, threshold: float = UNHEALTHY_AQI_THRESHOLD
) -> DataFrame:
    """Find each location's runs of consecutive calendar days with an AQI above `threshold`."""
    exceedances = daily_aqi.where(F.col("us_aqi") > threshold)
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    runs = exceedances.selectExpr(
        "*", f"unix_date(date) - row_number() OVER ({LOCATION_DATE_WINDOW}) AS run"
    )
    with_peak = runs.selectExpr(
        "*", "max(us_aqi) OVER (PARTITION BY location_id, run) AS peak"
    )
    episodes = with_peak.groupBy("location_id", "run").agg(
        F.expr("min(date) AS start_date"),
        F.expr("max(date) AS end_date"),
        F.expr("count(*) AS episode_days"),
        F.expr("avg(us_aqi) AS mean_aqi"),
        F.expr("max(us_aqi) AS peak_aqi"),
        F.expr(f"min({_PEAK_DATE_SQL}) AS peak_date"),
        F.expr(f"min_by(main_pollutant, {_PEAK_DATE_SQL}) AS main_pollutant"),
    )
    return episodes.drop("run")


def rank_worst_locations(
    daily_aqi: DataFrame, locations: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top `places` locations by AQI for each day, with their names.

    Spark also applies the rank limit before the shuffle, so each task emits at most `places` rows per date.
    """
    window_spec = "PARTITION BY date ORDER BY round(us_aqi, 6) DESC, location_id"
    ranked = daily_aqi.where("us_aqi IS NOT NULL").selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS place"
    )
    top_locations = ranked.where(f"place <= {places}").join(
        locations.select("location_id", "name"), "location_id", "left"
    )
    return top_locations.select(
        "date", "place", "location_id", "name", "us_aqi", "main_pollutant"
    )
