"""Data quality checks: feed coverage, and gaps in history, lag features and AQI bands."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import air_index, feed_health, history
from hazecast.queries import TODAY
from hazecast.queries.daily import archived_days, combined_daily_history
from hazecast.sources.inputs import Inputs


def input_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the daily job can produce a row for each location and day, with the reason if it cannot."""
    return feed_health.compute_daily_availability(Inputs(spark, folder).readings())


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's outages as time ranges to refetch."""
    return feed_health.find_outages(Inputs(spark, folder).readings())


def approx_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of locations and readings per feed, by day, by month and overall."""
    return feed_health.estimate_coverage(Inputs(spark, folder).readings())


def history_summary(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Summarize each location's history: its length, its usable rows and whether it extends to yesterday."""
    locations_df = Inputs(spark, folder).table("locations")
    return history.summarize_history(
        locations_df, combined_daily_history(spark, folder), today
    )


def lag_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the row-based lags used in training and the calendar-day lags used in forecasting."""
    return history.compute_lag_mismatches(archived_days(spark, folder))


def band_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often and why each pollutant is silently excluded from the AQI at each location."""
    return air_index.band_coverage(Inputs(spark, folder).archive())
