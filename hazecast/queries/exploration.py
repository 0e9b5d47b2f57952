"""Exploratory queries for the charts: correlations, distributions and AQI trends."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import correlations, history, index_reports, quantiles
from hazecast.queries.daily import archived_days, chronological_split, daily_us_aqi
from hazecast.sources.inputs import Inputs


def series_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last five archived days for each location."""
    return history.get_series_head_and_tail(Inputs(spark, folder).archive())


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the daily series, pooled across all locations."""
    return correlations.correlation_matrix(archived_days(spark, folder))


def target_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each location's daily series by their correlation with the AQI."""
    return correlations.label_correlations(archived_days(spark, folder))


def autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each location's AQI autocorrelation up to lag 14, to guide lag feature selection."""
    return correlations.autocorrelation(archived_days(spark, folder))


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feature's relationship to the label and its drift between the training and holdout sets."""
    return correlations.feature_profile(chronological_split(spark, folder))


def monthly_aqi_series(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the daily AQI to one row per location and month."""
    return index_reports.aggregate_monthly_aqi(daily_us_aqi(spark, folder))


def pollution_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each location's runs of consecutive days with an AQI in the fourth band (Unhealthy) or higher."""
    return index_reports.find_exceedance_episodes(daily_us_aqi(spark, folder))


def worst_locations_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten locations with the highest AQI on each day."""
    return index_reports.rank_worst_locations(
        daily_us_aqi(spark, folder), Inputs(spark, folder).table("locations")
    )


def approx_pollutant_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each location's median, p95 and p99 concentrations over all its live readings."""
    return quantiles.compute_concentration_quantiles(
        Inputs(spark, folder).table("pollution_hourly")
    )


def approx_monthly_aqi_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily AQI quantiles across all locations, by month, by year and overall."""
    return quantiles.compute_aqi_quantiles(archived_days(spark, folder))
