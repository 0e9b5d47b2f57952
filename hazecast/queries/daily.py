"""Queries for daily means, AQI, lag features, imputation and the train/holdout split."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.columns import DAY_KEY, PARTICULATES, POLLUTION_MEASURES, TRAILING_MEANS
from hazecast.operators import air_index, features, filling, history, pairing
from hazecast.operators.versions import deduplicate_readings
from hazecast.sources.inputs import Inputs


def archived_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived daily means with their AQI: the twelve series used for exploratory analysis."""
    return air_index.with_us_aqi(Inputs(spark, folder).archive())


def daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the means of the paired live readings and the AQI of those means, per location and UTC day."""
    return pairing.compute_daily_means_with_aqi(Inputs(spark, folder).readings())


def pollutant_sub_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the AQI band and sub-index of each of the six pollutants for every archived day."""
    return air_index.sub_indexes(Inputs(spark, folder).archive())


def daily_us_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the AQI and main pollutant for every archived day."""
    return air_index.daily_index(Inputs(spark, folder).archive())


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build a feature row for every archived day, using row-based lags."""
    return features.build_row_lag_features(archived_days(spark, folder))


def calendar_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Build a feature row for every archived day, using calendar-day lags."""
    return features.build_calendar_lag_features(archived_days(spark, folder))


def trailing_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean PM2.5 and temperature over the seven rows preceding each archived day."""
    return features.with_trailing_means(Inputs(spark, folder).archive()).select(
        *DAY_KEY, *TRAILING_MEANS
    )


def mask_and_interpolate(spark: SparkSession, folder: str) -> DataFrame:
    """Null out archived particulate values on days marked as faulty, then interpolate all gaps."""
    inputs = Inputs(spark, folder)
    masked = filling.mask_days(
        inputs.archive(), inputs.table("masked_days"), PARTICULATES
    )
    return filling.interpolate_days(
        masked.select(*DAY_KEY, "is_masked", *PARTICULATES), PARTICULATES
    )


def fill_pollution_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the pollution readings, then forward-fill and backward-fill missing values, in that order."""
    deduplicated = deduplicate_readings(
        Inputs(spark, folder).table("pollution_hourly"), POLLUTION_MEASURES
    )
    return filling.fill_reading_nulls(deduplicated, POLLUTION_MEASURES)


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive's complete feature rows, with each location's latest 20% marked as holdout."""
    return features.split_chronologically(lag_features(spark, folder))


def combined_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build feature rows over each location's archived and live days, with lags spanning both sources."""
    inputs = Inputs(spark, folder)
    return history.build_combined_history(inputs.archive(), inputs.readings())
