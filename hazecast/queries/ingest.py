"""Ingestion and export queries: history responses, forecast fetches, CSV files and duplicate readings."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.columns import POLLUTION_MEASURES
from hazecast.operators.features import filter_complete_rows
from hazecast.operators.pairing import compute_daily_measures, join_readings
from hazecast.operators.requests import build_backfill_requests, find_pending_requests
from hazecast.operators.versions import deduplicate_readings
from hazecast.plans.repairs import merge_uploads, validate_uploads, store_archive
from hazecast.queries.daily import lag_features
from hazecast.sources import responses
from hazecast.sources.entries import explode_forecast_entries
from hazecast.sources.inputs import Inputs
from hazecast.sources.schemas import POLLUTION, WEATHER, Feed
from hazecast.sources.uploads import select_valid_days
from hazecast.sources.warehouse import Warehouse
from hazecast.workspace import materialize


def weather_history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten usable weather responses to one reading per entry and quarantine the rest."""
    return _history_scan(spark, folder, WEATHER)


def pollution_history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten usable pollution responses to one reading per entry and quarantine the rest."""
    return _history_scan(spark, folder, POLLUTION)


def weather_forecast_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Explode all fetched weather forecasts into one dated row per entry."""
    return explode_forecast_entries(
        Inputs(spark, folder).table("weather_forecasts"), WEATHER
    )


def pollution_forecast_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Explode all fetched pollution forecasts into one dated row per entry."""
    return explode_forecast_entries(
        Inputs(spark, folder).table("pollution_forecasts"), POLLUTION
    )


def response_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every history response from both feeds and quarantine the failed and malformed ones."""
    validated_df = materialize(
        Inputs(spark, folder).responses().each(responses.judge_responses).stacked()
    )
    Warehouse.scratch(spark).quarantined_responses.upsert(
        responses.filter_unusable_responses(validated_df)
    )
    return validated_df.select(
        "feed", "response_id", "location_id", "verdict", "entries", "incomplete_entries"
    )


def backfill_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Build the requests that cover each location's backfill range."""
    return build_backfill_requests(Inputs(spark, folder).table("locations"))


def backfill_resume_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending requests of an interrupted or failing backfill."""
    parsed_responses = Inputs(spark, folder).responses().each(responses.parse_responses)
    return find_pending_requests(backfill_windows(spark, folder), parsed_responses)


def hourly_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the joined live weather and pollution readings to CSV and read them back."""
    export = Warehouse.scratch(spark).hourly_csv
    export.write(join_readings(Inputs(spark, folder).readings()))
    return export.read()


def daily_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the daily means of the live readings to CSV and read them back."""
    export = Warehouse.scratch(spark).daily_csv
    export.write(compute_daily_measures(Inputs(spark, folder).readings()))
    return export.read()


def feature_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the archive's complete feature rows to CSV for external training and read them back."""
    export = Warehouse.scratch(spark).feature_csv
    export.write(filter_complete_rows(lag_features(spark, folder)))
    return export.read()


def daily_csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid lines of all uploaded files into typed daily rows and quarantine the rest."""
    lines_df = validate_uploads(
        Inputs(spark, folder).table("daily_uploads"), Warehouse.scratch(spark)
    )
    return select_valid_days(lines_df).drop("uploaded_at")


def daily_archive_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the daily uploads into the stored archive and return the updated table."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    store_archive(inputs.archive(), warehouse)
    merge_uploads(inputs.table("daily_uploads"), warehouse)
    return warehouse.daily_archive.read()


def latest_readings_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate resent and revised pollution readings to one per location and second, and return the stored table."""
    table = Warehouse.scratch(spark).pollution_readings
    table.replace(
        deduplicate_readings(
            Inputs(spark, folder).table("pollution_hourly"), POLLUTION_MEASURES
        )
    )
    return table.read()


def _history_scan(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    unpacked_df = materialize(
        responses.unpack_responses(
            Inputs(spark, folder).table(f"{feed.name}_responses"), feed
        )
    )
    unusable_df = responses.filter_unusable_responses(unpacked_df).selectExpr(
        "*", f"'{feed.name}' AS feed"
    )
    Warehouse.scratch(spark).quarantined_responses.upsert(unusable_df)
    return responses.readings(unpacked_df, feed)
