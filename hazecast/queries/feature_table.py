"""Feature table lifecycle: initial load, daily increments, repairs and reads."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazecast.columns import DAY_KEY
from hazecast.functions.calendar import is_late, is_before_day
from hazecast.operators.history import with_recency_rank
from hazecast.plans import forecasting
from hazecast.plans.backfill import backfill
from hazecast.plans.daily_features import (
    add_day,
    catch_up,
    load_from_archive,
    load_from_history,
    load_from_readings,
)
from hazecast.plans.rebuild import rebuild_feature_table
from hazecast.plans.repairs import repair_after_uploads, repair_late_readings
from hazecast.queries import TODAY
from hazecast.queries.daily import lag_features
from hazecast.sources.inputs import Inputs
from hazecast.sources.warehouse import Warehouse


def backfill_features(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the feature table from the landed history responses."""
    return backfill(Inputs(spark, folder), Warehouse.scratch(spark)).read()


def backfill_into_existing_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feature table from the archive, then merge the backfilled rows into it."""
    warehouse = Warehouse.scratch(spark)
    warehouse.load_features(
        lag_features(spark, folder), "Daily feature rows from the archive"
    )
    return backfill(Inputs(spark, folder), warehouse, keep_stored=True).read()


def feature_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feature table from the archive."""
    return load_from_archive(
        Inputs(spark, folder).archive(), Warehouse.scratch(spark)
    ).read()


def feature_table_rebuild(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Rebuild the feature table from all sources as version 2, with interpolated particulates and trailing means."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    load_from_archive(inputs.archive(), warehouse, rebalance=False)
    return rebuild_feature_table(inputs, warehouse, version=2, today=today).read()


def daily_feature_increment(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Build the feature table from the live readings, then run the incremental load for yesterday."""
    readings = Inputs(spark, folder).readings()
    warehouse = Warehouse.scratch(spark)
    yesterday = today - timedelta(days=1)
    feature_table = load_from_readings(readings, warehouse, before=yesterday)
    add_day(readings, warehouse, yesterday)
    return feature_table.read()


def daily_catch_up(
    spark: SparkSession, folder: str, today: date = TODAY, missed_days: int = 13
) -> DataFrame:
    """Build the feature table from the live readings, then catch up on the last `missed_days` days."""
    readings = Inputs(spark, folder).readings()
    start_date = today - timedelta(days=missed_days)
    feature_table = load_from_readings(
        readings, Warehouse.scratch(spark), before=start_date
    )
    catch_up(readings, feature_table, start_date, today - timedelta(days=1))
    return feature_table.read()


def late_reading_repair(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return the feature rows upserted to account for late-arriving readings. `is_new` flags inserted rows."""
    readings = Inputs(spark, folder).readings().where(is_before_day(today))
    warehouse = Warehouse.scratch(spark)
    feature_table = load_from_readings(
        readings.where(~is_late()), warehouse, before=today
    )
    upserted_df = repair_late_readings(readings, warehouse)
    return feature_table.read().join(
        upserted_df.selectExpr(*DAY_KEY, "cause = 'inserted' AS is_new"), list(DAY_KEY)
    )


def feature_repair_after_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature rows upserted to account for the daily uploads, each with its `cause`."""
    warehouse = Warehouse.scratch(spark)
    feature_table = warehouse.load_features(
        lag_features(spark, folder), "Daily feature rows from the archive"
    )
    upserted_df = repair_after_uploads(
        Inputs(spark, folder).table("daily_uploads"), warehouse
    )
    return feature_table.read().join(upserted_df, list(DAY_KEY))


def recent_history(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return each location's recent complete feature rows for the dashboard, ranked newest first."""
    feature_table = load_from_history(
        Inputs(spark, folder), Warehouse.scratch(spark), before=today
    )
    return with_recency_rank(forecasting.read_recent_history(feature_table, today))
