"""Apply corrections to stored tables from operator uploads and readings that arrived after their day had closed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.columns import DAILY_SERIES, DAY_KEY
from hazecast.functions.calendar import is_late, in_epoch_ranges, utc_date
from hazecast.operators.air_index import with_us_aqi
from hazecast.operators.features import (
    get_months_to_repair,
    recompute_affected_features,
)
from hazecast.operators.pairing import compute_means_from_totals, second_totals
from hazecast.operators.time_spans import get_day_spans
from hazecast.sources.inputs import FeedPair
from hazecast.sources.tables import KeyedTable
from hazecast.sources.uploads import (
    select_invalid_lines,
    parse_upload_lines,
    deduplicate_uploaded_days,
)
from hazecast.sources.warehouse import Warehouse
from hazecast.workspace import materialize


def validate_uploads(uploads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse uploaded files once, quarantine the invalid lines, and return all parsed lines."""
    lines = materialize(
        parse_upload_lines(uploads).withColumn(
            "line", F.expr("IF(is_valid, NULL, line)")
        )
    )
    warehouse.quarantined_lines.upsert(select_invalid_lines(lines))
    return lines


def store_archive(archive: DataFrame, warehouse: Warehouse) -> None:
    """Create or replace the stored archive, without any uploads."""
    warehouse.daily_archive.replace(archive.selectExpr("*", "NULL AS upload_id"))


def merge_uploads(uploads: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the uploaded days into the stored archive."""
    warehouse.daily_archive.upsert(
        deduplicate_uploaded_days(validate_uploads(uploads, warehouse))
    )


def repair_after_uploads(uploads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply the uploaded days to the feature table. Returns the keys written, with their `cause`."""
    return repair_features(
        warehouse.features,
        deduplicate_uploaded_days(validate_uploads(uploads, warehouse)),
    )


def repair_late_readings(
    readings: FeedPair, warehouse: Warehouse, arrived_since: datetime | None = None
) -> DataFrame:
    """Reprocess days with a paired late reading, and days that a stream closed before processing an on-time reading.

    Returns the keys written, with their `cause`. Use `arrived_since` to skip data covered by an earlier repair.
    """
    return repair_features(
        warehouse.features,
        recompute_affected_days(readings, warehouse.stragglers.read(), arrived_since),
    )


def recompute_affected_days(
    readings: FeedPair, stragglers: DataFrame, arrived_since: datetime | None
) -> DataFrame:
    """Recompute the daily means affected by late readings or by readings a stream missed (`stragglers`).

    Measure columns are read only for the time spans covering those days.
    """
    is_late_arrival = is_late()
    stacked_readings = readings.stacked()
    if arrived_since:
        is_late_arrival &= F.col("fetched_at") >= arrived_since
        stragglers = stragglers.where(F.col("noticed_at") >= arrived_since)
    late_keys = stacked_readings.where(is_late_arrival).select(
        "location_id", utc_date().alias("date")
    )
    candidate_keys = materialize(
        late_keys.union(stragglers.select(*DAY_KEY)).distinct().toDF("suspect", "day")
    )
    pruned_readings = stacked_readings.where(
        in_epoch_ranges(get_day_spans(candidate_keys, "day"))
    )
    totals = second_totals(
        pruned_readings, F.bool_or(is_late_arrival).alias("has_news")
    )
    # If the materialized candidate keys are small enough to broadcast, Spark pushes this join below the first shuffle.
    # Otherwise the totals are already partitioned by location and date, so only the candidate keys are shuffled.
    join_condition = F.expr("location_id = suspect AND date = day")
    daily_means = compute_means_from_totals(
        totals.join(candidate_keys, join_condition, "left_semi"),
        F.expr("bool_or(has_news) AS is_touched"),
    )
    return daily_means.join(stragglers, list(DAY_KEY), "left").where(
        "is_touched OR noticed_at IS NOT NULL"
    )


def repair_features(features: KeyedTable, corrected_means: DataFrame) -> DataFrame:
    """Upsert corrected days and the rows whose lags depend on them. Returns the keys written, with their `cause`."""
    corrected_days = materialize(
        with_us_aqi(corrected_means).select(*DAY_KEY, *DAILY_SERIES)
    )
    existing_rows = features.read_months(
        get_months_to_repair(features.read(), corrected_days)
    )
    updated_rows = materialize(
        recompute_affected_features(existing_rows, corrected_days)
    )
    features.upsert(updated_rows)
    return updated_rows.select(*DAY_KEY, "cause")
