"""Build and profile each location's daily history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.columns import DAILY_SERIES, DAY_KEY, FEATURES, LABEL, LAG_STEPS, MEASURES
from hazecast.functions.calendar import utc_date
from hazecast.functions.missing import all_not_null
from hazecast.operators.air_index import with_us_aqi
from hazecast.operators.features import (
    LOCATION_DATE_WINDOW,
    calendar_lag_sql,
    merge_daily_series,
    build_row_lag_features,
)
from hazecast.operators.pairing import compute_daily_measures
from hazecast.session import tasks_for
from hazecast.sources.inputs import FeedPair

# Target number of daily rows per task when sorting a long history.
DAYS_PER_TASK = 250_000


def build_combined_history(archive: DataFrame, readings: FeedPair) -> DataFrame:
    """Build feature rows over merged archived and live days, tagged by `source`. The archive takes precedence."""
    days = merge_daily_series(
        compute_daily_measures(readings),
        archive,
        MEASURES,
        _estimate_history_partitions(readings, archive),
    )
    days_with_source = days.selectExpr(
        *DAY_KEY, *MEASURES, "IF(is_overlaid, 'archive', 'hourly') AS source"
    )
    return build_row_lag_features(with_us_aqi(days_with_source))


def build_live_history(days: DataFrame, readings: FeedPair) -> DataFrame:
    """Build feature rows from the live `days` only. The keys in `readings` determine the partition count."""
    num_partitions = _estimate_history_partitions(readings)
    return build_row_lag_features(
        days.repartition(num_partitions, "location_id") if num_partitions else days
    )


def _estimate_history_partitions(
    readings: FeedPair, archive: DataFrame | None = None
) -> int | None:
    """Estimate the partition count for the live and archived days, or return None if they fit in one partition.

    Every live day has weather readings, so only that feed's keys are scanned.
    """
    keys = readings.weather.select("location_id", utc_date().alias("date"))
    if archive is not None:
        keys = keys.union(archive.select(*DAY_KEY))
    num_partitions = tasks_for(
        keys.agg(F.approx_count_distinct(F.xxhash64(*DAY_KEY))).first()[0],
        DAYS_PER_TASK,
    )
    return (
        max(num_partitions, keys.sparkSession.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


def summarize_history(
    locations: DataFrame, features: DataFrame, today: date
) -> DataFrame:
    """Summarize the length and completeness of each listed location's history before today."""
    is_complete = all_not_null((LABEL, *FEATURES))
    history = features.where(f"date < DATE'{today}'")
    location_stats = history.groupBy("location_id").agg(
        F.expr("count(*) AS day_rows"),
        F.count_if(is_complete).alias("complete_rows"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
        F.max(F.when(is_complete, F.col("date"))).alias("last_complete_date"),
    )
    return locations.join(location_stats, "location_id", "left").selectExpr(
        "location_id",
        "coalesce(day_rows, 0) AS day_rows",
        "coalesce(complete_rows, 0) AS complete_rows",
        "first_date",
        "last_date",
        "last_complete_date",
        "coalesce(datediff(last_date, first_date) + 1 - day_rows, 0) AS missing_days",
        f"last_date <=> DATE'{today}' - 1 AS is_current",
    )


def with_recency_rank(days: DataFrame) -> DataFrame:
    """Add `recency`, which numbers a location's rows from 1, newest first."""
    return days.selectExpr(
        "*", f"row_number() OVER ({LOCATION_DATE_WINDOW} DESC) AS recency"
    )


def get_series_head_and_tail(days: DataFrame, rows: int = 5) -> DataFrame:
    """Return each location's first and last `rows` days, with a zero-based `row_no`, `total_rows` and the AQI."""
    numbered = days.selectExpr(
        "*",
        f"BIGINT(row_number() OVER ({LOCATION_DATE_WINDOW})) - 1 AS row_no",
        f"count(*) OVER ({LOCATION_DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total_rows",
    )
    head_and_tail = numbered.where(f"row_no < {rows} OR row_no >= total_rows - {rows}")
    return with_us_aqi(head_and_tail).select(
        *DAY_KEY, "row_no", "total_rows", *DAILY_SERIES
    )


def compute_lag_mismatches(days: DataFrame) -> DataFrame:
    """Count mismatches between row-based and calendar lags per location and lag, with the mean absolute AQI difference."""
    comparisons = (
        f"""named_struct(
            'lag', {lag},
            'age', datediff(date, lag(date, {lag}) OVER ({LOCATION_DATE_WINDOW})),
            'is_absent', {calendar_lag_sql("date", lag)} IS NULL,
            'difference', lag({LABEL}, {lag}) OVER ({LOCATION_DATE_WINDOW}) - {calendar_lag_sql(LABEL, lag)})"""
        for lag in LAG_STEPS
    )
    wide = days.selectExpr(
        "location_id", f"array({', '.join(comparisons)}) AS comparisons"
    )
    by_lag = wide.selectExpr("location_id", "inline(comparisons)").groupBy(
        "location_id", "lag"
    )
    return by_lag.agg(
        F.expr("count(age) AS compared_rows"),
        F.expr("count_if(age != lag) AS shifted_rows"),
        F.expr("count_if(age IS NOT NULL AND is_absent) AS absent_rows"),
        F.expr("avg(abs(difference)) FILTER (WHERE age != lag) AS mean_abs_difference"),
    )
