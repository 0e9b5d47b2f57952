"""Completeness and latency metrics for the two live feeds. Each operator pre-aggregates before shuffling."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.columns import DAY_KEY
from hazecast.functions.calendar import HOUR_SECONDS, day_start, is_late, utc_date
from hazecast.operators.features import LOCATION_DATE_WINDOW
from hazecast.operators.pairing import IS_PAIRED, second_totals
from hazecast.sources.inputs import FeedPair

_COUNT_COLUMNS = ("weather_rows", "pollution_rows", "matched_times")
_STATUS_SQL = """CASE WHEN weather_rows = 0 AND pollution_rows = 0 THEN 'no_data'
                  WHEN weather_rows = 0 THEN 'no_weather'
                  WHEN pollution_rows = 0 THEN 'no_pollution'
                  WHEN matched_times = 0 THEN 'no_match'
                  ELSE 'ok' END AS status"""

_HOURS_PER_BITMAP = 64
# 2^14 registers give a standard error of 0.8% at 8 KB per sketch.
_HLL_LG_CONFIG_K = 14


def compute_daily_availability(readings: FeedPair) -> DataFrame:
    """Report whether a daily row can be built for each date between a location's first and last reading."""
    next_date_sql = f"coalesce(lead(date) OVER ({LOCATION_DATE_WINDOW}), date + 1)"
    date_ranges_df = _count_daily_readings(readings).selectExpr(
        "location_id", "date AS seen", *_COUNT_COLUMNS, f"{next_date_sql} - 1 AS until"
    )
    date_spine_df = date_ranges_df.selectExpr(
        "*", "explode(sequence(seen, until)) AS date"
    )
    counts_df = date_spine_df.selectExpr(
        *DAY_KEY, *(f"IF(date = seen, {name}, 0) AS {name}" for name in _COUNT_COLUMNS)
    )
    return counts_df.selectExpr("*", _STATUS_SQL)


def skipped_locations(
    readings: FeedPair, expected_locations_df: DataFrame, processing_date: date
) -> DataFrame:
    """Return locations whose readings for one day yield no daily row, and why. Includes expected ones with no data."""
    zero_counts_df = expected_locations_df.selectExpr(
        "location_id",
        f"DATE'{processing_date}' AS date",
        *(f"0L AS {name}" for name in _COUNT_COLUMNS),
    )
    combined_df = _count_daily_readings(readings).unionByName(zero_counts_df)
    counts_df = combined_df.groupBy(*DAY_KEY).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS)
    )
    return counts_df.selectExpr("*", _STATUS_SQL).where("status != 'ok'")


def find_outages(readings: FeedPair) -> DataFrame:
    """Find ranges of clock hours with no readings, between the first and last reading per feed and location.

    Hours with data are aggregated into bitmaps. Only the first and last hour of each contiguous run enter the window.
    """
    hours_df = readings.stacked().selectExpr(
        "feed", "location_id", f"floor(dt / {HOUR_SECONDS}) AS hour"
    )
    bit_offset_sql = f"pmod(hour, {_HOURS_PER_BITMAP})"
    bitmaps_df = hours_df.groupBy(
        "feed", "location_id", F.expr(f"hour - {bit_offset_sql} AS first_hour")
    ).agg(F.expr(f"bit_or(shiftleft(1L, INT({bit_offset_sql}))) AS bitmap"))
    boundaries_df = (
        bitmaps_df.selectExpr(
            "*", "bitmap & ~(bitmap << 1) AS starts", "bitmap & ~(bitmap >>> 1) AS ends"
        )
        .selectExpr("*", f"explode(sequence(0, {_HOURS_PER_BITMAP - 1})) AS bit")
        .where("bit_get(starts | ends, bit) = 1")
        .selectExpr(
            "feed",
            "location_id",
            "first_hour + bit AS hour",
            "bit_get(starts, bit) = 1 AS is_start",
        )
    )
    lagged_df = boundaries_df.selectExpr(
        "*",
        "lag(hour) OVER (PARTITION BY feed, location_id ORDER BY hour) + 1 AS expected",
    )
    return lagged_df.where("is_start AND hour > expected").selectExpr(
        "feed",
        "location_id",
        f"expected * {HOUR_SECONDS} AS range_start",
        f"hour * {HOUR_SECONDS} - 1 AS range_end",
        "hour - expected AS missing_hours",
    )


def compute_delivery_totals(readings: FeedPair) -> DataFrame:
    """Compute total and late counts, maximum delay and latest event time per feed and location (batch or streaming)."""
    by_feed_location = readings.stacked().groupBy("feed", "location_id")
    return by_feed_location.agg(
        F.expr("count(*) AS readings"),
        F.count_if(is_late()).alias("late_readings"),
        F.expr("max(unix_seconds(fetched_at) - dt) AS max_delay_seconds"),
        F.expr("max(dt) AS last_dt"),
    )


def with_staleness_flag(totals_df: DataFrame, today: date) -> DataFrame:
    """Add `is_silent` to the delivery totals, true when the latest reading is from before `today`."""
    return totals_df.withColumn("is_silent", F.col("last_dt") < day_start(today))


def estimate_coverage(readings: FeedPair) -> DataFrame:
    """Count rows and estimate distinct locations and readings per feed and period (day, month and 'all').

    Readings are added to daily HyperLogLog sketches only. Monthly and overall estimates are unions of those sketches.
    """
    by_feed_date = readings.stacked().groupBy("feed", utc_date().alias("date"))
    sketches_df = by_feed_date.agg(
        F.expr("count(*) AS delivered_rows"),
        F.expr(f"hll_sketch_agg(location_id, {_HLL_LG_CONFIG_K}) AS locations"),
        F.expr(
            f"hll_sketch_agg(xxhash64(location_id, dt), {_HLL_LG_CONFIG_K}) AS readings"
        ),
    )
    periods_df = sketches_df.selectExpr(
        "*", "explode(array(STRING(date), left(STRING(date), 7), 'all')) AS period"
    )
    return periods_df.groupBy("feed", "period").agg(
        F.expr("sum(delivered_rows) AS delivered_rows"),
        _estimate_distinct_count("locations").alias("distinct_locations"),
        _estimate_distinct_count("readings").alias("distinct_readings"),
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    # An unmerged sketch's estimate depends on row order. A union with itself makes the estimate order-independent.
    merged_sketch = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch))


def _count_daily_readings(readings: FeedPair) -> DataFrame:
    """Count each feed's rows and the matched timestamps per location and date with data. Reads no measure columns."""
    by_location_date = second_totals(readings.stacked()).groupBy(
        "location_id", utc_date().alias("date")
    )
    return by_location_date.agg(
        F.expr("sum(weather_rows) AS weather_rows"),
        F.expr("sum(pollution_rows) AS pollution_rows"),
        F.expr(f"count_if({IS_PAIRED}) AS matched_times"),
    )
