"""Parse operator-uploaded CSV files of daily means, line by line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.columns import DAY_KEY, MEASURES
from hazecast.functions.missing import nan_as_null
from hazecast.operators.versions import deduplicate_by_key

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?: {_HOUR_MINUTE_PATTERN}:[0-5]\d(?:[+-]{_HOUR_MINUTE_PATTERN})?)?"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
# The required line format. Spark's CSV reader is too lenient: it accepts '1d', 'Inf' and '2026-1-5'.
_LINE_PATTERN = rf"\A *+{_TIMESTAMP_PATTERN} *+(?:, *+(?:{_NUMBER_PATTERN}|NaN)? *+){{{len(MEASURES)}}}\z"

_MINUTES_PER_DAY = 24 * 60


def parse_upload_lines(uploads_df: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into a row with `line_no`, `line`, typed fields and `is_valid`."""
    upload_cols = ("upload_id", "location_id", "uploaded_at")
    lines_df = uploads_df.select(
        *upload_cols,
        F.posexplode(F.split("csv_text", r"\r?\n")).alias("position", "line"),
    )
    fields = F.when(F.col("line").rlike(_LINE_PATTERN), F.split("line", ","))
    # Use explode so `fields` is evaluated once. Spark would inline a plain column expression into downstream filters.
    split_df = lines_df.where("position > 0 AND line != ''").select(
        "*", F.explode(F.array(fields)).alias("fields")
    )
    measure_cols = (
        nan_as_null(f"try_cast(fields[{i}] AS DOUBLE)", name)
        for i, name in enumerate(MEASURES, start=1)
    )
    typed_df = split_df.select(
        *upload_cols,
        F.expr("position + 1 AS line_no"),
        "line",
        F.expr(f"{_utc_date_sql('trim(fields[0])')} AS date"),
        *measure_cols,
    )
    max_abs_sql = f"greatest(0D, {', '.join(f'abs({name})' for name in MEASURES)})"
    return typed_df.withColumn(
        "is_valid", F.expr(f"date IS NOT NULL AND {max_abs_sql} < DOUBLE('Infinity')")
    )


def select_valid_days(lines_df: DataFrame) -> DataFrame:
    """Return the valid lines as daily rows, without deduplicating dates."""
    return lines_df.where("is_valid").select(
        "upload_id", "line_no", *DAY_KEY, *MEASURES, "uploaded_at"
    )


def select_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine, with their raw text."""
    return lines_df.where("NOT is_valid").select(
        "upload_id", "line_no", "location_id", "line"
    )


def deduplicate_uploaded_days(lines_df: DataFrame) -> DataFrame:
    """Deduplicate by location and date, keeping the last valid line of the latest upload."""
    latest_df = deduplicate_by_key(
        select_valid_days(lines_df), DAY_KEY, ["uploaded_at", "upload_id", "line_no"]
    )
    return latest_df.select(*DAY_KEY, *MEASURES, "upload_id")


def _utc_date_sql(timestamp_sql: str) -> str:
    """Build SQL that converts a 'YYYY-MM-DD[ HH:MM:SS[+HH:MM]]' string to a UTC date, or null if the date is invalid."""

    def minutes_sql(start: int) -> str:
        hours, minutes = (
            f"INT(concat('0', substr({timestamp_sql}, {pos}, 2)))"
            for pos in (start, start + 3)
        )
        return f"({hours} * 60 + {minutes})"

    utc_minutes = f"{minutes_sql(12)} - IF(substr({timestamp_sql}, 20, 1) = '-', -1, 1) * {minutes_sql(21)}"
    return f"date_add(try_cast(left({timestamp_sql}, 10) AS DATE), INT(floor(({utc_minutes}) / {_MINUTES_PER_DAY})))"
