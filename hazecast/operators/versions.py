"""Deduplicate rows by keeping one version per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.columns import READING_KEY


def deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `order_by` values for each key, comparing the columns in order.

    Uses an aggregate instead of a ranking window, so each task shuffles only one candidate per key.
    """
    value_columns_sql = ", ".join(
        column for column in df.columns if column not in key_columns
    )
    top_row = F.expr(
        f"max_by(struct({value_columns_sql}), struct({', '.join(order_by)})) AS winner"
    )
    output_columns = (
        column if column in key_columns else f"winner.{column}" for column in df.columns
    )
    return df.groupBy(*key_columns).agg(top_row).selectExpr(*output_columns)


def deduplicate_readings(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep the most recently fetched reading per location and second, breaking ties by the greatest measure values.

    `deliveries` counts how many times the key was received.
    """
    latest_reading = F.expr(f"max(struct(fetched_at, {', '.join(measures)})) AS newest")
    deduplicated = readings.groupBy(*READING_KEY).agg(
        latest_reading, F.expr("count(*) AS deliveries")
    )
    return deduplicated.selectExpr(
        *READING_KEY, *(f"newest.{measure}" for measure in measures), "deliveries"
    )
