"""Flatten the provider's nested `list` of entries, used by both history responses and forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.calendar import utc_date
from hazecast.functions.missing import finite_or_null_sql
from hazecast.sources.schemas import Feed


def flatten_entries(
    rows: DataFrame, feed: Feed, *keep: str, outer: bool = False
) -> DataFrame:
    """Explode `list` into rows with the `keep` columns, a zero-based `entry_no`, `dt` and the feed's measures.

    If `outer` is true, a null or empty list produces one row with a null `entry_no`.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    entries_df = rows.select(*keep, explode("list").alias("entry_no", "entry"))
    measures = (
        F.expr(finite_or_null_sql(f"entry.{path}")).alias(name)
        for name, path in feed.measure_paths.items()
    )
    return entries_df.select(*keep, "entry_no", "entry.dt", *measures)


def explode_forecast_entries(fetches_df: DataFrame, feed: Feed) -> DataFrame:
    """Explode forecast fetches into one row per entry, with its UTC date. Rows with null fields are kept as is."""
    entries_df = flatten_entries(fetches_df, feed, "forecast_id", "location_id")
    return entries_df.select(
        "forecast_id",
        "entry_no",
        "location_id",
        "dt",
        utc_date().alias("date"),
        *feed.measure_paths,
    )
