"""Convert the provider's weather and pollution forecasts into daily model inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.columns import DAY_KEY, LABEL, MEASURES
from hazecast.functions.calendar import fetch_date, utc_date
from hazecast.functions.missing import nan_as_null
from hazecast.models.recursion import HORIZONS
from hazecast.operators.evaluation import error_metrics
from hazecast.operators.filling import fill_daily_nulls
from hazecast.sources.entries import flatten_entries
from hazecast.sources.inputs import FeedPair
from hazecast.sources.schemas import FEEDS, Feed


def newest_fetches(
    fetches: FeedPair, key_cols: Sequence[str] = ("location_id",)
) -> DataFrame:
    """Return each feed's latest fetch per key as the `weather` and `pollution` structs (batch or streaming).

    Ties are broken by the highest `forecast_id`. Keys present in only one feed are dropped. Each task shuffles one
    fetch per key and feed, regardless of how often a location is fetched.
    """
    fetch_structs = fetches.each(
        lambda df, feed: df.selectExpr(
            *key_cols, f"struct(fetched_at, forecast_id, list) {feed.name}"
        )
    )
    latest_df = (
        fetch_structs.stacked()
        .groupBy(*key_cols)
        .agg(*(F.max(feed.name).alias(feed.name) for feed in FEEDS))
    )
    return latest_df.where("weather IS NOT NULL AND pollution IS NOT NULL")


def build_future_inputs(
    latest_df: DataFrame, key_cols: Sequence[str] = ("location_id",)
) -> DataFrame:
    """Compute gap-filled daily means from `newest_fetches` for dates covered by both feeds, with a null `us_aqi`.

    Feeds are averaged independently because their timestamps may differ. The partitioning of `latest_df` is reused.
    """
    entries_df = latest_df.selectExpr(
        *key_cols, f"inline(concat({', '.join(map(_normalized_entries_sql, FEEDS))}))"
    )
    dated_df = entries_df.where("dt IS NOT NULL").select(
        *key_cols, utc_date().alias("date"), "feed", *map(nan_as_null, MEASURES)
    )
    daily_df = dated_df.groupBy(*key_cols, "date").agg(
        *(F.expr(f"avg({name}) AS {name}") for name in MEASURES),
        F.expr("bool_or(feed = 'weather') AND bool_or(feed = 'pollution') AS in_both"),
    )
    filled_df = fill_daily_nulls(daily_df.where("in_both"), MEASURES, key_cols)
    return filled_df.selectExpr(
        *key_cols, "date", *MEASURES, f"CAST(NULL AS DOUBLE) AS {LABEL}"
    )


def compute_daily_means_by_fetch(fetches: FeedPair) -> DataFrame:
    """Compute daily means per fetch, with `lead_days` from the fetch date. The other feed's measures are null."""
    entries_df = fetches.each(
        flatten_entries, "forecast_id", "location_id", "fetched_at"
    ).stacked()
    dated_df = entries_df.where("dt IS NOT NULL").withColumns(
        {"date": utc_date(), "lead_days": F.datediff(utc_date(), fetch_date())}
    )
    return dated_df.groupBy("feed", "forecast_id", *DAY_KEY, "lead_days").agg(
        F.expr("count(*) AS entries"),
        *(F.expr(f"avg({name}) AS {name}") for name in MEASURES),
    )


def compute_feed_accuracy(fetches: FeedPair, observed_df: DataFrame) -> DataFrame:
    """Compute error metrics for forecast daily means against observed values, per measure and lead time."""
    forecast_df = compute_daily_means_by_fetch(fetches).where(
        f"lead_days BETWEEN 1 AND {HORIZONS}"
    )
    # Adding lead time to the join key shuffles both sides, so AQE can split partitions skewed by a hot location.
    observed_by_lead_df = observed_df.selectExpr(
        "*", f"explode(sequence(1, {HORIZONS})) AS lead_days"
    )
    joined_df = forecast_df.alias("expected").join(
        observed_by_lead_df.alias("observed"), [*DAY_KEY, "lead_days"]
    )
    stack_args = ", ".join(
        f"'{name}', expected.{name}, observed.{name}" for name in MEASURES
    )
    long_df = joined_df.selectExpr(
        "lead_days",
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, forecast, truth)",
    )
    metrics_df = error_metrics(
        long_df, ["measure", "lead_days"], observed="truth", predicted="forecast"
    )
    return metrics_df.where("n > 0").select(
        "measure", "lead_days", "n", "bias", "mae", "mse"
    )


def _normalized_entries_sql(feed: Feed) -> str:
    """Return SQL that maps a fetch's entries to the schema shared by both feeds: `feed`, `dt` and all measures."""
    field_paths = {name: f"entry.{path}" for name, path in feed.measure_paths.items()}
    measures_sql = ", ".join(
        f"{field_paths.get(name, 'DOUBLE(NULL)')} AS {name}" for name in MEASURES
    )
    struct_sql = f"struct('{feed.name}' AS feed, entry.dt AS dt, {measures_sql})"
    return f"transform(coalesce({feed.name}.list, array()), entry -> {struct_sql})"
