"""Approximate quantiles from mergeable sketches. Each task builds its own sketches, and only those are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.columns import CONCENTRATIONS

# The relative rank error of an estimate is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000


def compute_concentration_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute the non-null count `n` and the `p<percentile>` columns for each location and pollutant with data."""
    wide = readings.groupBy("location_id").agg(
        *(
            F.expr(f"count({pollutant}) AS {pollutant}_n")
            for pollutant in CONCENTRATIONS
        ),
        *(
            F.expr(f"{_approx_percentiles_sql(pollutant, percentiles)} AS {pollutant}")
            for pollutant in CONCENTRATIONS
        ),
    )
    stack_args = ", ".join(
        f"'{pollutant}', {pollutant}_n, {pollutant}" for pollutant in CONCENTRATIONS
    )
    unpivoted = wide.selectExpr(
        "location_id",
        f"stack({len(CONCENTRATIONS)}, {stack_args}) AS (pollutant, n, estimates)",
    )
    return _expand_percentile_columns(unpivoted, percentiles)


def compute_aqi_quantiles(
    daily_aqi: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute daily AQI quantiles across all locations, per `period`: each month, each year and 'all'."""
    with_year_month = daily_aqi.selectExpr(
        "year(date) AS year", "month(date) AS month", "us_aqi"
    )
    rolled_up = with_year_month.rollup("year", "month").agg(
        F.expr("count(us_aqi) AS n"),
        F.expr(f"{_approx_percentiles_sql('us_aqi', percentiles)} AS estimates"),
    )
    period_expr = """CASE WHEN year IS NULL THEN 'all' WHEN month IS NULL THEN format_string('%04d', year)
                     ELSE format_string('%04d-%02d', year, month) END AS period"""
    return _expand_percentile_columns(
        rolled_up.selectExpr(period_expr, "n", "estimates"), percentiles
    )


def _approx_percentiles_sql(column: str, percentiles: Sequence[int]) -> str:
    return f"percentile_approx({column}, array({', '.join(f'{p / 100}D' for p in percentiles)}), {RANK_ACCURACY})"


def _expand_percentile_columns(df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    percentile_exprs = (
        f"estimates[{i}] AS p{percentile}" for i, percentile in enumerate(percentiles)
    )
    return df.where("n > 0").selectExpr("* EXCEPT (estimates)", *percentile_exprs)
