"""Compute the daily US Air Quality Index (AQI) from daily mean concentrations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.columns import DAY_KEY, LABEL
from hazecast.functions.air_index import (
    CONCENTRATION_RANGES,
    POLLUTANTS,
    TOLERANCE,
    band,
    sub_index,
)


def with_us_aqi(daily_df: DataFrame) -> DataFrame:
    """Add `us_aqi`, the maximum of the six pollutant sub-indexes, or null if all are null."""
    return _with_sub_indexes_and_label(daily_df).select(*daily_df.columns, LABEL)


def daily_index(daily_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each day's `us_aqi` and `main_pollutant`, the first pollutant whose sub-index matches the AQI."""
    when_clauses = " ".join(
        f"WHEN {LABEL} - {name}_index <= {TOLERANCE}D THEN '{name}'"
        for name in POLLUTANTS
    )
    return _with_sub_indexes_and_label(daily_df).selectExpr(
        *DAY_KEY, LABEL, f"CASE {when_clauses} END AS main_pollutant", *passthrough_cols
    )


def sub_indexes(daily_df: DataFrame) -> DataFrame:
    """Unpivot each day into six rows, one per pollutant, with its concentration, band and sub-index."""
    wide_df = _with_bands(_with_sub_indexes(daily_df))
    stack_args = ", ".join(
        f"'{name}', {name}, {name}_band, {name}_index" for name in POLLUTANTS
    )
    stack_sql = f"stack({len(POLLUTANTS)}, {stack_args}) AS (pollutant, concentration, band, sub_index)"
    return wide_df.selectExpr(*DAY_KEY, stack_sql)


def band_coverage(daily_df: DataFrame) -> DataFrame:
    """Count days per location and pollutant: in a band, without a band (by reason), and as the main pollutant."""
    wide_df = _with_bands(daily_index(daily_df, *POLLUTANTS))
    stack_args = ", ".join(
        f"'{name}', {name}, {name}_band, {CONCENTRATION_RANGES[name][-1][1]}D"
        for name in POLLUTANTS
    )
    stack_sql = f"stack({len(POLLUTANTS)}, {stack_args}) AS (pollutant, concentration, band, top)"
    count_conditions = {
        "missing_days": "concentration IS NULL",
        "in_band_days": "band IS NOT NULL",
        "negative_days": "band IS NULL AND concentration < 0",
        "above_days": "band IS NULL AND concentration > top",
        "gap_days": "band IS NULL AND concentration >= 0 AND concentration <= top",
        "leading_days": "pollutant = main_pollutant",
    }
    return (
        wide_df.selectExpr("location_id", "main_pollutant", stack_sql)
        .groupBy("location_id", "pollutant")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )


def _with_bands(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumns({f"{name}_band": band(name) for name in POLLUTANTS})


def _with_sub_indexes(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumns(
        {f"{name}_index": sub_index(name) for name in POLLUTANTS}
    )


def _with_sub_indexes_and_label(daily_df: DataFrame) -> DataFrame:
    aqi_sql = f"greatest({', '.join(f'{name}_index' for name in POLLUTANTS)})"
    # Use a generator so the label is evaluated once. A plain column expression would be inlined into later filters.
    return _with_sub_indexes(daily_df).selectExpr(
        "*", f"explode(array({aqi_sql})) AS {LABEL}"
    )
