"""Build feature rows from daily measures and AQI, their lags, and the month.

All inputs must have one row per location and date. Each location's window partition is therefore limited to 366
rows per year, regardless of how many readings it sends.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from hazecast.columns import (
    DAILY_SERIES,
    DAY_KEY,
    FEATURE_TABLE_COLUMNS,
    FEATURES,
    LABEL,
    LAG_STEPS,
    LAGS,
    TRAILING_MEANS,
    Lag,
)
from hazecast.functions.missing import all_not_null

LOCATION_DATE_WINDOW = "PARTITION BY location_id ORDER BY date"
# Days of history that the daily job and the forecast read before their processing date.
LOOKBACK_DAYS = 9
# The holdout set is 1 / HOLDOUT_DIVISOR of each location's complete rows.
HOLDOUT_DIVISOR = 5


def build_row_lag_features(daily_df: DataFrame) -> DataFrame:
    """Build training features with row-based lags, which skip over missing dates."""
    return _build_feature_rows(daily_df, _row_lag_sql)


def build_lookback_lag_features(daily_df: DataFrame) -> DataFrame:
    """Build features with row-based lags limited to the lookback window, as stored by the daily job."""

    def build_bounded_lag_sql(lag: Lag) -> str:
        age_days_sql = (
            f"datediff(date, lag(date, {lag.steps}) OVER ({LOCATION_DATE_WINDOW}))"
        )
        return f"IF({age_days_sql} <= {LOOKBACK_DAYS}, {_row_lag_sql(lag)}, NULL)"

    return _build_feature_rows(daily_df, build_bounded_lag_sql)


def build_calendar_lag_features(daily_df: DataFrame) -> DataFrame:
    """Build forecast features with lags of exactly 1, 3 and 7 calendar days, null where that date is missing."""
    return _build_feature_rows(
        daily_df, lambda lag: calendar_lag_sql(lag.source, lag.steps)
    )


def calendar_lag_sql(source_col: str, lag_days: int) -> str:
    """Return SQL for the value of `source_col` at the same location exactly `lag_days` days earlier."""
    frame = f"RANGE BETWEEN {lag_days} PRECEDING AND {lag_days} PRECEDING"
    return f"max({source_col}) OVER ({LOCATION_DATE_WINDOW} {frame})"


def filter_complete_rows(features_df: DataFrame) -> DataFrame:
    """Drop rows with a null label or feature."""
    return features_df.where(all_not_null((LABEL, *FEATURES)))


def split_chronologically(features_df: DataFrame) -> DataFrame:
    """Return complete rows with `row_no` and `split`: 'holdout' for a location's last 20%, rounded up, else 'train'."""
    numbered_df = filter_complete_rows(features_df).selectExpr(
        *FEATURE_TABLE_COLUMNS,
        f"BIGINT(row_number() OVER ({LOCATION_DATE_WINDOW})) - 1 AS row_no",
        f"count(*) OVER ({LOCATION_DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS kept_rows",
    )
    is_train_sql = f"row_no < kept_rows - ceil(kept_rows / {HOLDOUT_DIVISOR})"
    return numbered_df.selectExpr(
        *FEATURE_TABLE_COLUMNS,
        "row_no",
        f"IF({is_train_sql}, 'train', 'holdout') AS split",
    )


def training_rows(split: DataFrame) -> DataFrame:
    """Return the training rows of a chronological split."""
    return split.where("split = 'train'")


def filter_holdout_rows(split: DataFrame) -> DataFrame:
    """Return the holdout rows of a chronological split."""
    return split.where("split = 'holdout'")


def with_trailing_means(daily_df: DataFrame) -> DataFrame:
    """Add the `TRAILING_MEANS` columns, each averaging up to seven preceding rows and excluding the current row."""
    window = f"{LOCATION_DATE_WINDOW} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING"
    return daily_df.selectExpr(
        "*",
        *(
            f"avg({source_col}) OVER ({window}) AS {name}"
            for name, source_col in TRAILING_MEANS.items()
        ),
    )


def get_lookback_start(processing_date: date) -> date:
    """Return the first date of the lookback window for `processing_date`."""
    return processing_date - timedelta(days=LOOKBACK_DAYS)


def build_incremental_features(
    stored_df: DataFrame, new_days_df: DataFrame
) -> DataFrame:
    """Build features for `new_days_df`, taking lags from both stored and new rows within the lookback window.

    New rows replace stored rows with the same key, so reprocessing the same days is idempotent.
    """
    features_df = with_trailing_means(
        build_lookback_lag_features(merge_daily_series(stored_df, new_days_df))
    )
    return features_df.where("is_overlaid").select(
        *FEATURE_TABLE_COLUMNS, *TRAILING_MEANS
    )


def recompute_affected_features(
    stored_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Recompute features for corrected or inserted days, and for later rows whose lag window includes them.

    `cause` is 'replaced', 'inserted' or 'lagged'. Only the corrected locations are shuffled.
    """
    affected_df = stored_df.join(
        corrections_df.select("location_id"), "location_id", "left_semi"
    )
    lag_window = f"{LOCATION_DATE_WINDOW} ROWS BETWEEN {max(LAG_STEPS)} PRECEDING AND CURRENT ROW"
    features_df = with_trailing_means(
        build_row_lag_features(merge_daily_series(affected_df, corrections_df))
    )
    flagged_df = features_df.selectExpr(
        *FEATURE_TABLE_COLUMNS,
        *TRAILING_MEANS,
        "CASE WHEN NOT is_overlaid THEN 'lagged' WHEN is_beneath THEN 'replaced' ELSE 'inserted' END AS cause",
        f"max(is_overlaid) OVER ({lag_window}) AS is_reached",
    )
    return flagged_df.where("is_reached").drop("is_reached")


def get_months_to_repair(stored_df: DataFrame, corrections_df: DataFrame) -> list[date]:
    """Return the months that `recompute_affected_features` updates or takes lags from. Only key columns are read."""
    affected_df = stored_df.join(
        corrections_df.select("location_id"), "location_id", "left_semi"
    )
    dependency_window = f"{LOCATION_DATE_WINDOW} ROWS BETWEEN {max(LAG_STEPS)} PRECEDING AND {max(LAG_STEPS)} FOLLOWING"
    flagged_df = merge_daily_series(affected_df, corrections_df, ()).selectExpr(
        "date", f"max(is_overlaid) OVER ({dependency_window}) AS is_needed"
    )
    return [
        row[0]
        for row in flagged_df.where("is_needed")
        .selectExpr("trunc(date, 'month')")
        .distinct()
        .collect()
    ]


def merge_by_priority(
    source_dfs: Sequence[DataFrame], value_cols: Sequence[str]
) -> DataFrame:
    """Union daily series and deduplicate by location and date, keeping the whole row from the first-listed source."""
    ranked_dfs = (
        df.selectExpr(*DAY_KEY, *value_cols, f"{rank} AS rank")
        for rank, df in enumerate(source_dfs)
    )
    is_duplicate_sql = (
        f"date <=> lag(date) OVER ({LOCATION_DATE_WINDOW}, rank) AS is_hidden"
    )
    return (
        reduce(DataFrame.union, ranked_dfs)
        .selectExpr("*", is_duplicate_sql)
        .where("NOT is_hidden")
        .drop("rank", "is_hidden")
    )


def merge_daily_series(
    base_df: DataFrame,
    updates_df: DataFrame,
    value_cols: Sequence[str] = DAILY_SERIES,
    num_partitions: int | None = None,
) -> DataFrame:
    """Upsert `updates_df` into `base_df` by location and date, replacing matched rows entirely.

    `is_overlaid` flags keys present in `updates_df`, and `is_beneath` keys present in `base_df`. The only shuffle is by
    location, so downstream windows reuse its partitioning. `num_partitions` defaults to the session setting.
    """
    tagged_base_df = base_df.selectExpr(*DAY_KEY, *value_cols, "false AS is_overlaid")
    tagged_updates_df = updates_df.selectExpr(
        *DAY_KEY, *value_cols, "true AS is_overlaid"
    )
    window = f"{LOCATION_DATE_WINDOW}, is_overlaid"
    combined_df = tagged_base_df.unionByName(tagged_updates_df)
    flagged_df = (
        combined_df.repartition(num_partitions, "location_id")
        if num_partitions
        else combined_df
    ).selectExpr(
        "*",
        f"NOT is_overlaid OR date <=> lag(date) OVER ({window}) AS is_beneath",
        f"date <=> lead(date) OVER ({window}) AS is_hidden",
    )
    return flagged_df.where("NOT is_hidden").drop("is_hidden")


def _row_lag_sql(lag: Lag) -> str:
    return f"lag({lag.source}, {lag.steps}) OVER ({LOCATION_DATE_WINDOW})"


def _build_feature_rows(
    daily_df: DataFrame, build_lag_sql: Callable[[Lag], str]
) -> DataFrame:
    """Build the feature columns in table order, followed by any other columns of `daily_df`."""
    passthrough_cols = (
        column for column in daily_df.columns if column not in FEATURE_TABLE_COLUMNS
    )
    lag_exprs = (f"{build_lag_sql(lag)} AS {lag.name}" for lag in LAGS)
    return daily_df.selectExpr(
        *DAY_KEY,
        *DAILY_SERIES,
        *lag_exprs,
        "BIGINT(month(date)) AS month",
        *passthrough_cols,
    )
