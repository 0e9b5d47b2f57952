"""Correlations between the daily series, and AQI autocorrelation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hazecast.columns import DAY_KEY, FEATURES, LABEL
from hazecast.functions.statistics import correlation, variance
from hazecast.operators.features import LOCATION_DATE_WINDOW

# Standard normal critical value for a two-sided 95% confidence interval.
_Z_95 = 1.959964


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric non-key columns."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in DAY_KEY
    ]


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of numeric columns, using pairwise-complete rows.

    The upper triangle is computed in one scan, and each task shuffles one partial aggregate per pair.
    """
    columns = numeric_columns(df)
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    pairs_sql = ", ".join(f"named_struct('a', {a}, 'b', {b})" for a, b in index_pairs)
    vectors_df = df.selectExpr(
        f"CAST(array({', '.join(columns)}) AS ARRAY<DOUBLE>) AS vector"
    )
    # Pad with a null row so every pair appears even for empty input. The aggregates ignore it.
    padded_df = vectors_df.union(
        df.sparkSession.sql("SELECT CAST(NULL AS ARRAY<DOUBLE>)")
    )
    pairs_df = padded_df.selectExpr("vector", f"inline(array({pairs_sql}))").selectExpr(
        "a", "b", "vector[a] x", "vector[b] y"
    )
    upper_triangle_df = pairs_df.groupBy("a", "b").agg(
        F.expr("count(x, y) AS n"), correlation("x", "y").alias("correlation")
    )
    symmetric_df = upper_triangle_df.selectExpr(
        "inline(array_distinct(array(struct(a AS i, b AS j), struct(b AS i, a AS j))))",
        "n",
        "correlation",
    )
    names_sql = f"array({', '.join(map(repr, columns))})"
    return symmetric_df.selectExpr(
        f"{names_sql}[i] AS column_a", f"{names_sql}[j] AS column_b", "n", "correlation"
    )


def label_correlations(daily_df: DataFrame) -> DataFrame:
    """Compute each numeric column's correlation with the AQI per location, ranked in ascending order."""
    long_df = _unpivot_columns(
        daily_df, numeric_columns(daily_df), "measure", "location_id"
    )
    correlations_df = long_df.groupBy("location_id", "measure").agg(
        F.expr("count(value, label) AS n"),
        correlation("value", "label").alias("correlation"),
    )
    rank_window = (
        "PARTITION BY location_id ORDER BY round(correlation, 9) NULLS LAST, measure"
    )
    return correlations_df.selectExpr(
        "*", f"row_number() OVER ({rank_window}) AS correlation_rank"
    )


def autocorrelation(daily_df: DataFrame, max_lag: int = 14) -> DataFrame:
    """Compute AQI autocorrelation per location and row lag, with Bartlett's 95% band. Nulls are dropped first."""
    centred_df = daily_df.selectExpr(
        "location_id",
        "date",
        f"{LABEL} - avg({LABEL}) OVER (PARTITION BY location_id) AS z",
    )
    lags = range(max_lag + 1)
    products_df = centred_df.where("z IS NOT NULL").selectExpr(
        "location_id",
        "z",
        *(
            f"z * lag(z, {lag}) OVER ({LOCATION_DATE_WINDOW}) AS product_{lag}"
            for lag in lags
        ),
    )
    sums_df = products_df.groupBy("location_id").agg(
        F.expr("count(*) AS n"),
        F.expr("IF(min(z) < max(z), sum(product_0), NULL) AS spread"),
        F.expr(f"array({', '.join(f'sum(product_{lag})' for lag in lags)}) AS sums"),
    )
    acf_df = sums_df.selectExpr(
        "location_id",
        "n",
        "posexplode(transform(sums, total -> total / spread)) AS (lag, acf)",
    )
    preceding_lags_window = "PARTITION BY location_id ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    sum_squares_sql = f"sum(IF(lag = 0, 0, acf * acf)) OVER ({preceding_lags_window})"
    band_sql = f"CASE WHEN acf IS NULL THEN NULL WHEN lag = 0 THEN 0D ELSE {_Z_95}D * sqrt((1 + 2 * {sum_squares_sql}) / n) END"
    return acf_df.where("lag < n").selectExpr(
        "location_id", "lag", "n", "acf", f"{band_sql} AS band"
    )


def feature_profile(split_df: DataFrame) -> DataFrame:
    """Profile each feature: train/holdout mean and standard deviation, mean shift, and train label correlation."""
    # Pad with a null row so every feature appears even for empty input. The aggregates ignore it.
    padded_df = split_df.unionByName(
        split_df.sparkSession.sql("SELECT 'train' AS split"), allowMissingColumns=True
    )
    long_df = _unpivot_columns(padded_df, FEATURES, "feature", "split").selectExpr(
        "feature",
        "label",
        "IF(split = 'train', value, NULL) AS train",
        "IF(split = 'holdout', value, NULL) AS holdout",
    )
    profile_df = long_df.groupBy("feature").agg(
        F.avg("train").alias("train_mean"),
        F.sqrt(variance("train")).alias("train_std"),
        F.avg("holdout").alias("holdout_mean"),
        F.sqrt(variance("holdout")).alias("holdout_std"),
        correlation("train", "label").alias("label_correlation"),
    )
    mean_shift_sql = "try_divide(holdout_mean - train_mean, train_std) AS mean_shift"
    return profile_df.selectExpr(
        "* EXCEPT (label_correlation)", mean_shift_sql, "label_correlation"
    )


def _unpivot_columns(
    df: DataFrame, value_cols: Sequence[str], variable_col: str, *id_cols: str
) -> DataFrame:
    """Unpivot `value_cols` into `variable_col` and `value`, keeping `id_cols` and each row's `label`."""
    return df.withColumn("label", F.col(LABEL)).unpivot(
        [*id_cols, "label"], list(value_cols), variable_col, "value"
    )
