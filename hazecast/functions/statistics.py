"""Aggregates that safely handle constant or empty series.

Constant series are detected by comparing min and max. Testing for zero variance is unreliable: merging partial
aggregates can produce a variance of 1e-30 when the true value is 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def correlation(x: str, y: str) -> Column:
    """Compute Pearson correlation over rows where both columns are non-null; null if either is constant there."""
    not_null_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    non_constant = " AND ".join(
        f"min({column}) {not_null_filter} < max({column}) {not_null_filter}"
        for column in (x, y)
    )
    corr_sql = f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) {not_null_filter} * var_pop({y}) {not_null_filter}))"
    return F.expr(f"IF({non_constant}, {corr_sql}, NULL)")


def variance(column: str) -> Column:
    """Compute the population variance, returning exactly 0 for a constant series."""
    return F.expr(f"IF(min({column}) = max({column}), 0D, var_pop({column}))")


def mean_squared_error(observed: str, predicted: str) -> Column:
    """Compute the mean squared error over rows where both columns are non-null."""
    return F.expr(f"avg(({predicted} - {observed}) * ({predicted} - {observed}))")


def r_squared(mse: str, label_variance: str) -> Column:
    """Compute R-squared from aggregated MSE and label variance. A constant label scores 1 if MSE is 0, else 0."""
    return F.expr(
        f"IF({label_variance} = 0, DOUBLE({mse} = 0), 1 - {mse} / {label_variance})"
    )
