"""Missing value helpers. Readers normalize NaN to null, so downstream code only has to handle nulls."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_as_null(source: str, name: str | None = None) -> Column:
    """Replace NaN with null in the column or nested field `source`, aliased as `name` (default: `source`)."""
    return F.expr(f"nanvl({source}, CAST(NULL AS DOUBLE)) AS {name or source}")


def finite_or_null_sql(source: str) -> str:
    """Return SQL that replaces NaN and infinite values with null in the column or nested field `source`."""
    return f"IF(abs({source}) < DOUBLE('Infinity'), {source}, NULL)"


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all the columns are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
