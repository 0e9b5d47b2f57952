"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

A query that needs stored tables builds them in a new warehouse under the cluster's shared directory, so other
warehouses are unaffected. Queries never read the wall clock: they run as of `NOW` unless given another timestamp.
"""

from datetime import UTC, datetime

NOW = datetime(2026, 3, 5, 12, tzinfo=UTC)
TODAY = NOW.date()
