"""A feature store of named, versioned tables."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.columns import DAY_KEY
from hazecast.sources.schemas import FEATURE_ROWS_SCHEMA
from hazecast.sources.tables import KeyedTable

_EVENT_TIME_COLUMN = "date"


class UnknownTableError(LookupError):
    """Raised when the requested feature table name or version has never been loaded."""


@dataclass(frozen=True)
class FeatureStore:
    """A folder of feature tables, each keyed by location and date. Table versions are stored independently."""

    spark: SparkSession
    root: str

    def exists(self, name: str, version: int) -> bool:
        """Return whether this table version has a committed load."""
        return self._table(name, version).exists()

    def table(self, name: str, version: int) -> KeyedTable:
        """Open an existing table version with its stored schema, for reads or upserts."""
        return self._table(
            name,
            version,
            self.describe(name, version).get("schema", FEATURE_ROWS_SCHEMA),
        )

    def load(
        self,
        name: str,
        version: int,
        df: DataFrame,
        description: str,
        schema: str = FEATURE_ROWS_SCHEMA,
        rebalance: bool = True,
    ) -> KeyedTable:
        """Create or overwrite a table version. Null or duplicate keys fail the load and leave the table unchanged.

        Lag features roughly triple the size of a daily row. Set `rebalance=False` to avoid shuffling these rows again,
        at the cost of more output files.
        """
        table = self._table(name, version, schema)
        metadata = dict(
            name=name,
            version=version,
            description=description,
            key=DAY_KEY,
            event_time=_EVENT_TIME_COLUMN,
        )
        table.replace(
            df, note=json.dumps({**metadata, "schema": schema}), rebalance=rebalance
        )
        return table

    def describe(self, name: str, version: int) -> dict:
        """Return the metadata from the version's latest load: name, version, description, key, event time, schema."""
        if not self.exists(name, version):
            raise UnknownTableError(
                f"Version {version} of the feature table {name} does not exist in {self.root}."
            )
        return json.loads(self._table(name, version).note() or "{}")

    def _table(
        self, name: str, version: int, schema: str = FEATURE_ROWS_SCHEMA
    ) -> KeyedTable:
        path = f"{self.root}/{name}/v{version}/rows"
        return KeyedTable(
            self.spark,
            path,
            schema,
            DAY_KEY,
            event_date=F.col(_EVENT_TIME_COLUMN),
            check_keys=True,
        )
