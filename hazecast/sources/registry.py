"""Model registry backed by a table with one row per published version, including the serialized model."""

from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.models.trees import TreeEnsemble
from hazecast.sources.schemas import MODEL_VERSIONS_SCHEMA
from hazecast.sources.tables import KeyedTable

SERVED_MODEL_NAME = "daily_index"

_SCHEMA = f"{MODEL_VERSIONS_SCHEMA}, run_id STRING"
_MODEL_COLUMNS = ("model_id", "version", "feature_names", "base_value", "nodes")


class RegisteredModel(NamedTuple):
    """A model loaded from the registry."""

    model_id: int
    version: int
    model: TreeEnsemble


def load_model(
    versions_df: DataFrame, name: str = SERVED_MODEL_NAME, version: int | None = None
) -> RegisteredModel | None:
    """Load a model version, or return None if it does not exist. Defaults to the latest, regardless of metrics."""
    named_df = versions_df.where(F.col("name") == name)
    matching_df = (
        named_df if version is None else named_df.where(F.col("version") == version)
    )
    row = matching_df.select(*_MODEL_COLUMNS).orderBy(F.desc("version")).first()
    return _row_to_registered_model(row) if row else None


def load_all_models(versions_df: DataFrame) -> list[RegisteredModel]:
    """Load all registered models. Safe to collect: the registry grows by one row per training run, not with the data."""
    return [
        _row_to_registered_model(row)
        for row in versions_df.select(*_MODEL_COLUMNS).collect()
    ]


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest (served) version of each model name, with its metadata and a `versions` count."""
    summary_df = versions_df.groupBy("name").agg(
        F.expr(
            "max_by(struct(version, model_id, description, mse, r2), version) AS latest"
        ),
        F.expr("count(*) AS versions"),
    )
    return summary_df.select("name", "latest.*", "versions")


@dataclass(frozen=True)
class ModelRegistry:
    """A persistent model registry. A model and its metrics share one row, so they are published atomically."""

    spark: SparkSession
    path: str

    def versions(self) -> DataFrame:
        """Return all published versions."""
        return self._table.read()

    def start_from(self, versions_df: DataFrame) -> None:
        """Seed the registry with externally published versions, unless it is already initialized."""
        if not self._table.exists():
            self._table.replace(versions_df.withColumn("run_id", F.lit(None)))

    def take_over(self, versions_df: DataFrame) -> None:
        """Upsert externally published versions, preserving their version numbers."""
        self._table.upsert(versions_df.withColumn("run_id", F.lit(None)))

    def version_of_run(self, name: str, run_id: str) -> int | None:
        """Return the version of `name` published by the given run, or None."""
        row = (
            self.versions()
            .where((F.col("name") == name) & (F.col("run_id") == run_id))
            .select("version")
            .first()
        )
        return row.version if row else None

    def publish(
        self,
        name: str,
        model: TreeEnsemble,
        mse: float,
        r2: float,
        description: str,
        run_id: str | None = None,
    ) -> int:
        """Register a model as the next version of `name` and return the version number."""
        max_ids_df = self.versions().agg(
            F.max("model_id"), F.max(F.when(F.col("name") == name, F.col("version")))
        )
        model_id, version = (
            1 if max_id is None else max_id + 1 for max_id in max_ids_df.first()
        )
        row = dict(
            model_id=model_id,
            name=name,
            version=version,
            created_at=datetime.now(UTC),
            description=description,
            mse=mse,
            r2=r2,
            feature_names=model.feature_names,
            base_value=model.base_value,
            nodes=model.nodes(),
            run_id=run_id,
        )
        arrow_schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))
        self._table.upsert(
            self.spark.createDataFrame(pa.Table.from_pylist([row], arrow_schema))
        )
        return version

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path, _SCHEMA, ("name", "version"))


def _row_to_registered_model(row: Row) -> RegisteredModel:
    model = TreeEnsemble.from_nodes(row.feature_names, row.base_value, row.nodes)
    return RegisteredModel(row.model_id, row.version, model)
