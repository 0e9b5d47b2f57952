"""Keyed Parquet tables with atomic overwrites and upserts."""

import json
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast.functions.missing import all_not_null
from hazecast.operators.versions import deduplicate_by_key
from hazecast.session import create_empty_df, tasks_for
from hazecast.sources.folders import CommittedWrite, WriteFolders, list_names_descending

# Write types: a load is a full snapshot, an upsert is a delta, and a fold is a compaction of some monthly partitions.
_LOAD, _UPSERT, _FOLD = "load", "upsert", "fold"
_MONTH_PARTITION_PREFIX = "year_month="
# Target number of keys per task during key validation.
KEYS_PER_TASK = 250_000


class InvalidKeyError(ValueError):
    """Raised when a write contains null or duplicate keys."""


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A merge-on-read table with one row per key, combining the last full load with subsequent upserts.

    An upsert writes only its input rows, regardless of table size or the number of months affected. A month with more
    than `max_upserts` upserts is compacted without rewriting other months. Months without upserts are read without a
    shuffle. Assumes a single writer.

    `event_date` partitions the files by month, enabling partition pruning on date-range reads. With `precedence`, the
    row with the highest values in those columns is kept for each key, instead of the last one written. Enable
    `check_keys` when the input is not already aggregated by the key.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    event_date: Column | None = None
    precedence: Sequence[str] = ()
    check_keys: bool = False
    max_upserts: int = 64

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        """Return whether the table has any committed write, including an empty load."""
        return any(self._folders.newest_first())

    def note(self) -> str | None:
        """Return the note committed with the last full load, or None if there has been no load."""
        return next(
            (
                self._folders.note(write)
                for write in self._folders.newest_first()
                if write.kind == _LOAD
            ),
            None,
        )

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally within an inclusive date range. An unwritten table reads as empty."""
        predicate = F.lit(True)
        if first_day:
            predicate &= F.expr(f"year_month >= {first_day:%Y%m}") & (
                self.event_date >= first_day
            )
        if last_day:
            predicate &= F.expr(f"year_month <= {last_day:%Y%m}") & (
                self.event_date <= last_day
            )
        return self._overlay(self._layers().values(), predicate)

    def read_months(self, days: Collection[date]) -> DataFrame:
        """Read the monthly partitions that contain the given dates."""
        return self._overlay(
            self._layers().values(),
            F.col("year_month").isin([int(f"{day:%Y%m}") for day in days]),
        )

    def replace(self, rows: DataFrame, note: str = "", rebalance: bool = True) -> None:
        """Overwrite the table, committing `rows` and `note` atomically.

        Without `rebalance`, rows are not shuffled by month, so each task writes one file per month in its input. Keys
        are then validated during the write, which needs no shuffle or sort if the input is already ordered by key.
        """
        self._write(rows, _LOAD, note, rebalance)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert `rows` by key and return them as written."""
        written_df = self._write(rows, _UPSERT)
        self._fold_crowded_months()
        return written_df

    def superseded_folders(self) -> list[str]:
        """List folders outside the current snapshot. A retention job may delete them once they have no active readers."""
        active_folders = {
            folder for folders in self._layers().values() for folder in folders
        }
        all_folders = (
            folder
            for write in self._folders.newest_first()
            for folder in self._months_of(write).values()
        )
        return [folder for folder in all_folders if folder not in active_folders]

    @property
    def _folders(self) -> WriteFolders:
        return WriteFolders(self.spark, self.path)

    def _months_of(self, write: CommittedWrite) -> dict[str, str]:
        """Map each monthly partition in a write to its folder. A table without an event date has a single partition."""
        folder = self._folders.folder(write)
        if self.event_date is None:
            return {"": folder}
        return {
            name: f"{folder}/{name}"
            for name in list_names_descending(self.spark, folder)
            if name.startswith(_MONTH_PARTITION_PREFIX)
        }

    def _layers(self) -> dict[str, list[str]]:
        """Map each month to its delta and base folders, newest first."""
        layers = defaultdict(list)
        for write in self._folders.newest_first():
            for month, folder in self._months_of(write).items():
                layers[month].append(folder)
            if write.kind == _FOLD:
                for month, folders in json.loads(self._folders.note(write)).items():
                    layers[month] += [self.path + folder for folder in folders]
            if write.kind != _UPSERT:
                break
        return layers

    def _fold_crowded_months(self) -> None:
        """Compact months with more than `max_upserts` upserts.

        The commit note holds a manifest of the other months' folders, so readers need not inspect earlier commits.
        """
        layers = self._layers()
        if to_compact := [
            layers.pop(month)
            for month in list(layers)
            if len(layers[month]) > self.max_upserts + 1
        ]:
            manifest = {
                month: [folder.removeprefix(self.path) for folder in folders]
                for month, folders in layers.items()
            }
            self._write(
                self._overlay(to_compact, F.lit(True)), _FOLD, json.dumps(manifest)
            )

    def _overlay(
        self, partitions: Collection[list[str]], predicate: Column
    ) -> DataFrame:
        """Merge the base and delta rows matching `predicate`. Each partition is a list of folders, newest first."""
        unchanged_df = self._scan(
            [folders[0] for folders in partitions if len(folders) == 1]
        ).where(predicate)
        if not (
            delta_folders := [
                folder for folders in partitions for folder in folders[:-1]
            ]
        ):
            return unchanged_df.drop("write", "year_month")
        delta_df = self._scan(delta_folders).where(predicate)
        base_df = self._scan(
            [folders[-1] for folders in partitions if len(folders) > 1]
        ).where(predicate)
        if self.precedence:
            merged_df = deduplicate_by_key(
                delta_df.union(base_df), self.key, [*self.precedence, "write"]
            )
        else:
            # Anti-join the large base layer on the upserted keys to keep it out of the deduplication.
            latest_df = (
                deduplicate_by_key(delta_df, self.key, ["write"])
                if max(map(len, partitions)) > 2
                else delta_df
            )
            merged_df = latest_df.unionByName(
                base_df.join(delta_df, list(self.key), "left_anti")
            )
        return unchanged_df.unionByName(merged_df).drop("write", "year_month")

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, write STRING" + (
            "" if self.event_date is None else ", year_month INT"
        )
        if not folders:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _write(
        self, rows: DataFrame, kind: str, note: str = "", rebalance: bool = True
    ) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        rows = rows.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in fields
            )
        )
        observation = None
        if self.check_keys and not rebalance:
            rows, observation = self._counting_bad_keys(rows)
        if self.event_date is None:
            writer = rows.write
        else:
            monthly_df = rows.withColumn(
                "year_month", F.year(self.event_date) * 100 + F.month(self.event_date)
            )
            if rebalance:
                # Rebalancing splits large months across tasks and writes each small month as a single file.
                monthly_df = monthly_df.hint("rebalance", "year_month")
            writer = monthly_df.sortWithinPartitions(
                "year_month", self.event_date
            ).write.partitionBy("year_month")
        with self._folders.begin(kind, note=note) as write:
            writer.parquet(self._folders.folder(write))
            written_df = self._scan([self._folders.folder(write)]).drop(
                "write", "year_month"
            )
            if self.check_keys:
                self._refuse_bad_keys(written_df, observation)
        return written_df

    def _counting_bad_keys(self, rows: DataFrame) -> tuple[DataFrame, Observation]:
        """Attach an Observation that counts rows with null or duplicate keys. The count is available after the write."""
        observation = Observation()
        key_count = F.count("*").over(Window.partitionBy(*self.key))
        flagged_df = rows.withColumn(
            "has_bad_key", (key_count > 1) | ~all_not_null(self.key)
        )
        return (
            flagged_df.observe(
                observation, F.count_if("has_bad_key").alias("bad_keys")
            ).drop("has_bad_key"),
            observation,
        )

    def _refuse_bad_keys(
        self, written_df: DataFrame, observation: Observation | None
    ) -> None:
        """Raise InvalidKeyError on a null or duplicate key. Skip the scan if `observation` counted none.

        Keys compress to a few bytes, so partitions sized by shuffle bytes would each hold millions of them.
        """
        if observation and observation.get["bad_keys"] == 0:
            return
        num_partitions = tasks_for(written_df.count(), KEYS_PER_TASK)
        partitioned_df = (
            written_df.repartition(num_partitions, *self.key)
            if num_partitions > 1
            else written_df
        )
        invalid_row = (
            partitioned_df.groupBy(*self.key)
            .count()
            .where((F.col("count") > 1) | ~all_not_null(self.key))
            .first()
        )
        if invalid_row:
            raise InvalidKeyError(
                f"{self.path} takes no null or repeated keys, but was given {invalid_row.asDict()}"
            )
