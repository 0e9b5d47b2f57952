"""Append-only tables of timestamped rows, with exactly-once micro-batch writes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast.functions.calendar import (
    ALL_TIME,
    DAY_SECONDS,
    EpochRange,
    day_start,
    in_epoch_ranges,
)
from hazecast.session import create_empty_df
from hazecast.sources.folders import WriteFolders, list_names_descending

_WEEK_SECONDS = 7 * DAY_SECONDS


@dataclass(frozen=True)
class WeeklyPartitionedLog:
    """An append-only log partitioned by the week of `dt`. Time-range reads list and scan only matching partitions."""

    spark: SparkSession
    path: str
    schema: str

    def has(self, batch_id: int) -> bool:
        """Return whether this is the last committed micro-batch, which a restarted stream may replay."""
        return next((write.tag for write in self._folders.newest_first()), None) == str(
            batch_id
        )

    def append(self, df: DataFrame, batch_id: int, rebalance: bool = True) -> None:
        """Append a micro-batch, skipping it if it is already committed.

        `rebalance` shuffles the rows by week, which is unnecessary if each input partition covers only a few weeks.
        """
        if self.has(batch_id):
            return
        with self._folders.begin("append", str(batch_id)) as write:
            week = F.expr(
                f"dt DIV {_WEEK_SECONDS} - INT(dt % {_WEEK_SECONDS} < 0) AS week"
            )
            weekly_df = df.select(*StructType.fromDDL(self.schema).names, week)
            if rebalance:
                weekly_df = weekly_df.hint("rebalance", "week")
            sorted_df = weekly_df.withColumn(
                "write", F.lit(write.name)
            ).sortWithinPartitions("week", "write", "dt")
            sorted_df.write.partitionBy("week", "write").parquet(
                self._rows_folder, mode="append"
            )

    def read(
        self,
        time_ranges: Sequence[EpochRange] = (ALL_TIME,),
        without_batch: int | None = None,
    ) -> DataFrame:
        """Read the rows in the given time ranges, optionally excluding one micro-batch."""
        return self._scan(
            self._batches_by_week(time_ranges, without_batch), time_ranges
        )

    def read_merged(
        self, time_ranges: Sequence[EpochRange], merge: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the rows in the given time ranges, applying `merge` to weeks written by multiple micro-batches.

        Assumes rows were already merged within each micro-batch, so single-batch weeks can skip a second shuffle.
        """
        weeks = self._batches_by_week(time_ranges)
        single_batch_df = self._scan(
            [batches for batches in weeks if len(batches) == 1], time_ranges
        )
        if multi_batch_weeks := [batches for batches in weeks if len(batches) > 1]:
            return single_batch_df.union(
                merge(self._scan(multi_batch_weeks, time_ranges)).select(
                    *single_batch_df.columns
                )
            )
        return single_batch_df

    def folders_before(self, day: date) -> list[str]:
        """List the weekly partitions that end before `day`.

        A retention job may delete them once no more readings can arrive for those weeks.
        """
        return [
            folder
            for week, folder in self._weeks().items()
            if week < day_start(day) // _WEEK_SECONDS
        ]

    @property
    def _folders(self) -> WriteFolders:
        return WriteFolders(self.spark, self.path)

    @property
    def _rows_folder(self) -> str:
        return f"{self.path}/rows"

    def _weeks(self) -> dict[int, str]:
        names = (
            name
            for name in list_names_descending(self.spark, self._rows_folder)
            if name.startswith("week=")
        )
        return {
            int(name.removeprefix("week=")): f"{self._rows_folder}/{name}"
            for name in names
        }

    def _batches_by_week(
        self, time_ranges: Sequence[EpochRange], without_batch: int | None = None
    ) -> list[list[str]]:
        """List the committed micro-batch folders for each week that overlaps the time ranges."""
        committed = {
            f"write={write.name}"
            for write in self._folders.newest_first()
            if write.tag != str(without_batch)
        }
        return [
            [
                f"{folder}/{name}"
                for name in committed.intersection(
                    list_names_descending(self.spark, folder)
                )
            ]
            for week, folder in self._weeks().items()
            if any(
                start // _WEEK_SECONDS <= week <= end // _WEEK_SECONDS
                for start, end in time_ranges
            )
        ]

    def _scan(
        self, weeks: list[list[str]], time_ranges: Sequence[EpochRange]
    ) -> DataFrame:
        if not (folders := [folder for batches in weeks for folder in batches]):
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*folders)
            .where(in_epoch_ranges(time_ranges))
        )
