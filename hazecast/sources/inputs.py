"""Batch and streaming readers for the input tables."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.columns import MEASURES
from hazecast.functions.missing import nan_as_null
from hazecast.session import SQL_DEFAULTS, apply_conf_defaults
from hazecast.sources.schemas import FEEDS, INPUT_TABLE_SCHEMAS

# A response or an upload can exceed a megabyte, so a batch of 4,096 of them would overflow a column vector.
_FILE_CONTENT_TABLES = ("weather_responses", "pollution_responses", "daily_uploads")
_SMALL_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "128"}


class FeedPair(NamedTuple):
    """The weather and pollution DataFrames for one kind of input: readings, responses or forecasts."""

    weather: DataFrame
    pollution: DataFrame

    @classmethod
    def unstacked(cls, df: DataFrame) -> "FeedPair":
        """Split a unioned DataFrame by its `feed` column, dropping the other feed's measures from each side."""
        columns_to_drop = (set(MEASURES) - set(feed.measure_paths) for feed in FEEDS)
        return cls(
            *(
                df.where(f"feed = '{feed.name}'").drop("feed", *columns)
                for feed, columns in zip(FEEDS, columns_to_drop)
            )
        )

    def where(self, condition: Column | str) -> "FeedPair":
        """Apply the same filter to both DataFrames."""
        return FeedPair(self.weather.where(condition), self.pollution.where(condition))

    def each(self, transform: Callable[..., DataFrame], *args) -> "FeedPair":
        """Apply `transform(df, feed, *args)` to both DataFrames."""
        return FeedPair(*(transform(df, feed, *args) for df, feed in zip(self, FEEDS)))

    def stacked(self) -> DataFrame:
        """Union both DataFrames by name, adding a `feed` column. Columns missing from a feed are filled with null."""
        weather_df, pollution_df = (
            df.select(F.lit(feed.name).alias("feed"), "*")
            for feed, df in zip(FEEDS, self)
        )
        return weather_df.unionByName(pollution_df, allowMissingColumns=True)


@dataclass(frozen=True)
class Inputs:
    """Reads input tables from a folder that stores each as `<name>.parquet`, either a file or a folder of files."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, converting NaN measures to null."""
        apply_conf_defaults(
            self.spark,
            SQL_DEFAULTS | (_SMALL_BATCH_CONF if name in _FILE_CONTENT_TABLES else {}),
        )
        df = self._scan(name)
        return df.select(
            *(
                nan_as_null(column) if column in MEASURES else column
                for column in df.columns
            )
        )

    def readings(self) -> FeedPair:
        """Return the live readings as appended by the poller."""
        return self._pair("hourly")

    def responses(self) -> FeedPair:
        """Return the raw responses to history requests."""
        return self._pair("responses")

    def forecasts(self) -> FeedPair:
        """Return the provider's forecasts, one row per fetch."""
        return self._pair("forecasts")

    def archive(self) -> DataFrame:
        """Return the daily means that predate the live readings, one row per location and date."""
        return self.table("daily_archive")

    def _pair(self, kind: str) -> FeedPair:
        return FeedPair(*(self.table(f"{feed.name}_{kind}") for feed in FEEDS))

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )


@dataclass(frozen=True)
class StreamingInputs(Inputs):
    """Reads the input tables as file streams. `files_per_batch` limits the files read per table in each micro-batch."""

    files_per_batch: int | None = None

    def static(self) -> Inputs:
        """Return a batch reader over the same tables, for the static side of a streaming job."""
        return Inputs(self.spark, self.folder)

    def _scan(self, name: str) -> DataFrame:
        reader = self.spark.readStream.schema(INPUT_TABLE_SCHEMAS[name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file stream source rejects a plain path to a single file. A glob pattern can match a file or a folder.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
