"""Run a streaming query over all currently available input."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hazecast.session import apply_conf_defaults

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Stream:
    """A configured streaming query, the folder that holds its checkpoint, and hooks for time-dependent work.

    `defaults` are Spark settings applied for the duration of a run, unless the session already sets them.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    before_run: Callable[[], None] | None = None
    after_run: Callable[[datetime], None] | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    min_state_stores: int = 1

    def run(self, now: datetime | None = None, state_stores: int | None = None) -> None:
        """Process all available input and stop, then call the `after_run` hook if `now` is given.

        Stateful aggregations use `state_stores` state stores. The default is the session's shuffle partition count or
        `min_state_stores`, whichever is larger. The number cannot be changed after the first run.
        """
        if self.before_run:
            self.before_run()
        original_partitions = self.spark.conf.get("spark.sql.shuffle.partitions")
        num_state_stores = state_stores or max(
            int(original_partitions), self.min_state_stores
        )
        with _temporary_conf_defaults(self.spark, self.defaults):
            try:
                self.spark.conf.set("spark.sql.shuffle.partitions", num_state_stores)
                # A query copies the session config at startup. Only its file scans keep reading the live config.
                with _temporary_conf_defaults(self.spark, _ROCKSDB_STATE_CONF):
                    query = self.writer.trigger(availableNow=True).start(
                        checkpointLocation=f"{self.folder}/checkpoint"
                    )
            finally:
                self.spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
            query.awaitTermination()
        if self.after_run and now:
            self.after_run(now)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    applied_keys = apply_conf_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
