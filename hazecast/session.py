"""SparkSession setup, default configuration for these jobs, and session utilities."""

import math
import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

START_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up training checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Model training and the corpus operators run hundreds of short jobs. The settings below reduce per-job overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "4m",
}
# Faster than TCP for Python workers. Local mode only: a cluster's temp directories may exceed the socket path limit.
LOCAL_DEFAULTS = {"spark.python.unix.domain.socket.enabled": "true"}
# These affect speed and memory, not results. Reading an input table applies any that the session has not set.
SQL_DEFAULTS = {
    # HotSpot does not JIT-compile larger methods. Above this size, Spark falls back from whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Up to this many partitions, Spark streams shuffle writes to disk. Above it, each task buffers the rows it has read.
_STREAMING_PARTITIONS = 200
_MAX_OVERFILL = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and any spark-submit configuration take precedence over `SQL_DEFAULTS`."""
    local_conf = (
        LOCAL_DEFAULTS
        if master and master.startswith("local") and os.name == "posix"
        else {}
    )
    builder = SparkSession.builder.appName("hazecast").config(
        map={**START_DEFAULTS, **local_conf, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_conf_defaults(spark, {**SQL_DEFAULTS, "spark.sql.session.timeZone": "UTC"})
    return spark


def apply_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for the config keys that are not set on the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def tasks_for(row_count: int, rows_per_task: int) -> int:
    """Return the number of shuffle partitions for `row_count` rows, targeting `rows_per_task` rows in each.

    A partition may hold up to eight times the target if that lets Spark write the shuffle without buffering it.
    """
    target_partitions = math.ceil(row_count / rows_per_task)
    return max(
        min(target_partitions, _STREAMING_PARTITIONS),
        math.ceil(target_partitions / _MAX_OVERFILL),
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.sql(f"SELECT CAST(NULL AS STRUCT<{schema}>) AS nothing")
        .select("nothing.*")
        .limit(0)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently to keep the cluster busy while any one of them is between stages."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
