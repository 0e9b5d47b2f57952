"""Repartition timestamped rows so that each partition holds a few weeks and a bounded number of rows."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.calendar import DAY_SECONDS
from hazecast.session import tasks_for

# Target number of rows per task.
ROWS_PER_TASK = 400_000
_MIN_ROWS_PER_TASK = 50_000
_WEEK_SECONDS = 7 * DAY_SECONDS
# Weeks map to this many buckets, wrapping around after about twenty years, so the collected counts stay small.
_WEEK_BUCKETS = 1024


def dealt_by_week(
    tables: Sequence[DataFrame], *key_columns: Column | str
) -> list[DataFrame]:
    """Co-partition the tables on a new `task` column. Rows with the same week and `key_columns` share a partition.

    Cumulative weekly row counts are split into equal ranges: a large week spans many partitions, and sparse weeks share
    one. Readings compress so well that partitions sized by shuffle bytes would each hold millions of rows.
    """
    bucket = F.expr(
        f"INT(pmod(coalesce(dt, 0), {_WEEK_BUCKETS * _WEEK_SECONDS}) DIV {_WEEK_SECONDS})"
    )
    row_buckets = reduce(
        DataFrame.union, (df.select(bucket.alias("slot")) for df in tables)
    )
    bucket_counts = dict(row_buckets.groupBy("slot").count().collect())
    bucket_sizes = [
        bucket_counts.get(bucket_id, 0) for bucket_id in range(_WEEK_BUCKETS)
    ]
    total_rows = sum(bucket_sizes)
    parallelism = row_buckets.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        2,
        min(parallelism, total_rows // _MIN_ROWS_PER_TASK),
        tasks_for(total_rows, ROWS_PER_TASK),
    )

    hash_fraction = F.pmod(F.xxhash64(*key_columns), F.lit(2**31)) / 2**31
    row_offset = (
        _bigint_array_literal(accumulate(bucket_sizes, initial=0))[bucket]
        + _bigint_array_literal(bucket_sizes)[bucket] * hash_fraction
    )
    task_id = (row_offset / max(math.ceil(total_rows / num_tasks), 1)).cast("INT")
    return [
        df.withColumn("task", task_id).repartitionById(num_tasks, "task")
        for df in tables
    ]


def _bigint_array_literal(values: Iterable[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("ARRAY<BIGINT>")
