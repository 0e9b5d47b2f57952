"""Join weather and pollution readings on location and exact second, and aggregate the pairs by day.

Duplicate keys fan out: m weather and n pollution readings for one location and second produce m * n pairs. The daily
means avoid that join by aggregating each second to sums and counts, then weighting one feed's totals by the other
feed's row count. Each location-day is aggregated in one task unless it is skewed, in which case it is pre-aggregated
map-side and shuffled by second, so neither a high-volume location nor a heavily duplicated reading overloads a task.
"""

import heapq
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.columns import DAY_KEY, MEASURES, READING_KEY, WEATHER_MEASURES
from hazecast.functions.calendar import epoch_to_timestamp, utc_date
from hazecast.operators.air_index import with_us_aqi
from hazecast.operators.weeks import dealt_by_week
from hazecast.session import tasks_for
from hazecast.sources.inputs import FeedPair
from hazecast.workspace import materialize

# Per-second aggregate columns and their types. They are additive across batches of readings.
TOTALS_COLUMN_TYPES = {
    "weather_rows": "BIGINT",
    "pollution_rows": "BIGINT",
    **{f"{measure}_sum": "DOUBLE" for measure in MEASURES},
    **{f"{measure}_count": "BIGINT" for measure in MEASURES},
}
SECOND_TOTALS_SCHEMA = "location_id BIGINT, dt BIGINT, " + ", ".join(
    f"{name} {data_type}" for name, data_type in TOTALS_COLUMN_TYPES.items()
)
IS_PAIRED = "weather_rows > 0 AND pollution_rows > 0"
# A join key with more than TILE_SIDE**2 pairs is salted into tiles of that size, about TILES_PER_TASK per task.
TILE_SIDE, TILES_PER_TASK = 256, 16
_MAX_SALTED_JOIN_TASKS = 100_000
# Target number of readings per aggregation task. A day with far more is treated as skewed.
READINGS_PER_TASK = 400_000
_MIN_READINGS_PER_TASK = 50_000
# Day keys are hashed into this many buckets, so the collected counts stay small however many days there are.
_DAY_BUCKETS = 4096
# With fewer buckets per task than this, whole buckets are too coarse to balance the load.
_MIN_BUCKETS_PER_TASK = 4


def join_readings(readings: FeedPair, by_week: bool = False) -> DataFrame:
    """Inner-join the feeds into one row per pair, with its 11 measures and `datetime`. Unmatched readings are dropped.

    Adaptive query execution detects skew from a join's input size, so it misses a few thousand duplicates that fan out
    to millions of pairs. The keys are therefore counted first, and hot keys are salted across many tasks.

    With `by_week`, each task joins a bounded number of readings from a few weeks, so the output can be written
    partitioned by time without another shuffle.
    """

    def join_feeds(feeds: FeedPair) -> DataFrame:
        weather, pollution = dealt_by_week(feeds, *join_key) if by_week else feeds
        return weather.join(
            pollution, ["task", *join_key] if by_week else join_key
        ).select(*join_key, *MEASURES)

    join_key = list(READING_KEY)
    # A heavily duplicated key in just one feed produces no pairs but is still hot: one task would sort all its rows.
    is_hot = f"DOUBLE(greatest(weather_rows, 1)) * greatest(pollution_rows, 1) > {TILE_SIDE**2}"
    hot_key_totals = second_totals(readings.stacked()).where(is_hot)
    tile_count_exprs = (
        f"ceil({feed}_rows / {TILE_SIDE}) AS {feed}_tiles" for feed in FeedPair._fields
    )
    hot_keys = materialize(hot_key_totals.selectExpr(*join_key, *tile_count_exprs))
    num_hot_keys, num_tiles = hot_keys.selectExpr(
        "count(*)", "sum(weather_tiles * pollution_tiles)"
    ).first()
    pairs = join_feeds(
        FeedPair(*(df.join(hot_keys, join_key, "left_anti") for df in readings))
        if num_hot_keys
        else readings
    )
    if num_tiles:
        pairs = pairs.union(
            _join_with_salting(
                readings,
                hot_keys.where("weather_tiles * pollution_tiles > 0"),
                num_tiles,
            )
        )
    return pairs.select(*join_key, *MEASURES, epoch_to_timestamp().alias("datetime"))


def _join_with_salting(
    readings: FeedPair, hot_keys: DataFrame, num_tiles: int
) -> DataFrame:
    """Join hot keys by salting both feeds and replicating each reading across the other feed's salt values."""
    salted_key = [*READING_KEY, "weather_tile", "pollution_tile"]

    def salt_and_replicate(rows: DataFrame, feed: str, other_feed: str) -> DataFrame:
        # Exact duplicates can only be salted by row position. Materialize the salt to keep it stable across task retries.
        salt = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.col(f"{feed}_tiles")
        )
        salted = materialize(
            rows.join(hot_keys, list(READING_KEY)).withColumn(f"{feed}_tile", salt)
        )
        replicated = salted.selectExpr(
            "*", f"explode(sequence(0, {other_feed}_tiles - 1)) AS {other_feed}_tile"
        )
        return replicated.repartition(
            min(num_tiles // TILES_PER_TASK + 1, _MAX_SALTED_JOIN_TASKS), *salted_key
        )

    weather = salt_and_replicate(readings.weather, "weather", "pollution")
    pollution = salt_and_replicate(readings.pollution, "pollution", "weather")
    return weather.join(pollution, salted_key).select(*READING_KEY, *MEASURES)


def second_totals(
    stacked_readings: DataFrame, *extra_aggregates: Column, by_date: bool = False
) -> DataFrame:
    """Aggregate both feeds' stacked readings into the `TOTALS_COLUMN_TYPES` columns per location, `date` and second.

    With `by_date`, rows are range-partitioned by date, so the totals can be written partitioned by time without
    another shuffle.
    """
    return _aggregate_by_second(
        stacked_readings,
        F.expr("count_if(feed = 'weather') AS weather_rows"),
        F.expr("count_if(feed = 'pollution') AS pollution_rows"),
        *(F.expr(f"sum({measure}) AS {measure}_sum") for measure in MEASURES),
        *(F.expr(f"count({measure}) AS {measure}_count") for measure in MEASURES),
        *extra_aggregates,
        by_date=by_date,
    )


def find_paired_seconds(stacked_readings: DataFrame) -> DataFrame:
    """Return each location and second present in both feeds, with its `date`. Measure columns are not required."""
    is_paired = F.expr(
        "bool_or(feed = 'weather') AND bool_or(feed = 'pollution') AS is_paired"
    )
    return (
        _aggregate_by_second(stacked_readings, is_paired)
        .where("is_paired")
        .drop("is_paired")
    )


def add_totals(totals: DataFrame) -> DataFrame:
    """Sum the totals of several batches of readings into one row per location and second."""
    return _aggregate_by_second(
        totals, *(F.expr(f"sum({name}) AS {name}") for name in TOTALS_COLUMN_TYPES)
    )


def _aggregate_by_second(
    rows: DataFrame, *aggregates: Column, by_date: bool = False
) -> DataFrame:
    """Aggregate a batch or stream by location, date and second. Batch input is counted first to size the partitions.

    Most seconds have one reading per feed. Map-side aggregation would hold a task's whole input in memory for no gain
    and scatter each day across all partitions, forcing the daily rollup to shuffle every row again.
    """
    group_key = (*DAY_KEY, "dt")
    with_date = rows.withColumn("date", utc_date())
    if rows.isStreaming:
        return with_date.groupBy(*group_key).agg(*aggregates)
    bucket = F.pmod(F.xxhash64(*DAY_KEY), F.lit(_DAY_BUCKETS))
    bucket_counts = dict(with_date.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    spark = rows.sparkSession
    min_tasks = max(
        2,
        min(
            spark.sparkContext.defaultParallelism, total_rows // _MIN_READINGS_PER_TASK
        ),
    )
    num_tasks = max(min_tasks, tasks_for(total_rows, READINGS_PER_TASK))
    skewed_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > READINGS_PER_TASK + 2 * total_rows / _DAY_BUCKETS
    ]

    def repartition_and_aggregate(df: DataFrame) -> DataFrame:
        if (
            not by_date
            and min_tasks < num_tasks <= _DAY_BUCKETS // _MIN_BUCKETS_PER_TASK
        ):
            # These tasks are at capacity, and plain hash partitioning would overload some with several high-volume days.
            bucket_sizes = Counter(
                {
                    bucket_id: bucket_counts[bucket_id]
                    for bucket_id in bucket_counts.keys() - skewed_buckets
                }
            )
            partitioned = df.withColumn(
                "task", _assign_buckets_to_tasks(bucket_sizes, num_tasks)[bucket]
            ).repartitionById(num_tasks, "task")
            return (
                partitioned.groupBy(
                    "task", "location_id", utc_date().alias("date"), "dt"
                )
                .agg(*aggregates)
                .drop("task")
            )
        partitioned = (
            df.repartitionByRange(num_tasks, "date", "location_id")
            if by_date
            else df.repartition(num_tasks, *DAY_KEY)
        )
        return partitioned.groupBy(*group_key).agg(*aggregates)

    if skewed_buckets:
        skewed_result = (
            with_date.where(bucket.isin(skewed_buckets))
            .groupBy(*group_key)
            .agg(*aggregates)
        )
        return repartition_and_aggregate(
            with_date.where(~bucket.isin(skewed_buckets))
        ).union(skewed_result)
    return repartition_and_aggregate(with_date)


def _assign_buckets_to_tasks(bucket_sizes: Counter, num_tasks: int) -> Column:
    """Return an array mapping buckets to tasks. Buckets are assigned greedily, largest first, to the least loaded task."""
    load_heap = [(0, task_id) for task_id in range(num_tasks)]
    task_by_bucket = [0] * _DAY_BUCKETS
    for bucket_id, size in bucket_sizes.most_common():
        load, task_by_bucket[bucket_id] = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, task_by_bucket[bucket_id]))
    return F.split(F.lit(",".join(map(str, task_by_bucket))), ",").cast("ARRAY<INT>")


def compute_means_from_totals(
    totals: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Compute the `pairs` count and each measure's mean over those pairs, per location and UTC date with any pair."""

    def weighted_mean(measure: str) -> Column:
        weight_column = (
            "pollution_rows" if measure in WEATHER_MEASURES else "weather_rows"
        )
        return F.expr(
            f"try_divide(sum({measure}_sum * {weight_column}), sum({measure}_count * {weight_column})) AS {measure}"
        )

    paired = totals.where(f"{IS_PAIRED} AND dt IS NOT NULL")
    return paired.groupBy("location_id", utc_date().alias("date")).agg(
        F.expr("sum(weather_rows * pollution_rows) AS pairs"),
        *map(weighted_mean, MEASURES),
        *extra_aggregates,
    )


def compute_daily_measures(readings: FeedPair) -> DataFrame:
    """Compute daily means of the paired readings."""
    return compute_means_from_totals(second_totals(readings.stacked()))


def compute_daily_means_with_aqi(readings: FeedPair) -> DataFrame:
    """Compute daily means of the paired readings and the AQI of those means."""
    return with_us_aqi(compute_daily_measures(readings))
