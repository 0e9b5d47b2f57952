"""Tests that streams produce the same tables regardless of micro-batch boundaries and restarts."""

import json
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from hazecast.operators.features import build_row_lag_features
from hazecast.operators.pairing import compute_daily_means_with_aqi
from hazecast.plans.repairs import repair_late_readings
from hazecast.queries import NOW
from hazecast.queries.sql import render_statement
from hazecast.sources.inputs import StreamingInputs
from hazecast.streaming.closed_days import (
    LANDING_DELAY,
    daily_rollup_stream,
    feature_stream,
)
from hazecast.streaming.forecasts import forecast_stream
from hazecast.streaming.freshness import freshness_stream
from hazecast.streaming.live_estimate import live_estimate_stream
from hazecast.streaming.pairs import pairing_stream
from hazecast.streaming.responses import response_stream
from tests.helpers import (
    assert_same_rows,
    data_folder,
    day,
    entry,
    append_input_files,
    timestamp_at,
    pollution,
    make_response,
    run_duckdb,
    stopping_at,
    values,
    weather,
)


@pytest.fixture(autouse=True)
def two_state_stores(spark):
    """Use two state stores: each commits in every micro-batch, and two are enough to exercise key partitioning."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def source():
    return data_folder("sf0.001")


@pytest.fixture
def inputs(spark, landing):
    return StreamingInputs(spark, str(landing), files_per_batch=1)


@pytest.fixture
def deliver(source, landing):
    """Return a function that writes selected random thirds of both feeds to the landing folder, out of time order."""

    def write_parts(kind, *parts):
        for seed, name in enumerate(
            [f"weather_{kind}.parquet", f"pollution_{kind}.parquet"]
        ):
            source_table = pq.read_table(f"{source}/{name}")
            (landing / name).mkdir(parents=True, exist_ok=True)
            for part in parts:
                row_indices = np.random.default_rng(seed).permutation(
                    len(source_table)
                )[part::3]
                pq.write_table(
                    source_table.take(row_indices),
                    landing / name / f"part{part}.parquet",
                )

    return write_parts


def assert_matches_reference_sql(actual_df, query_name, source):
    expected = run_duckdb(render_statement(query_name), source)
    common_columns = [
        column
        for column in expected.column_names
        if column not in ("is_today", "is_silent")
    ]
    assert_same_rows(actual_df.select(*common_columns), expected.select(common_columns))


def test_pairs_are_appended_exactly_once_across_batches_and_restarts(
    inputs, warehouse, deliver, source
):
    deliver("hourly", 0)
    pairing_stream(inputs, warehouse).run(NOW)
    deliver("hourly", 1, 2)
    for failure_point in [
        ("/pairing/readings/", False),
        ("/paired_readings/", False),
        ("/paired_readings/", True),
    ]:
        with stopping_at(*failure_point):
            pairing_stream(inputs, warehouse).run(NOW)
    pairing_stream(inputs, warehouse).run(NOW)
    assert_matches_reference_sql(
        warehouse.paired_readings.read(), "stream_hourly_join", source
    )


def test_duplicate_join_keys_produce_all_pairs_across_batches(
    inputs, warehouse, landing
):
    for batch_values in (range(300), range(300, 600)):
        append_input_files(
            landing, weather_hourly=[weather(1, temp=n) for n in batch_values]
        )
        append_input_files(
            landing, pollution_hourly=[pollution(1, co=n) for n in batch_values]
        )
    pairing_stream(inputs, warehouse).run()
    assert (
        warehouse.paired_readings.read()
        .selectExpr("count(*)", "count(DISTINCT temp, co)")
        .first()
        == (600**2,) * 2
    )


def test_on_time_reading_delivered_after_day_close_is_paired_once_and_repaired(
    inputs, warehouse, landing
):
    append_input_files(landing, weather_hourly=[weather(1), weather(1, 1), weather(2)])
    append_input_files(landing, pollution_hourly=[pollution(1, co=1), pollution(2)])
    for build_stream in (pairing_stream, feature_stream):
        build_stream(inputs, warehouse).run(timestamp_at(3, 12))
    append_input_files(
        landing,
        pollution_hourly=[
            pollution(1, 1, co=3, fetched_at=timestamp_at(2, 6 - 1 / 60))
        ],
    )
    for build_stream in (pairing_stream, feature_stream, pairing_stream):
        build_stream(inputs, warehouse).run(timestamp_at(3, 13))
    assert values(warehouse.paired_readings.read(), "co", by="dt") == [1, 3, 400]
    assert values(warehouse.stragglers.read(), "location_id", "date") == [(1, day(1))]

    readings = inputs.static().readings()
    repair_late_readings(readings, warehouse)
    assert values(warehouse.features.read(), "co", "co_lag_1_day") == [
        (2, None),
        (400, 2),
    ]
    assert_same_rows(
        warehouse.features.read(),
        build_row_lag_features(compute_daily_means_with_aqi(readings)).drop("pairs"),
    )


def test_rollup_applies_6am_cutoff_waits_for_landing_delay_and_never_updates_closed_days(
    inputs, warehouse, landing
):
    just_before_cutoff = timestamp_at(2, 6 - 1 / 3600)
    future_readings = [weather(400), weather(1, dt=2**63 - 1)]
    append_input_files(
        landing,
        weather_hourly=[weather(1), weather(1, 1), *future_readings],
        pollution_hourly=[pollution(1, co=1)],
    )
    daily_rollup_stream(inputs, warehouse).run(just_before_cutoff + LANDING_DELAY)
    assert warehouse.closed_days.read().count() == 0
    fetch_times = {3: just_before_cutoff, 99: timestamp_at(2, 6)}
    append_input_files(
        landing,
        pollution_hourly=[
            pollution(1, 1, co=co, fetched_at=ts) for co, ts in fetch_times.items()
        ],
    )
    daily_rollup_stream(inputs, warehouse).run(timestamp_at(2, 6) + LANDING_DELAY)
    assert values(warehouse.closed_days.read(), "date", "pairs", "co") == [
        (day(1), 2, 2)
    ]
    append_input_files(
        landing, weather_hourly=[weather(1, 2)], pollution_hourly=[pollution(1, 2)]
    )
    daily_rollup_stream(inputs, warehouse).run(timestamp_at(3))
    assert values(warehouse.closed_days.read(), "date", "pairs", "co") == [
        (day(1), 2, 2)
    ]
    assert values(warehouse.stragglers.read(), "date") == [day(1)]


def test_live_estimate_does_not_double_count_replayed_batches(
    inputs, warehouse, deliver, source
):
    deliver("hourly", 0, 1)
    live_estimate_stream(inputs, warehouse).run()
    deliver("hourly", 2)
    for failure_point in ("/totals/", "/live_estimates/"):
        with stopping_at(failure_point):
            live_estimate_stream(inputs, warehouse).run()
    live_estimate_stream(inputs, warehouse).run()
    assert_matches_reference_sql(
        warehouse.live_estimates.read(), "stream_today_estimate", source
    )


def test_live_estimate_date_is_monotonic_and_advances_only_on_matched_readings(
    inputs, warehouse, landing
):
    batches = [
        ([weather(2), weather(3)], [pollution(2)], (day(2), 1)),
        (
            [weather(1), weather(2, fetched_at=timestamp_at(30))],
            [pollution(1)],
            (day(2), 2),
        ),
        ([weather(2)], [pollution(3)], (day(3), 1)),
    ]
    for weather_rows, pollution_rows, expected in batches:
        append_input_files(
            landing, weather_hourly=weather_rows, pollution_hourly=pollution_rows
        )
        live_estimate_stream(inputs, warehouse).run()
        assert values(warehouse.live_estimates.read(), "date", "pairs") == [expected]


def test_deliveries_are_counted_exactly_once(inputs, warehouse, deliver, source):
    deliver("hourly", 0, 1)
    with stopping_at("/feed_deliveries/", after_commit=True):
        freshness_stream(inputs, warehouse).run(state_stores=3)
    deliver("hourly", 2)
    freshness_stream(inputs, warehouse).run()
    assert_matches_reference_sql(
        warehouse.feed_deliveries.read(), "stream_feed_freshness", source
    )
    assert (
        len(
            list(
                Path(warehouse.stream_folder("freshness")).glob(
                    "checkpoint/state/0/[0-9]*"
                )
            )
        )
        == 3
    )


def test_stale_or_failed_response_does_not_overwrite_readings(
    inputs, warehouse, landing
):
    def make_body(*temps):
        return json.dumps({"list": [entry(weather(1, temp=temp)) for temp in temps]})

    append_input_files(
        landing,
        weather_responses=[
            make_response(2, make_body(1, 2), fetched_at=timestamp_at(3))
        ],
        pollution_responses=[],
    )
    with stopping_at("/history_readings/", after_commit=True):
        response_stream(inputs, warehouse).run()
    # The truncated body is synthetic test data.
    stale_or_malformed = [
        make_response(9, make_body(3)),
        make_response(1, make_body(4), fetched_at=timestamp_at(3)),
        make_response(5, make_body(5)[:-1]),
    ]
    append_input_files(
        landing,
        weather_responses=[
            *stale_or_malformed,
            make_response(6, make_body(6), fetched_at=timestamp_at(4), http_status=500),
        ],
    )
    response_stream(inputs, warehouse).run()
    assert values(
        warehouse.history_readings.read(), "response_id", "temp", by="dt"
    ) == [(2, 2)]
    assert values(
        warehouse.quarantined_responses.read(), "verdict", by="response_id"
    ) == ["malformed", "http_error"]
