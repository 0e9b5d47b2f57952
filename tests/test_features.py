"""Tests for lag features, train/holdout splits and missing-value imputation."""

import random

import pandas as pd
import pyarrow as pa
import pytest

from hazecast.columns import FEATURE_TABLE_COLUMNS, FEATURES
from hazecast.operators import features, filling
from hazecast.operators.air_index import with_us_aqi
from hazecast.operators.history import compute_lag_mismatches
from hazecast.sources.schemas import DAILY_MEANS_SCHEMA
from tests.helpers import assert_same_rows, make_daily_row, day, table, values


def make_daily_df(spark, rows):
    return with_us_aqi(table(spark, DAILY_MEANS_SCHEMA, rows))


def series(spark, temps, location_id=1):
    return table(
        spark,
        DAILY_MEANS_SCHEMA,
        [make_daily_row(2 * n, location_id, temp=temp) for n, temp in enumerate(temps)],
    )


def test_feature_row_has_42_features_and_lags_correct_columns(spark):
    features_df = features.build_row_lag_features(
        make_daily_df(spark, [make_daily_row(1, wind_speed=7), make_daily_row(2)])
    )
    last_row = features_df.orderBy("date").collect()[-1]
    assert (len(FEATURES), tuple(features_df.columns)) == (42, FEATURE_TABLE_COLUMNS)
    assert (last_row.aqi_lag_1_day, last_row.wind_lag_1_day, last_row.month) == (
        last_row.us_aqi,
        7,
        3,
    )


def test_row_lookback_and_calendar_lags_differ_after_gap(spark):
    daily_df = make_daily_df(
        spark,
        [make_daily_row(n, temp=10 * n) for n in (1, 2, 4, 13, 23)]
        + [make_daily_row(24, location_id=2)],
    )
    assert values(features.build_row_lag_features(daily_df), "temp_lag_1_day") == [
        None,
        10,
        20,
        40,
        130,
        None,
    ]
    assert values(features.build_lookback_lag_features(daily_df), "temp_lag_1_day") == [
        None,
        10,
        20,
        40,
        None,
        None,
    ]
    assert values(features.build_calendar_lag_features(daily_df), "temp_lag_1_day") == [
        None,
        10,
        None,
        None,
        None,
        None,
    ]
    mismatch_counts = values(
        compute_lag_mismatches(daily_df),
        "compared_rows",
        "shifted_rows",
        "absent_rows",
        by=["location_id", "lag"],
    )
    assert mismatch_counts == [(4, 3, 3), (2, 2, 2), *[(0, 0, 0)] * 4]


def test_holdout_is_latest_20_percent_rounded_up(spark):
    sizes = (1, 10, 11, 15, 357)
    daily_df = make_daily_df(
        spark,
        [
            make_daily_row(n, location_id=size)
            for size in sizes
            for n in range(size + 7)
        ],
    )
    split_df = features.split_chronologically(features.build_row_lag_features(daily_df))
    holdout_stats_df = (
        features.filter_holdout_rows(split_df)
        .groupBy("location_id")
        .agg({"row_no": "min", "date": "count"})
    )
    actual = values(holdout_stats_df, "min(row_no)", "count(date)", by="location_id")
    assert actual == [(0, 1), (8, 2), (8, 3), (12, 3), (285, 72)]


def test_trailing_means_exclude_current_row_and_count_nulls_toward_window_size(spark):
    means_df = features.with_trailing_means(series(spark, [10, 20, *[None] * 7, 30]))
    assert values(means_df, "temp_7_day_avg") == [None, 10, *[15] * 6, 20, None]


def test_fills_forward_then_backward_per_location(spark):
    daily_df = series(spark, [None, 2, None, 4, None]).union(
        series(spark, [None], location_id=2)
    )
    assert values(
        filling.fill_daily_nulls(daily_df, ["temp"]), "temp", by=["location_id", "date"]
    ) == [2, 2, 2, 4, 4, None]


def test_masked_days_and_nulls_are_interpolated_by_row_position(spark):
    mask_df = table(
        spark,
        "location_id BIGINT, date DATE",
        [(1, day(4)), (1, day(4)), (1, day(5)), (2, day(2))],
    )
    masked_df = filling.mask_days(
        series(spark, [None, 1, 99, None, 4, None]), mask_df, ["temp"]
    )
    filled_df = filling.interpolate_days(masked_df, ["temp"])
    assert values(filled_df, "temp") == [None, 1, 2, 3, 4, 4]
    assert values(filled_df, "is_masked") == [False, False, True, False, False, False]


@pytest.mark.parametrize("span_seconds", [1, 7, 1000])
def test_time_bucketed_fill_matches_full_series_fill(spark, span_seconds):
    rng = random.Random(1)
    rows = [
        (
            location_id,
            dt,
            *(
                rng.random() if rng.random() < non_null_rate * location_id else None
                for non_null_rate in (0.3, 0.01)
            ),
        )
        for location_id in range(3)
        for dt in sorted(rng.sample(range(-100, 300), 150))
    ]
    readings_df = table(
        spark, "location_id BIGINT, dt BIGINT, a DOUBLE, b DOUBLE", rows
    )
    input_pdf = pd.DataFrame(rows, columns=readings_df.columns).set_index(
        ["location_id", "dt"]
    )
    filled_pdf = input_pdf.groupby("location_id").ffill().groupby("location_id").bfill()
    expected = filled_pdf.assign(
        filled=(filled_pdf.count(axis=1) - input_pdf.count(axis=1)).astype("int32")
    ).reset_index()
    assert_same_rows(
        filling.fill_reading_nulls(readings_df, ["a", "b"], span_seconds),
        pa.Table.from_pandas(expected),
    )


def test_repair_recomputes_next_seven_rows_and_matches_full_rebuild(spark):
    original_rows = {n: make_daily_row(n, temp=n) for n in range(30) if n != 20}
    changes = {
        3: make_daily_row(3, temp=None, pm2_5=5),
        20: make_daily_row(20, temp=-1),
    }
    stored_df = features.build_row_lag_features(
        make_daily_df(
            spark, [*original_rows.values(), make_daily_row(4, location_id=2)]
        )
    )
    repaired_df = features.recompute_affected_features(
        stored_df, make_daily_df(spark, changes.values())
    )
    assert values(repaired_df, "cause") == [
        "replaced",
        *["lagged"] * 7,
        "inserted",
        *["lagged"] * 7,
    ]
    rebuilt_df = features.with_trailing_means(
        features.build_row_lag_features(
            make_daily_df(spark, (original_rows | changes).values())
        )
    )
    assert_same_rows(
        repaired_df.drop("cause"),
        rebuilt_df.where(rebuilt_df.date.isin(values(repaired_df, "date"))),
    )
