"""Tests for CSV upload parsing. All test data, including malformed lines, is synthetic."""

from hazecast.sources.schemas import INPUT_TABLE_SCHEMAS
from hazecast.sources.uploads import (
    select_invalid_lines,
    parse_upload_lines,
    select_valid_days,
    deduplicate_uploaded_days,
)
from tests.helpers import day, timestamp_at, table, values


def line(when="2026-03-01", temp="1"):
    return ",".join([when, temp, *["2"] * 10])


def parse_uploads(spark, *uploads):
    return parse_upload_lines(
        table(spark, INPUT_TABLE_SCHEMAS["daily_uploads"], uploads)
    )


def make_upload(*lines, upload_id=1, at=1):
    return (upload_id, 1, timestamp_at(at), "\n".join(["header", *lines]))


def test_normalizes_dates_to_utc(spark):
    expected = {
        " 2026-03-01 ": day(1),
        "2026-03-01 23:59:59": day(1),
        "2026-03-01 18:00:00-06:00": day(2),
        "2026-03-01 17:59:59-06:00": day(1),
        "2026-03-01 05:29:59+05:30": day(0),
        "2026-03-01 23:45:00-00:15": day(2),
    }
    parsed_df = parse_uploads(spark, make_upload(*map(line, expected)))
    assert values(select_valid_days(parsed_df), "date", by="line_no") == list(
        expected.values()
    )


def test_parses_numeric_fields(spark):
    expected = {
        " 1.5 ": 1.5,
        "-2": -2,
        "+.5": 0.5,
        "3.": 3,
        "1E-2": 0.01,
        "": None,
        "  ": None,
        "NaN": None,
    }
    parsed_df = parse_uploads(
        spark, make_upload(*(line(temp=text) for text in expected))
    )
    assert values(select_valid_days(parsed_df), "temp", by="line_no") == list(
        expected.values()
    )


def test_quarantines_invalid_lines_unchanged(spark):
    invalid_dates = [
        "2026-02-30",
        "01/03/2026",
        "2026-3-1",
        "2026-03-01 24:00:00",
        "2026-03-01T00:00:00",
        "",
        "date",
    ]
    invalid_numbers = [
        "n/a",
        "nan",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1 2",
        "\t1",
        '"1"',
        ".",
    ]
    invalid_lines = [
        *map(line, invalid_dates),
        *(line(temp=text) for text in invalid_numbers),
        line() + ",3",
        line()[:-2],
        " ",
    ]
    parsed_df = parse_uploads(spark, make_upload(*invalid_lines))
    assert select_valid_days(parsed_df).count() == 0
    assert (
        values(select_invalid_lines(parsed_df), "line", by="line_no") == invalid_lines
    )


def test_skips_header_and_empty_lines_but_preserves_line_numbers(spark):
    csv_text = f"{line()}\r\n\r\n{line()}\r\n\n{line()}\n"
    parsed_df = parse_uploads(
        spark,
        (1, 1, timestamp_at(1), csv_text),
        (2, 1, timestamp_at(1), None),
        (3, 1, timestamp_at(1), ""),
    )
    assert values(parsed_df, "line_no", "is_valid", by="line_no") == [
        (3, True),
        (5, True),
    ]


def test_deduplication_keeps_last_valid_line_of_latest_upload_including_nulls(spark):
    parsed_df = parse_uploads(
        spark,
        make_upload(line(temp="1"), upload_id=9, at=1),
        make_upload(line(temp="2"), upload_id=1, at=2),
        make_upload(line(temp="3"), line(temp=""), line(temp="n/a"), upload_id=2, at=2),
    )
    assert values(deduplicate_uploaded_days(parsed_df), "upload_id", "temp") == [
        (2, None)
    ]
