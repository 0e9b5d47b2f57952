"""Tests for history response parsing and backfill requests. All bodies, including malformed ones, are synthetic."""

from hazecast.queries import ingest
from hazecast.sources.responses import (
    judge_responses,
    readings,
    unpack_responses,
    filter_unusable_responses,
)
from hazecast.sources.schemas import RESPONSES_SCHEMA, WEATHER
from tests.helpers import append_input_files, timestamp_at, make_response, table, values

VALID_WEATHER_ENTRY = '{"dt":1,"main":{"temp":2.5,"humidity":3},"wind":{"speed":4}}'


def make_responses_df(spark, *bodies):
    return table(
        spark,
        RESPONSES_SCHEMA,
        [make_response(response_id, body) for response_id, body in enumerate(bodies)],
    )


def test_classifies_response_bodies(spark):
    valid = f'{{"list":[{VALID_WEATHER_ENTRY}]}}'
    expected = {
        valid: "ok",
        f' \n{{ "more" : {{"list": 1}}, "more": 2,\r\n\t"list" : [ {VALID_WEATHER_ENTRY} ] }}\n': "ok",
        f'{{"list":[{VALID_WEATHER_ENTRY},{{"dt":2}}]}}': "incomplete",
        '{"list":[null]}': "incomplete",
        **dict.fromkeys(
            ["{}", '{"list":[]}', '{"list":null}', '{"list":5}', '{"list":"[{}]"}'],
            "empty",
        ),
        **dict.fromkeys(
            [
                f'{{"list":{VALID_WEATHER_ENTRY}}}',
                f'{{"LIST":[{VALID_WEATHER_ENTRY}]}}',
                '{"list":""}',
            ],
            "empty",
        ),
        **dict.fromkeys(
            [None, "", " ", "null", "5", '""', "[]", f"[{valid}]", "<html></html>"],
            "malformed",
        ),
        **dict.fromkeys(
            [
                valid[:-1],
                valid[:-2],
                valid[:20],
                valid + "x",
                valid + "}",
                valid + "]}",
            ],
            "malformed",
        ),
        **dict.fromkeys(
            [
                valid * 2,
                f"{valid},{valid}",
                "{'list':[]}",
                '{"a":NaN}',
                '{"list":[{},]}',
            ],
            "malformed",
        ),
        **dict.fromkeys(
            [
                valid + '],"x":[1',
                valid + '],"closed":true} junk',
                '{}],"parts":[{},' + valid,
            ],
            "malformed",
        ),
        **dict.fromkeys(
            [valid.replace("2.5", "1e999"), valid.replace(":1,", ":1.0,")], "incomplete"
        ),
        valid.replace("2.5", '"warm","unused":1,"unused":2'): "incomplete",
    }
    actual = values(
        judge_responses(make_responses_df(spark, *expected), WEATHER),
        "verdict",
        by="response_id",
    )
    assert dict(zip(expected, actual)) == expected


def test_type_mismatch_nulls_only_the_affected_field(spark):
    expected = {
        '{"dt":1,"main":{"temp":"7","humidity":3},"wind":5}': (1, None, 3, None),
        '{"dt":"2","main":[1,{"temp":9}],"wind":{"speed":1e2}}': (
            None,
            None,
            None,
            100,
        ),
        '{"dt":2.5,"main":{"temp":"NaN","humidity":true},"wind":{"speed":{"x":1}}}': (
            None,
            None,
            None,
            None,
        ),
        '{"DT":3,"main":{"Temp":1,"humidity":-9999},"wind":{"speed":""}}': (
            None,
            None,
            -9999,
            None,
        ),
        **dict.fromkeys(
            ["5", "null", '"{\\"dt\\":4}"', f"[{VALID_WEATHER_ENTRY}]"],
            (None, None, None, None),
        ),
        '{"dt":1.0,"main":{"temp":1e999,"humidity":-1e999},"wind":{"speed":4,"a":1,"a":"\\\\"}}': (
            None,
            None,
            None,
            4,
        ),
        '"{\\u0022dt\\u0022:4}"': (None, None, None, None),
        VALID_WEATHER_ENTRY: (1, 2.5, 3, 4),
    }
    unpacked_df = unpack_responses(
        make_responses_df(spark, f'{{"list":[{",".join(expected)}]}}'), WEATHER
    )
    actual = values(
        readings(unpacked_df, WEATHER),
        "dt",
        "temp",
        "humidity",
        "wind_speed",
        by="entry_no",
    )
    assert actual == list(expected.values())


def test_failed_responses_produce_no_readings_and_retain_their_body(spark):
    body = f'{{"list":[{VALID_WEATHER_ENTRY}]}}'
    rows = [
        make_response(1, body, http_status=500),
        make_response(2, body, http_status=None),
        make_response(3, body[:-1]),
    ]
    unpacked_df = unpack_responses(
        table(spark, RESPONSES_SCHEMA, [*rows, make_response(4, "{}")]), WEATHER
    )
    assert readings(unpacked_df, WEATHER).count() == 0
    actual = values(
        filter_unusable_responses(unpacked_df), "verdict", "body", by="response_id"
    )
    assert actual == [
        ("http_error", body),
        ("http_error", body),
        ("malformed", body[:-1]),
    ]


def test_multi_megabyte_body_is_fully_parsed(spark):
    body = '{"list":[' + ",".join([VALID_WEATHER_ENTRY] * 50_000) + "]}"
    assert (
        readings(
            unpack_responses(make_responses_df(spark, body), WEATHER), WEATHER
        ).count()
        == 50_000
    )


def test_backfill_windows_cover_range_without_overlap(spark, landing):
    ranges = [
        (1730073600, 1761436800),
        (0, 604801),
        (0, 604802),
        (5, 5),
        (9, 1),
        (None, 7),
    ]
    folder = append_input_files(
        landing,
        locations=[
            (n, None, 0, 0, start, end) for n, (start, end) in enumerate(ranges)
        ],
    )
    requests_df = ingest.backfill_windows(spark, folder)
    weekly_windows = values(
        requests_df.where("feed = 'weather'"),
        "range_start",
        "range_end",
        by=["location_id", "window_no"],
    )
    assert weekly_windows[51:] == [
        (1760918451, 1761436800),
        (0, 604800),
        (0, 604800),
        (604801, 604802),
    ]
    assert (
        values(
            requests_df.where("feed = 'pollution'"),
            "range_start",
            "range_end",
            by="location_id",
        )
        == ranges[:3]
    )


def test_resume_plan_includes_only_requests_without_usable_response(spark, landing):
    folder = append_input_files(
        landing,
        locations=[(n, None, 0, 0, 0, 100) for n in (1, 2)],
        weather_responses=[
            make_response(1, "{}"),
            make_response(2, None, http_status=500, fetched_at=timestamp_at(2)),
            make_response(3, "{", location_id=2),
            make_response(4, None, location_id=2, http_status=None),
        ],
        pollution_responses=[
            make_response(1, "{}", range_end=99),
            make_response(2, "{}", location_id=2),
        ],
    )
    actual = values(
        ingest.backfill_resume_plan(spark, folder),
        "feed",
        "attempts",
        "last_status",
        by="location_id",
    )
    assert actual == [("pollution", 0, None), ("weather", 2, None)]
