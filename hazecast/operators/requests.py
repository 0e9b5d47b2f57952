"""Plan the history requests for a backfill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.calendar import DAY_SECONDS
from hazecast.sources.inputs import FeedPair

# The provider returns at most one week of weather data per request.
WEATHER_WINDOW_SECONDS = 7 * DAY_SECONDS

_REQUEST_KEY = ["location_id", "feed", "range_start", "range_end"]
_COLUMNS = ("location_id", "feed", "window_no", "range_start", "range_end")


def build_backfill_requests(locations: DataFrame) -> DataFrame:
    """Split each location's backfill range into weekly weather requests and a single pollution request.

    Ranges are inclusive, so each weather window starts one second after the previous one ends.
    """
    backfill_locations = locations.where("backfill_start < backfill_end")
    window_starts = (
        f"sequence(backfill_start, backfill_end - 1, {WEATHER_WINDOW_SECONDS + 1})"
    )
    weather = backfill_locations.selectExpr(
        "*", f"posexplode({window_starts}) AS (window_no, range_start)"
    ).withColumn(
        "range_end",
        F.expr(f"least(range_start + {WEATHER_WINDOW_SECONDS}, backfill_end)"),
    )
    pollution = backfill_locations.selectExpr(
        "*",
        "0 AS window_no",
        "backfill_start AS range_start",
        "backfill_end AS range_end",
    )
    return FeedPair(weather, pollution).stacked().select(*_COLUMNS)


def find_pending_requests(requests: DataFrame, parsed_responses: FeedPair) -> DataFrame:
    """Return the requests with no usable response, with their number of `attempts` and `last_status`."""
    responses = FeedPair(*(df.drop("list") for df in parsed_responses)).stacked()
    outcomes = responses.groupBy(*_REQUEST_KEY).agg(
        F.expr("count(*) AS attempts"),
        F.expr("bool_or(fault IS NULL) AS is_done"),
        F.expr("max_by(http_status, struct(fetched_at, response_id)) AS last_status"),
    )
    pending = requests.join(outcomes, _REQUEST_KEY, "left").where("is_done IS NOT TRUE")
    return pending.selectExpr(
        *_COLUMNS, "coalesce(attempts, 0) AS attempts", "last_status"
    )
