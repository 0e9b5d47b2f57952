"""UTC date and epoch helpers. They use only integer arithmetic, so results are independent of time zone settings."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
# A day closes at 06:00 UTC on the next day. This is the cutoff for late readings.
CLOSE_AFTER_SECONDS = DAY_SECONDS + 6 * HOUR_SECONDS


class EpochRange(NamedTuple):
    """An inclusive range of epoch seconds."""

    first: int
    last: int


ALL_TIME = EpochRange(1 - 2**63, 2**63 - 1)


def utc_date(epoch_seconds: str = "dt") -> Column:
    """Convert a column or SQL expression in epoch seconds to a UTC date."""
    return F.expr(
        f"date_from_unix_date(try_cast(floor({epoch_seconds} / {DAY_SECONDS}) AS INT))"
    )


def epoch_to_timestamp(epoch_seconds: str = "dt") -> Column:
    """Convert epoch seconds to a timestamp, returning null on overflow rather than failing the job."""
    return F.expr(f"timestamp_micros(try_multiply({epoch_seconds}, 1000000L))")


def fetch_date() -> Column:
    """Return the UTC date of `fetched_at`."""
    return utc_date("unix_seconds(fetched_at)")


def day_start(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return int(datetime.combine(day, time.min, UTC).timestamp())


def in_date_range(first_day: date, last_day: date) -> Column:
    """Check whether `dt` is in the inclusive UTC date range. Supports Parquet predicate pushdown."""
    return F.expr(
        f"dt >= {day_start(first_day)} AND dt < {day_start(last_day) + DAY_SECONDS}"
    )


def in_epoch_ranges(ranges: Iterable[EpochRange]) -> Column:
    """Check whether `dt` is in any of the ranges. Supports Parquet predicate pushdown."""
    return F.expr(
        " OR ".join(f"dt >= {first}L AND dt <= {last}L" for first, last in ranges)
        or "false"
    )


def is_before_day(day: date) -> Column:
    """Check whether `dt` is before the start of a UTC day."""
    return F.expr(f"dt < {day_start(day)}")


def day_close_timestamp() -> Column:
    """Return the late-arrival cutoff timestamp for the day containing `dt`."""
    return epoch_to_timestamp(
        f"try_add(dt, {CLOSE_AFTER_SECONDS} - pmod(dt, {DAY_SECONDS}))"
    )


def is_late() -> Column:
    """Check whether a reading arrived at or after the cutoff for its day."""
    return F.col("fetched_at") >= day_close_timestamp()


def day_label(column: str = "date") -> Column:
    """Format a date as an English label such as 'Friday, Mar 06'."""
    return F.date_format(column, "EEEE, MMM dd")
