"""Fill the holes in a series. Nothing here creates a row or looks at another location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.columns import DAY_KEY, READING_KEY
from hazecast.functions.calendar import DAY_SECONDS
from hazecast.operators.features import LOCATION_DATE_WINDOW

_FRAME_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FRAME_UNBOUNDED = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def fill_daily_nulls(
    days: DataFrame, measures: Sequence[str], series: Sequence[str] = ("location_id",)
) -> DataFrame:
    """Within each daily series, replace a null by the nearest earlier value, else by the nearest later one."""
    order = f"PARTITION BY {', '.join(series)} ORDER BY date"
    filled = "coalesce(last({0}, true) OVER ({1} {2}), first({0}, true) OVER ({1} {3}))"
    return days.withColumns(
        {
            name: F.expr(
                filled.format(name, order, _FRAME_THROUGH_CURRENT, _FRAME_UNBOUNDED)
            )
            for name in measures
        }
    )


def fill_reading_nulls(
    readings: DataFrame, measures: Sequence[str], span_seconds: int = 7 * DAY_SECONDS
) -> DataFrame:
    """Fill like `fill_days`, in series of any length with one row per location and second.

    A series is cut into spans of time, so that no task holds more than `span_seconds` rows of it. Each span is filled
    within itself; what it must inherit is worked out on a table with one row per span. `filled` counts the measures
    of a row that got a value.
    """
    spanned = readings.withColumn("span", F.expr(f"floor(dt / {span_seconds})"))
    # The join below implies this filter for one of its sides only. Stated for both, they share one scan and shuffle.
    spans = spanned.where("location_id IS NOT NULL AND span IS NOT NULL").repartition(
        "location_id", "span"
    )
    ends = spans.groupBy("location_id", "span").agg(
        *(
            F.expr(
                f"{pick}({name}, dt) FILTER (WHERE {name} IS NOT NULL) AS {name}_{end}"
            )
            for name in measures
            for pick, end in (("min_by", "first"), ("max_by", "last"))
        )
    )
    across = "PARTITION BY location_id ORDER BY span"
    inherited = ends.selectExpr(
        "location_id AS heir_location",
        "span AS heir_span",
        *(
            f"""coalesce(last({name}_last, true) OVER ({across} {_FRAME_BEFORE_CURRENT}),
                         first({name}_first, true) OVER ({across} {_FRAME_UNBOUNDED})) AS {name}_inherited"""
            for name in measures
        ),
    )
    within = f"PARTITION BY location_id, span ORDER BY dt {_FRAME_THROUGH_CURRENT}"
    joined = spans.join(
        inherited, F.expr("location_id = heir_location AND span = heir_span")
    )
    return joined.selectExpr(
        *READING_KEY,
        *(
            f"coalesce(last({name}, true) OVER ({within}), {name}_inherited) AS {name}"
            for name in measures
        ),
        " + ".join(
            f"INT({name} IS NULL AND {name}_inherited IS NOT NULL)" for name in measures
        )
        + " AS filled",
    )


def mask_days(days: DataFrame, masked: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Blank the measures on the days that `masked` lists, however often, and add `is_masked`."""
    listed = masked.select(*DAY_KEY).distinct().withColumn("is_masked", F.lit(True))
    blanked = {name: F.expr(f"IF(is_masked, NULL, {name})") for name in measures}
    return days.join(listed, list(DAY_KEY), "left").withColumns(
        {**blanked, "is_masked": F.expr("is_masked IS TRUE")}
    )


def interpolate_days(days: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Put each null on the straight line between its neighbours, by row position.

    Nulls before a location's first value stay. Nulls after its last value take that value.
    """

    def nearest_points(direction: str, side: str) -> list[str]:
        # Looking ahead is looking back in descending order. A frame that is open at its far end is quadratic.
        frame = f"{LOCATION_DATE_WINDOW} {direction} {_FRAME_THROUGH_CURRENT}"
        return [
            f"last(IF({name} IS NULL, NULL, {what}), true) OVER ({frame}) AS {name}_{side}{suffix}"
            for name in measures
            for what, suffix in ((name, ""), ("position", "_at"))
        ]

    def on_line(name: str) -> str:
        share = f"try_divide(position - {name}_before_at, {name}_after_at - {name}_before_at)"
        return f"coalesce({name}, {name}_before + ({name}_after - {name}_before) * {share}, {name}_before) AS {name}"

    return (
        days.selectExpr("*", f"row_number() OVER ({LOCATION_DATE_WINDOW}) AS position")
        .selectExpr("*", *nearest_points("ASC", "before"))
        .selectExpr("*", *nearest_points("DESC", "after"))
        .selectExpr(
            *(
                on_line(column) if column in measures else column
                for column in days.columns
            )
        )
    )
