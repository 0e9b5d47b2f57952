"""Find the time spans that a DataFrame covers, to prune scans of a much larger table."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.calendar import DAY_SECONDS, HOUR_SECONDS, EpochRange

# More ranges than this would make a filter that costs more than it saves.
MAX_SPANS = 64
# Epoch days are clamped to the years 1970 to 2242, which bounds the number of rows collected to the driver.
_LAST_DAY = 2**33 // DAY_SECONDS


def get_covering_spans(
    df: DataFrame, start_expr: str = "dt", end_expr: str = "dt"
) -> list[EpochRange]:
    """Return up to `MAX_SPANS` spans covering every row's epoch seconds from `start_expr` to `end_expr`.

    Only the widest gaps are excluded.
    """
    epoch_day = F.expr(
        f"least(greatest(({start_expr}) DIV {DAY_SECONDS}, 0), {_LAST_DAY})"
    )
    daily_bounds = (
        df.where(f"{start_expr} IS NOT NULL")
        .groupBy(epoch_day)
        .agg(F.expr(f"min({start_expr})"), F.expr(f"max({end_expr})"))
    )
    spans = sorted(EpochRange(start, end) for _, start, end in daily_bounds.collect())
    gaps = sorted(
        (later.first - earlier.last, i)
        for i, (earlier, later) in enumerate(pairwise(spans), 1)
    )
    split_indices = {
        0,
        len(spans),
        *(i for gap, i in gaps[1 - MAX_SPANS :] if gap > HOUR_SECONDS),
    }
    return [
        EpochRange(spans[i].first, max(span.last for span in spans[i:j]))
        for i, j in pairwise(sorted(split_indices))
    ]


def get_day_spans(df: DataFrame, date_column: str = "date") -> list[EpochRange]:
    """Return up to `MAX_SPANS` spans covering every row's full UTC day."""
    start_expr = f"unix_date({date_column}) * {DAY_SECONDS}L"
    return get_covering_spans(df, start_expr, f"{start_expr} + {DAY_SECONDS - 1}")
