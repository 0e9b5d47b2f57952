"""Native Spark expressions for the US Air Quality Index of a pollutant concentration.

Concentrations are used as is, without truncation or unit conversion. A value that is negative, between two bands or
above the last band has a null sub-index. The result is a training label, not a regulatory index.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The US EPA breakpoints: the index range of bands 1 to 7, and each pollutant's concentration range in those bands.
INDEX_RANGES = (
    (0, 50),
    (51, 100),
    (101, 150),
    (151, 200),
    (201, 300),
    (301, 400),
    (401, 500),
)
CONCENTRATION_RANGES = {
    "pm2_5": (
        (0, 12),
        (12.1, 35.4),
        (35.5, 55.4),
        (55.5, 150.4),
        (150.5, 250.4),
        (250.5, 350.4),
        (350.5, 500.4),
    ),
    "pm10": (
        (0, 54),
        (55, 154),
        (155, 254),
        (255, 354),
        (355, 424),
        (425, 504),
        (505, 604),
    ),
    "o3": ((0, 0.054), (0.055, 0.070), (0.071, 0.085), (0.086, 0.105), (0.106, 0.200)),
    "no2": (
        (0, 53),
        (54, 100),
        (101, 360),
        (361, 649),
        (650, 1249),
        (1250, 1649),
        (1650, 2049),
    ),
    "so2": (
        (0, 35),
        (36, 75),
        (76, 185),
        (186, 304),
        (305, 604),
        (605, 804),
        (805, 1004),
    ),
    "co": (
        (0, 4.4),
        (4.5, 9.4),
        (9.5, 12.4),
        (12.5, 15.4),
        (15.5, 30.4),
        (30.5, 40.4),
        (40.5, 50.4),
    ),
}
POLLUTANTS = tuple(CONCENTRATION_RANGES)

# Tolerance for breakpoint comparisons, so floating-point summation order cannot move a mean out of its band.
TOLERANCE = 1e-9


def band(pollutant: str) -> Column:
    """Return the 1-based band number for the `pollutant` column, or null if the value is outside all bands."""
    return _case_when(
        [
            f"WHEN {pollutant} < {low - TOLERANCE}D THEN NULL WHEN {pollutant} <= {high + TOLERANCE}D THEN {band_num}"
            for band_num, (low, high) in enumerate(
                CONCENTRATION_RANGES[pollutant], start=1
            )
        ]
    )


def sub_index(pollutant: str) -> Column:
    """Return the unrounded sub-index for the `pollutant` column, linearly interpolated within its band."""
    branches = []
    for (low, high), (index_low, index_high) in zip(
        CONCENTRATION_RANGES[pollutant], INDEX_RANGES
    ):
        slope = (index_high - index_low) / (high - low)
        branches += [
            f"WHEN {pollutant} < {low - TOLERANCE}D THEN NULL",
            f"WHEN {pollutant} <= {low + TOLERANCE}D THEN {index_low}D",
            f"WHEN {pollutant} < {high - TOLERANCE}D THEN {slope}D * ({pollutant} - {low}D) + {index_low}D",
            f"WHEN {pollutant} <= {high + TOLERANCE}D THEN {slope * (high - low) + index_low}D",
        ]
    return _case_when(branches)


def _case_when(branches: list[str]) -> Column:
    """Build a CASE expression, referenced twice so subexpression elimination generates a separate method for it.

    A single method with all six pollutants is too large to JIT-compile, which makes the stage twenty times slower.
    """
    case_expr = F.expr(f"CASE {' '.join(branches)} END")
    return F.least(case_expr, case_expr)
