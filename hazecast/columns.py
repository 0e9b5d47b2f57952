"""Column names shared by all jobs."""

from typing import NamedTuple

DAY_KEY = ("location_id", "date")
READING_KEY = ("location_id", "dt")

WEATHER_MEASURES = ("temp", "humidity", "wind_speed")
CONCENTRATIONS = ("co", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")
# `aqi` is the provider's own scale from 1 to 5. It is unrelated to the label, `us_aqi`.
POLLUTION_MEASURES = ("aqi", *CONCENTRATIONS)
MEASURES = WEATHER_MEASURES + POLLUTION_MEASURES
PARTICULATES = ("pm2_5", "pm10")

LABEL = "us_aqi"
DAILY_SERIES = (*MEASURES, LABEL)

LAG_STEPS = (1, 3, 7)
# Maps each lag column prefix to its source daily series.
LAG_SOURCES = {
    "aqi": "us_aqi",
    "temp": "temp",
    "wind": "wind_speed",
    "humidity": "humidity",
    "so2": "so2",
    "nh3": "nh3",
    "no2": "no2",
    "co": "co",
    "pm10": "pm10",
    "pm2_5": "pm2_5",
}


class Lag(NamedTuple):
    """A lag feature: column `name` holds the value of `source` from `steps` rows or days earlier."""

    name: str
    source: str
    steps: int


LAGS = tuple(
    Lag(f"{prefix}_lag_{steps}_day", source, steps)
    for prefix, source in LAG_SOURCES.items()
    for steps in LAG_STEPS
)
LAG_COLUMNS = tuple(lag.name for lag in LAGS)

FEATURES = (*MEASURES, *LAG_COLUMNS, "month")
FEATURE_TABLE_COLUMNS = (*DAY_KEY, *DAILY_SERIES, *LAG_COLUMNS, "month")
# Extra columns in a rebuilt feature table, each mapped to the measure it averages over the preceding seven rows.
TRAILING_MEANS = {"pm2_5_7_day_avg": "pm2_5", "temp_7_day_avg": "temp"}
