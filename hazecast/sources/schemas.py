"""Explicit schemas for all data sources. Readers never use schema inference."""

from collections.abc import Iterable
from dataclasses import dataclass

from hazecast.columns import (
    CONCENTRATIONS,
    DAILY_SERIES,
    LAG_COLUMNS,
    MEASURES,
    POLLUTION_MEASURES,
    WEATHER_MEASURES,
)


def double_columns_ddl(names: Iterable[str]) -> str:
    """Build a DDL string that declares each column as DOUBLE."""
    return ", ".join(f"{name} DOUBLE" for name in names)


@dataclass(frozen=True)
class Feed:
    """One of the provider's two feeds, with its entry schema and the field path of each measure."""

    name: str
    entry_type: str
    measure_paths: dict[str, str]


WEATHER = Feed(
    "weather",
    "STRUCT<dt BIGINT, main STRUCT<temp DOUBLE, humidity DOUBLE>, wind STRUCT<speed DOUBLE>>",
    {"temp": "main.temp", "humidity": "main.humidity", "wind_speed": "wind.speed"},
)
POLLUTION = Feed(
    "pollution",
    f"STRUCT<dt BIGINT, main STRUCT<aqi DOUBLE>, components STRUCT<{double_columns_ddl(CONCENTRATIONS)}>>",
    {"aqi": "main.aqi", **{name: f"components.{name}" for name in CONCENTRATIONS}},
)
FEEDS = (WEATHER, POLLUTION)

DAILY_MEANS_SCHEMA = f"location_id BIGINT, date DATE, {double_columns_ddl(MEASURES)}"
PAIRED_READINGS_SCHEMA = (
    f"location_id BIGINT, dt BIGINT, {double_columns_ddl(MEASURES)}"
)
OBSERVATIONS_SCHEMA = f"{PAIRED_READINGS_SCHEMA}, datetime TIMESTAMP"
FEATURE_ROWS_SCHEMA = f"location_id BIGINT, date DATE, {double_columns_ddl(DAILY_SERIES + LAG_COLUMNS)}, month BIGINT"
ATTRIBUTIONS_SCHEMA = "location_id BIGINT, date DATE, feature STRING, feature_value DOUBLE, phi DOUBLE, base DOUBLE"

RESPONSES_SCHEMA = """response_id BIGINT, location_id BIGINT, range_start BIGINT, range_end BIGINT, fetched_at TIMESTAMP,
    http_status INT, body STRING"""
TREE_NODES_TYPE = "ARRAY<STRUCT<tree INT, node INT, feature STRING, threshold DOUBLE, leaf_value DOUBLE>>"
HOLDOUT_PREDICTIONS_TYPE = "ARRAY<STRUCT<date DATE, us_aqi DOUBLE, prediction DOUBLE>>"
MODEL_VERSIONS_SCHEMA = f"""model_id BIGINT, name STRING, version BIGINT, created_at TIMESTAMP, description STRING,
    mse DOUBLE, r2 DOUBLE, feature_names ARRAY<STRING>, base_value DOUBLE, nodes {TREE_NODES_TYPE}"""
_FETCH_BASE_SCHEMA = "forecast_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP"

# The files store timezone-naive UTC timestamps. Reading them as TIMESTAMP gives the same instants in any session time zone.
INPUT_TABLE_SCHEMAS = {
    "locations": "location_id BIGINT, name STRING, lat DOUBLE, lon DOUBLE, backfill_start BIGINT, backfill_end BIGINT",
    "weather_hourly": f"location_id BIGINT, dt BIGINT, {double_columns_ddl(WEATHER_MEASURES)}, fetched_at TIMESTAMP",
    "pollution_hourly": f"location_id BIGINT, dt BIGINT, {double_columns_ddl(POLLUTION_MEASURES)}, fetched_at TIMESTAMP",
    "weather_responses": RESPONSES_SCHEMA,
    "pollution_responses": RESPONSES_SCHEMA,
    "weather_forecasts": f"{_FETCH_BASE_SCHEMA}, list ARRAY<{WEATHER.entry_type}>",
    "pollution_forecasts": f"{_FETCH_BASE_SCHEMA}, list ARRAY<{POLLUTION.entry_type}>",
    "daily_archive": DAILY_MEANS_SCHEMA,
    "daily_uploads": "upload_id BIGINT, location_id BIGINT, uploaded_at TIMESTAMP, csv_text STRING",
    "masked_days": "location_id BIGINT, date DATE, reason STRING",
    "model_versions": MODEL_VERSIONS_SCHEMA,
    "issued_forecasts": """issue_id BIGINT, location_id BIGINT, issue_date DATE, horizon INT, predicted_aqi BIGINT,
        version BIGINT, issued_at TIMESTAMP""",
}
