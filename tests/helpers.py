"""Helpers for building test data and comparing results."""

import os
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.columns import (
    CONCENTRATIONS,
    FEATURES,
    POLLUTION_MEASURES,
    WEATHER_MEASURES,
)
from hazecast.functions.calendar import day_start
from hazecast.models.trees import TreeEnsemble
from hazecast.queries.catalog import get_all_queries
from hazecast.sources.folders import write_text
from hazecast.sources.schemas import INPUT_TABLE_SCHEMAS

# With these values PM2.5 is the dominant pollutant, giving a US AQI of about 112.08.
DEFAULT_MEASURES = dict(
    temp=290.0,
    humidity=60.0,
    wind_speed=3.0,
    aqi=3.0,
    co=400.0,
    no2=20.0,
    o3=80.0,
    so2=10.0,
    pm2_5=40.0,
    pm10=100.0,
    nh3=2.0,
)


def data_folder(scale: str) -> str:
    """Return the shared test data folder for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_duckdb(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB with each input table in `folder` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLE_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Columns missing from a dictionary are null."""
    return spark.createDataFrame(
        _make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def values(df: DataFrame, *columns: str, by: str | list[str] = "date") -> list:
    """Collect `columns` ordered by `by`, as scalars for a single column or tuples for several."""
    rows = df.orderBy(by).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def append_input_files(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Append one Parquet file to each of the named input tables and return the folder path."""
    for name, rows in tables.items():
        target = folder / f"{name}.parquet"
        target.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _make_arrow_table(INPUT_TABLE_SCHEMAS[name], rows),
            target / f"{len(list(target.iterdir()))}.parquet",
        )
    return str(folder)


def day(day_number: int) -> date:
    """Return the date of a test day. Day 1 is 2026-03-01, so the date the queries treat as today is day 5."""
    return date(2026, 2, 28) + timedelta(days=day_number)


def epoch_second_at(day_number: int, hour: float = 0) -> int:
    """Return the epoch second for the given test day and hour."""
    return day_start(day(day_number)) + round(hour * 3600)


def timestamp_at(day_number: int, hour: float = 0) -> datetime:
    """Return the UTC timestamp for the given test day and hour."""
    return datetime.fromtimestamp(epoch_second_at(day_number, hour), UTC)


def make_daily_row(day_number: int, location_id: int = 1, **changes) -> dict:
    """Build a row of daily means from the default measures, with `changes` as overrides."""
    return {
        "location_id": location_id,
        "date": day(day_number),
        **DEFAULT_MEASURES,
        **changes,
    }


def weather(day_number: int, hour: float = 0, location_id: int = 1, **changes) -> dict:
    """Build a weather reading fetched 30 minutes after its event time."""
    return _make_reading(WEATHER_MEASURES, day_number, hour, location_id) | changes


def pollution(
    day_number: int, hour: float = 0, location_id: int = 1, **changes
) -> dict:
    """Build a pollution reading fetched 30 minutes after its event time."""
    return _make_reading(POLLUTION_MEASURES, day_number, hour, location_id) | changes


def make_fetch(
    forecast_id: int,
    fetched_at: datetime,
    readings: Iterable[Mapping] | None,
    location_id: int = 1,
) -> dict:
    """Build a forecast fetch containing the given weather or pollution readings in the provider's nested format."""
    entries = None if readings is None else [entry(reading) for reading in readings]
    return {
        "forecast_id": forecast_id,
        "location_id": location_id,
        "fetched_at": fetched_at,
        "list": entries,
    }


def entry(reading: Mapping) -> dict:
    """Convert a reading to the provider's nested format."""
    if "temp" in reading:
        main = {"temp": reading["temp"], "humidity": reading["humidity"]}
        return {
            "dt": reading["dt"],
            "main": main,
            "wind": {"speed": reading["wind_speed"]},
        }
    components = {name: reading[name] for name in CONCENTRATIONS}
    return {
        "dt": reading["dt"],
        "main": {"aqi": reading["aqi"]},
        "components": components,
    }


def make_response(response_id: int, body: str | None, **changes) -> dict:
    """Build a successful history response, with `changes` as overrides."""
    defaults = {
        "location_id": 1,
        "range_start": 0,
        "range_end": 100,
        "fetched_at": timestamp_at(1),
        "http_status": 200,
    }
    return {"response_id": response_id, "body": body, **defaults, **changes}


def make_registry_row(
    model: TreeEnsemble, version: int = 1, name: str = "daily_index", **changes
) -> dict:
    """Build a model registry row."""
    model_fields = {
        "feature_names": model.feature_names,
        "base_value": model.base_value,
        "nodes": model.nodes(),
    }
    return {
        "model_id": version,
        "name": name,
        "version": version,
        "created_at": timestamp_at(1),
        **model_fields,
        **changes,
    }


def make_features_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> DataFrame:
    """Create complete feature rows from a matrix with one column per feature. Each row gets a unique location ID."""
    pdf = pd.DataFrame(features, columns=FEATURES).assign(
        location_id=range(len(labels)), date=day(1), us_aqi=labels
    )
    return spark.createDataFrame(pa.Table.from_pandas(pdf))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(path_part: str, after_commit: bool = False) -> Iterator[None]:
    """Simulate a crash just before or after the first commit to a matching path, and assert that the block raises."""

    def write_or_crash(spark: SparkSession, path: str, text: str) -> None:
        if after_commit or path_part not in path:
            write_text(spark, path, text)
        if path_part in path:
            raise SimulatedCrash("stopped for the test")

    with patch("hazecast.sources.folders.write_text", write_or_crash), pytest.raises(
        Exception, match="for the test"
    ):
        yield


@contextmanager
def started_together(
    spark: SparkSession, names: Iterable[str], folder: str
) -> Iterator[dict[str, Future]]:
    """Run the named catalog queries concurrently, since a single query on small tables leaves most cores idle."""
    queries = get_all_queries()
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), queries[name]
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


def _make_reading(
    measures: Iterable[str], day_number: int, hour: float, location_id: int
) -> dict:
    timestamps = {
        "dt": epoch_second_at(day_number, hour),
        "fetched_at": timestamp_at(day_number, hour + 0.5),
    }
    return {
        "location_id": location_id,
        **timestamps,
        **{name: DEFAULT_MEASURES[name] for name in measures},
    }


def _make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def _to_sorted_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    data = data.toArrow() if isinstance(data, DataFrame) else data
    float_columns = [
        field.name for field in data.schema if pa.types.is_floating(field.type)
    ]
    pdf = data.to_pandas(date_as_object=False)
    for name in float_columns:
        assert pdf[name].isna().sum() == data[name].null_count, f"{name} holds NaN"
    for name in pdf.select_dtypes("datetimetz"):
        pdf[name] = pdf[name].dt.tz_convert(None)
    sort_columns = [name for name in pdf if name not in float_columns] + float_columns
    return pdf.sort_values(sort_columns, ignore_index=True)
