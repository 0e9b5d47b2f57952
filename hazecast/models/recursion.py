"""Recursive multi-step forecasting: each day's rounded AQI prediction feeds the lag features of later days.

Spark collects the days around each forecast origin into one row. All origins in a batch are then scored together, one
horizon at a time, so the recursion adds no shuffle and does not grow the lineage.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.columns import DAILY_SERIES, FEATURES, LABEL, LAG_STEPS, LAGS, MEASURES
from hazecast.models.scoring import (
    Regressor,
    as_columns,
    as_lists,
    predict_complete_rows,
    require_inputs,
)

HORIZONS = 3
# Days of history before the origin required by the longest lag at horizon 1.
DAYS_BEFORE = max(LAG_STEPS) - 1
# SQL for one element of an origin's `days` array.
DAY_STRUCT_SQL = f"struct(date, {', '.join(DAILY_SERIES)})"


def recursive_forecast(origins_df: DataFrame, model: Regressor) -> DataFrame:
    """Expand each forecast origin into one row per horizon, adding `horizon`, `date`, `predicted_aqi` and `status`.

    Each input row has an `origin_date` and a `days` array. Days up to the origin are known; later days supply forecast
    measures, and their AQI is ignored. The status is 'missing_input' from the first horizon with a missing input on.
    """
    require_inputs(model, FEATURES)

    @F.arrow_udf("ARRAY<DOUBLE>")
    def forecast(origin_dates: pa.Array, days: pa.Array) -> pa.Array:
        return as_lists(_forecast_batch(model, np.asarray(origin_dates), days))

    passthrough_cols = [column for column in origins_df.columns if column != "days"]
    predictions_df = origins_df.select(
        *passthrough_cols,
        F.posexplode(forecast("origin_date", "days")).alias("position", "rounded"),
    )
    return predictions_df.selectExpr(
        *passthrough_cols,
        "position + 1 AS horizon",
        "date_add(origin_date, position + 1) AS date",
        "BIGINT(rounded) AS predicted_aqi",
        "IF(rounded IS NULL, 'missing_input', 'ok') AS status",
    )


def _forecast_batch(
    model: Regressor, origin_dates: np.ndarray, days: pa.ListArray
) -> np.ndarray:
    matrices = _build_daily_matrices(origin_dates, days)
    for horizon in range(1, HORIZONS + 1):
        day_index = DAYS_BEFORE + horizon
        features = {
            **{name: matrices[name][day_index] for name in MEASURES},
            **{lag.name: matrices[lag.source][day_index - lag.steps] for lag in LAGS},
            "month": (origin_dates + horizon).astype("datetime64[M]").astype(np.int64)
            % 12
            + 1.0,
        }
        matrices[LABEL][day_index] = np.rint(predict_complete_rows(model, features))
    return matrices[LABEL][DAYS_BEFORE + 1 :].T


def _build_daily_matrices(
    origin_dates: np.ndarray, days: pa.ListArray
) -> dict[str, np.ndarray]:
    """Build a matrix per series, with one row per day offset and one column per origin. Missing values are NaN."""
    dates, *series = days.flatten().flatten()
    origin_indices = np.asarray(days.value_parent_indices())
    day_indices = (np.asarray(dates) - origin_dates[origin_indices]).astype(
        np.int64
    ) + DAYS_BEFORE
    num_days = DAYS_BEFORE + 1 + HORIZONS
    in_window = (day_indices >= 0) & (day_indices < num_days)
    matrices = {
        name: np.full((num_days, len(origin_dates)), np.nan) for name in DAILY_SERIES
    }
    for name, values in as_columns(DAILY_SERIES, series).items():
        matrices[name][day_indices[in_window], origin_indices[in_window]] = values[
            in_window
        ]
    return matrices
