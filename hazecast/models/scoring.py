"""Apply fitted models to feature rows, one Arrow batch at a time.

A model's size does not depend on the data, and it goes to the tasks with the job. Scoring shuffles nothing. A tree
ensemble could be one SQL expression, but its generated method is too long for the JVM to compile and runs far slower.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.columns import FEATURES

Columns = Mapping[str, np.ndarray]


class Regressor(Protocol):
    """A fitted model that picks its inputs by name."""

    feature_names: Sequence[str]

    def predict(self, columns: Columns) -> np.ndarray:
        """One prediction per row."""


class MissingInputError(ValueError):
    """A table lacks columns that a model needs."""


def require_inputs(model: Regressor, available: Iterable[str]) -> None:
    """Fail before any job starts if one of the model's inputs is not available."""
    missing = sorted(set(model.feature_names) - set(available))
    if missing:
        raise MissingInputError(
            f"The model needs inputs that the table lacks: {', '.join(missing)}"
        )


def as_columns(
    names: Iterable[str], arrays: Iterable[pa.Array | pa.ChunkedArray]
) -> dict[str, np.ndarray]:
    """Arrow columns as float arrays by name, with null as NaN."""
    return {
        name: np.asarray(array, dtype=np.float64) for name, array in zip(names, arrays)
    }


def as_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow list column, with NaN as null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.ravel(), mask=np.isnan(matrix).ravel())
    )


def predict_complete_rows(model: Regressor, columns: Columns) -> np.ndarray:
    """The model's predictions, with NaN for each row that has NaN in any of the columns."""
    incomplete = np.logical_or.reduce([np.isnan(values) for values in columns.values()])
    return np.where(incomplete, np.nan, model.predict(columns))


def predictions_column(rows: DataFrame, models: Sequence[Regressor]) -> Column:
    """An array with each model's prediction for a row of `rows`; they are null if any of its features is."""
    for model in models:
        require_inputs(model, rows.columns)
    needed = set(FEATURES).union(*(model.feature_names for model in models))
    names = [column for column in rows.columns if column in needed]

    @F.arrow_udf("ARRAY<DOUBLE>")
    def predict(*arrays: pa.Array) -> pa.Array:
        columns = as_columns(names, arrays)
        return as_lists(
            np.column_stack([predict_complete_rows(model, columns) for model in models])
        )

    return predict(*names)


def with_predictions(rows: DataFrame, models: Mapping[str, Regressor]) -> DataFrame:
    """Add one column of predictions per model, named by its key. The features cross to Python only once."""
    scored = rows.withColumn(
        "predictions", predictions_column(rows, list(models.values()))
    )
    named = (
        f"predictions[{position}] AS {name}" for position, name in enumerate(models)
    )
    return scored.selectExpr("* EXCEPT (predictions)", *named)
