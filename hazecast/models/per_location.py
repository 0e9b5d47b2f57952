"""Fit one gradient-boosted model per location in parallel.

Locations are hash-partitioned into batches of bounded size, and each task fits all locations in its batch together.
A location has one row per day, so it is small enough for an exhaustive split search.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.columns import DAY_KEY, FEATURES, LABEL
from hazecast.functions.statistics import r_squared
from hazecast.models.growing import LEAF, NodeArrays, grow_trees_batched
from hazecast.models.scoring import as_columns
from hazecast.sources.schemas import HOLDOUT_PREDICTIONS_TYPE, TREE_NODES_TYPE

# Target number of rows per batch. Each row needs about 3 kB of memory.
BATCH_ROWS = 100_000
_FITTED_SCHEMA = f"""location_id BIGINT, train_rows BIGINT, base_value DOUBLE, nodes {TREE_NODES_TYPE},
    holdout {HOLDOUT_PREDICTIONS_TYPE}, mse DOUBLE, label_variance DOUBLE"""


def fit_per_location(
    split_df: DataFrame,
    num_trees: int = 100,
    max_depth: int = 3,
    learning_rate: float = 0.1,
) -> DataFrame:
    """Fit on a chronological split and return one row per location with its model, `holdout` predictions, `mse` and `r2`.

    Locations without training rows get a null model and null predictions.
    """
    schema = StructType.fromDDL(_FITTED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fit_batch(table: pa.Table) -> pa.Table:
        return pa.table(_fit_batch(table, num_trees, max_depth, learning_rate)).cast(
            arrow_schema
        )

    # Fitting is CPU-heavy relative to the data size, so fix the partition count to stop AQE from coalescing partitions.
    parallelism = split_df.sparkSession.sparkContext.defaultParallelism
    num_batches = parallelism * max(
        1, math.ceil(split_df.count() / BATCH_ROWS / parallelism)
    )
    batch_id = (
        F.pmod(F.xxhash64("location_id"), F.lit(num_batches)).cast("int").alias("batch")
    )
    partitioned = split_df.select(
        *DAY_KEY, *FEATURES, LABEL, "split", batch_id
    ).repartitionById(num_batches, "batch")
    models = partitioned.groupBy("batch").applyInArrow(fit_batch, schema)
    return models.withColumns(
        {
            "r2": r_squared("mse", "label_variance"),
            "feature_names": F.lit(np.array(FEATURES)),
        }
    )


def holdout_predictions(models: DataFrame) -> DataFrame:
    """Explode the holdout predictions into one row per location and date."""
    exploded = models.selectExpr("location_id", "train_rows", "inline(holdout)")
    return exploded.select(*DAY_KEY, "train_rows", LABEL, "prediction")


def _fit_batch(
    table: pa.Table, num_trees: int, max_depth: int, learning_rate: float
) -> dict[str, pa.Array]:
    """Fit and evaluate every location in a batch, returning the columns of `_FITTED_SCHEMA`."""
    table = table.sort_by([(name, "ascending") for name in DAY_KEY])
    locations, sizes = table["location_id"].value_counts().flatten()
    sizes = sizes.to_numpy()
    starts = sizes.cumsum() - sizes
    location_idx = np.arange(len(sizes)).repeat(sizes)
    train_rows = np.bincount(
        location_idx[table["split"].to_numpy() == "train"], minlength=len(sizes)
    )
    is_train = np.arange(len(table)) < (starts + train_rows)[location_idx]
    is_fitted = train_rows > 0
    features = np.array(
        list(as_columns(FEATURES, table.select(FEATURES).columns).values())
    )
    labels = table[LABEL].to_numpy()
    fitted_idx = np.flatnonzero(is_fitted)

    base_value, mse, variance = np.zeros((3, len(sizes)))
    for i in fitted_idx:
        train_labels = labels[starts[i] : starts[i] + train_rows[i]]
        # Compute the mean relative to the first label so that it is exact for a constant series.
        base_value[i] = train_labels[0] + np.mean(train_labels - train_labels[0])
    predictions, trees = base_value[location_idx], []
    if len(fitted_idx):
        targets = (labels - predictions)[is_train]
        is_scored = ~is_train & is_fitted[location_idx]
        trees = list(
            grow_trees_batched(
                features[:, is_train],
                targets,
                train_rows[fitted_idx],
                num_trees,
                max_depth,
                learning_rate,
            )
        )
        holdout_features = features[:, is_scored]
        series_ids = np.searchsorted(fitted_idx, location_idx[is_scored])
        predictions[is_scored] = sum(
            (tree.predict(holdout_features, series_ids) for tree in trees),
            predictions[is_scored],
        )
    for i in fitted_idx:
        holdout_slice = slice(starts[i] + train_rows[i], starts[i] + sizes[i])
        observed = labels[holdout_slice]
        mse[i], variance[i] = np.mean(
            (predictions[holdout_slice] - observed) ** 2
        ), np.var(observed - observed[0])

    holdout_columns = [
        table["date"].combine_chunks(),
        labels,
        pa.array(predictions, mask=~is_fitted[location_idx]),
    ]
    holdout = pa.StructArray.from_arrays(
        holdout_columns, ["date", LABEL, "prediction"]
    ).filter(~is_train)
    return {
        "location_id": locations,
        "train_rows": pa.array(train_rows),
        "base_value": pa.array(base_value, mask=~is_fitted),
        "nodes": _registry_nodes(trees, is_fitted),
        "holdout": pa.ListArray.from_arrays(
            np.append(0, (sizes - train_rows).cumsum()), holdout
        ),
        "mse": pa.array(mse, mask=~is_fitted),
        "label_variance": pa.array(variance, mask=~is_fitted),
    }


def _registry_nodes(trees: Sequence[NodeArrays], is_fitted: np.ndarray) -> pa.Array:
    """Build each location's node list in `TreeEnsemble.nodes` format, ordered by tree and then depth-first."""
    if not trees:
        return pa.array([[] if has_model else None for has_model in is_fitted])
    series_ids, node_ids, feature_idx, values = map(np.concatenate, zip(*trees))
    tree_ids = np.arange(len(trees), dtype=np.int32).repeat(
        [len(nodes.number) for nodes in trees]
    )
    levels = np.frexp(node_ids)[1]
    is_leaf = feature_idx == LEAF
    fields = {
        "tree": tree_ids,
        "node": node_ids,
        "feature": pa.array(FEATURES).take(pa.array(feature_idx, mask=is_leaf)),
        "threshold": pa.array(values, mask=is_leaf),
        "leaf_value": pa.array(values, mask=~is_leaf),
    }
    order = np.lexsort(
        (
            levels,
            node_ids << (levels.max() - levels),
            series_ids * len(trees) + tree_ids,
        )
    )
    nodes = pa.StructArray.from_arrays(fields.values(), fields.keys()).take(order)
    counts = np.bincount(
        np.flatnonzero(is_fitted)[series_ids], minlength=len(is_fitted)
    )
    return pa.ListArray.from_arrays(
        np.append(0, counts.cumsum()), nodes, mask=pa.array(~is_fitted)
    )
