"""Exact Shapley attributions for a tree ensemble against a background dataset of any size.

The value of a feature coalition is the mean prediction over background rows after replacing those features with the
explained row's values (interventional Tree SHAP: Lundberg et al., 2020). Explained and background rows are never
cross-joined. A leaf depends only on the bit pattern of which of its ranges a row satisfies, so one aggregation reduces
the background to counts per leaf and pattern: at most 2^depth counts per leaf, regardless of the number of rows.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.columns import DAY_KEY, FEATURES
from hazecast.functions.air_index import TOLERANCE
from hazecast.functions.statistics import correlation
from hazecast.models.scoring import Columns, as_columns, as_lists, require_inputs
from hazecast.models.trees import Leaf, TreeEnsemble
from hazecast.workspace import materialize

# Each pass sends tasks at most this many counts, plus those of one extra leaf. Larger models need multiple passes.
COUNTS_PER_PASS = 2_000_000

# _SHAPLEY_WEIGHTS[a, b] is the fraction of permutations where a feature follows `a` given features and precedes `b` others.
_SHAPLEY_WEIGHTS = np.array(
    [
        [1 / ((a + b + 1) * math.comb(a + b, a)) for b in range(len(FEATURES) + 1)]
        for a in range(len(FEATURES) + 1)
    ]
)


@dataclass(frozen=True)
class Explainer:
    """A model's leaves and their materialized pattern `counts` over a background dataset of size `rows`."""

    leaves: list[Leaf]
    counts: DataFrame
    passes: list[np.ndarray]
    base: float
    rows: int

    def effects(self, leaf_ids: np.ndarray) -> Column:
        """Return an array column of per-feature contributions from the given leaves. `leaf_ids` must be consecutive."""
        pattern_counts = self.counts.where(
            F.col("leaf").between(int(leaf_ids[0]), int(leaf_ids[-1]))
        ).toArrow()
        sorted_counts = pattern_counts.sort_by(
            [("leaf", "ascending"), ("pattern", "ascending")]
        )
        pattern_leaf_ids, patterns, counts = map(np.asarray, sorted_counts.columns)
        starts = np.flatnonzero(np.diff(pattern_leaf_ids)) + 1
        leaves = [self.leaves[leaf_id] for leaf_id in leaf_ids]
        summary = list(
            zip(
                leaves, np.split(patterns, starts), np.split(counts / self.rows, starts)
            )
        )

        @F.arrow_udf("ARRAY<DOUBLE>")
        def compute_effects(*arrays: pa.Array) -> pa.Array:
            return as_lists(_attribute_batch(summary, as_columns(FEATURES, arrays)))

        return compute_effects(*FEATURES)


def summarise_background(
    model: TreeEnsemble, background: DataFrame
) -> Explainer | None:
    """Build an explainer from background rows with no missing features. Return None if the background is empty."""
    require_inputs(model, FEATURES)
    # Treat the base value as a leaf that every row reaches, so its count is the total row count.
    leaves = [Leaf(model.base_value, {}), *model.leaves()]

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[int, int]] = Counter()
        for batch in batches:
            columns = as_columns(FEATURES, batch.columns)
            for leaf_id, leaf in enumerate(leaves):
                patterns, pattern_idx = _leaf_bit_patterns(leaf, columns)
                for pattern, count in zip(
                    patterns.tolist(), np.bincount(pattern_idx).tolist()
                ):
                    counts[leaf_id, pattern] += count
        records = [
            dict(leaf=leaf_id, pattern=pattern, rows=count)
            for (leaf_id, pattern), count in counts.items()
            if count
        ]
        if records:
            yield pa.RecordBatch.from_pylist(records)

    partial_counts = background.select(*FEATURES).mapInArrow(
        count_patterns, "leaf BIGINT, pattern BIGINT, rows BIGINT"
    )
    counts = materialize(
        partial_counts.groupBy("leaf", "pattern").agg(F.sum("rows").alias("rows"))
    )
    leaf_stats = (
        counts.groupBy("leaf")
        .agg(F.count("*"), F.max("pattern"), F.max_by("rows", "pattern"))
        .toArrow()
    )
    if not len(leaf_stats):
        return None
    leaf_ids, num_patterns, max_patterns, row_counts = map(
        np.asarray, leaf_stats.sort_by("leaf").columns
    )
    rows_per_leaf = row_counts * (
        max_patterns == [_full_bitmask(leaf) for leaf in leaves]
    )
    base_value = np.dot([leaf.value for leaf in leaves], rows_per_leaf / row_counts[0])
    passes = np.split(
        leaf_ids, np.flatnonzero(np.diff(num_patterns.cumsum() // COUNTS_PER_PASS)) + 1
    )
    return Explainer(leaves, counts, passes, float(base_value), int(row_counts[0]))


def sample_background(df: DataFrame, size: int = 100, seed: int = 42) -> DataFrame:
    """Sample rows uniformly without replacement. The result does not depend on partitioning."""
    return df.orderBy(F.xxhash64(F.lit(seed), *DAY_KEY), *DAY_KEY).limit(size)


def compute_attributions(df: DataFrame, explainer: Explainer) -> DataFrame:
    """Return `feature_value`, SHAP value `phi` and background mean `base` for each complete input row and feature."""
    wide = df.select(
        *DAY_KEY, *FEATURES, explainer.effects(explainer.passes[0]).alias("phis")
    )
    for leaf_ids in explainer.passes[1:]:
        wide = materialize(wide).withColumn("more", explainer.effects(leaf_ids))
        wide = wide.selectExpr(
            *DAY_KEY,
            *FEATURES,
            "zip_with(phis, more, (phi, added) -> phi + added) AS phis",
        )
    wide = wide.withColumn("inputs", F.array(*FEATURES))
    return wide.selectExpr(
        *DAY_KEY, "posexplode(arrays_zip(inputs, phis)) AS (position, pair)"
    ).selectExpr(
        *DAY_KEY,
        f"array({', '.join(map(repr, FEATURES))})[position] AS feature",
        "pair.inputs AS feature_value",
        "pair.phis AS phi",
        f"{explainer.base!r}D AS base",
    )


def rank_feature_importance(attributions: DataFrame) -> DataFrame:
    """Rank features by mean absolute attribution. `direction` is the correlation of a feature with its attribution."""
    has_variance = F.expr(f"max(phi) - min(phi) > {TOLERANCE}D")
    feature_stats = attributions.groupBy("feature").agg(
        F.expr("count(*) AS holdout_rows"),
        F.expr("avg(phi) AS mean_phi"),
        F.expr("avg(abs(phi)) AS mean_abs_phi"),
        F.when(has_variance, correlation("feature_value", "phi")).alias("direction"),
    )
    # The unpartitioned window is safe because there is only one row per feature.
    rank = "row_number() OVER (ORDER BY round(mean_abs_phi, 9) DESC, feature) AS importance_rank"
    return feature_stats.selectExpr("*", rank)


def beeswarm_bins(attributions: DataFrame, bin_width: float = 1.0) -> DataFrame:
    """Compute row counts and feature value statistics for a beeswarm plot, per feature and bin centred on `phi`."""
    bins = attributions.groupBy(
        "feature", F.expr(f"floor(phi / {bin_width}D + 0.5D) * {bin_width}D AS phi")
    )
    return bins.agg(
        F.expr("count(*) AS holdout_rows"),
        F.expr("min(feature_value) AS min_value"),
        F.expr("avg(feature_value) AS mean_value"),
        F.expr("max(feature_value) AS max_value"),
    )


def _attribute_batch(
    summary: list[tuple[Leaf, np.ndarray, np.ndarray]], columns: Columns
) -> np.ndarray:
    """Compute a batch's attributions as [row, feature] from each leaf's background patterns and relative frequencies."""
    phi = {name: np.zeros(len(columns[name])) for name in FEATURES}
    for leaf, background, frequencies in summary:
        patterns, pattern_idx = _leaf_bit_patterns(leaf, columns)
        for name, effects in zip(
            leaf.ranges, _leaf_effects(leaf, patterns, background, frequencies)
        ):
            phi[name] += effects.take(pattern_idx)
    return np.column_stack(list(phi.values()))


def _full_bitmask(leaf: Leaf) -> int:
    return (1 << len(leaf.ranges)) - 1


def _leaf_bit_patterns(leaf: Leaf, columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return an array of bit patterns and each row's index into it. Bit i is set if the leaf's range i is satisfied."""
    num_rows = len(columns[FEATURES[0]])
    bitmasks = np.zeros(num_rows, np.min_scalar_type(_full_bitmask(leaf)))
    for name, (low, high) in reversed(leaf.ranges.items()):
        bitmasks += bitmasks + ((columns[name] > low) & (columns[name] <= high)).view(
            np.uint8
        )
    if bitmasks.dtype == np.uint8:
        return np.arange(_full_bitmask(leaf) + 1), bitmasks.astype(np.intp)
    return np.unique(bitmasks, return_inverse=True)


def _leaf_effects(
    leaf: Leaf, explained: np.ndarray, background: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Compute the leaf's contribution to the attribution of each of its features, for each explained pattern.

    A hybrid of two rows reaches the leaf only if each range is satisfied by at least one of them. A feature whose range
    only the explained row satisfies contributes `leaf.value` in permutations where it is the last such feature and
    precedes all background-only features. A background-only feature contributes `-leaf.value` in permutations where it
    is the first such feature and follows all explained-only features.
    """
    bits = np.arange(len(leaf.ranges))[:, None]
    needs_explained = 1 - (background >> bits & 1)
    needs_background = 1 - (explained >> bits & 1)
    num_explained = needs_explained.sum(axis=0)[:, None]
    num_background = needs_background.sum(axis=0)
    weights = frequencies[:, None] * (
        (background[:, None] | explained) == _full_bitmask(leaf)
    )
    positive = needs_explained @ (
        weights * _SHAPLEY_WEIGHTS[np.maximum(num_explained - 1, 0), num_background]
    )
    negative = needs_background * (
        weights * _SHAPLEY_WEIGHTS[num_explained, np.maximum(num_background - 1, 0)]
    ).sum(axis=0)
    return leaf.value * (positive - negative)
