"""Grow gradient-boosted regression trees for many short series within one task.

Nodes of a short series have so few rows that NumPy call overhead outweighs the arithmetic. Trees for all series are
therefore grown together, with equal-sized nodes split in the same vectorized calls. No sum spans multiple nodes, so
each series gets exactly the same trees as if it were fitted on its own.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from hazecast.models.trees import Split, Tree

LEAF = -1
# An entry packs a row index into its low bits and the value's dense rank within the series into its high bits.
_ROW_BITS = 32
_ROW_MASK = 2**_ROW_BITS - 1


class NodeArrays(NamedTuple):
    """One tree per series, stored as parallel arrays. Node n has children 2n and 2n + 1.

    `line` is the split feature index and `value` the threshold. For leaves, `line` is LEAF and `value` is the prediction.
    """

    series: np.ndarray
    number: np.ndarray
    line: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray, series_ids: np.ndarray) -> np.ndarray:
        """Return each row's leaf value from the tree for its series."""
        stride = self.number.max() + 1
        order = np.argsort(keys := self.series * stride + self.number)
        rows = np.arange(len(series_ids))
        node_ids = np.ones_like(series_ids)
        keys = keys[order]
        while True:
            node_idx = order[np.searchsorted(keys, series_ids * stride + node_ids)]
            feature_idx = self.line[node_idx]
            values = self.value[node_idx]
            if (feature_idx == LEAF).all():
                return values
            node_ids = np.where(
                feature_idx == LEAF,
                node_ids,
                2 * node_ids + (features[feature_idx, rows] > values),
            )


class _PendingNodes(NamedTuple):
    """Nodes awaiting a split or a leaf value, with their row `entries` stored contiguously per node."""

    series: np.ndarray
    number: np.ndarray
    size: np.ndarray
    entries: np.ndarray


def grow_trees(
    feature_names: Sequence[str],
    features: np.ndarray,
    targets: np.ndarray,
    count: int,
    depth: int,
    rate: float,
) -> list[Tree]:
    """Fit trees for a single series using `grow_trees_batched`. `features` has one row per feature name."""

    def build_tree(nodes: dict[int, tuple[int, float]], node_id: int = 1) -> Tree:
        feature_idx, value = nodes[node_id]
        if feature_idx == LEAF:
            return value
        return Split(
            feature_names[feature_idx],
            value,
            build_tree(nodes, 2 * node_id),
            build_tree(nodes, 2 * node_id + 1),
        )

    trees = grow_trees_batched(
        features, targets, np.array([len(targets)]), count, depth, rate
    )
    return [
        build_tree(dict(zip(tree.number, zip(tree.line, tree.value.tolist()))))
        for tree in trees
    ]


def grow_trees_batched(
    features: np.ndarray,
    targets: np.ndarray,
    sizes: np.ndarray,
    count: int,
    depth: int,
    rate: float,
) -> Iterator[NodeArrays]:
    """Yield trees for each boosting round, fitted with squared loss to the residuals of `targets` (Friedman, 2001).

    The series are concatenated, with row counts given by `sizes`. Every split point of every feature is evaluated.
    """
    residuals = np.array(targets, dtype=np.float64)
    bounds = itertools.pairwise([0, *sizes.cumsum()])
    entries = np.concatenate(
        [
            _sorted_entries(features[:, start:end]).ravel() + start
            for start, end in bounds
        ]
    )
    roots = list(
        _group_by_size(
            [_PendingNodes(np.arange(len(sizes)), np.ones_like(sizes), sizes, entries)],
            len(features),
        )
    )
    for _ in range(count):
        level, finished_nodes, leaves = roots, [], []
        for remaining_depth in range(depth, 0, -1):
            children = []
            for nodes in level:
                feature_idx, left_sizes = _best_splits(nodes.entries, residuals)
                if not (is_split := left_sizes > 0).all():
                    leaves.append(
                        _PendingNodes(
                            *(
                                array[~is_split]
                                for array in (*nodes[:3], nodes.entries[:, 0])
                            )
                        )
                    )
                    if not is_split.any():
                        continue
                    feature_idx = feature_idx[is_split]
                    left_sizes = left_sizes[is_split]
                    nodes = _PendingNodes(*(array[is_split] for array in nodes))
                splits, *branches = _split_nodes(
                    nodes,
                    feature_idx,
                    left_sizes,
                    features,
                    into_leaves=remaining_depth == 1,
                )
                finished_nodes.append(splits)
                (leaves if remaining_depth == 1 else children).extend(branches)
            level = _group_by_size(children, len(features))
        for nodes in _group_by_size(leaves, 1):
            rows = nodes.entries[:, 0] & _ROW_MASK
            values = rate * residuals.take(rows).sum(axis=1) / rows.shape[1]
            residuals[rows] -= values[:, None]
            finished_nodes.append(
                NodeArrays(
                    nodes.series, nodes.number, np.full(len(values), LEAF), values
                )
            )
        yield NodeArrays(*map(np.concatenate, zip(*finished_nodes)))


def _sorted_entries(features: np.ndarray) -> np.ndarray:
    """Return the packed entries of one series, sorted separately for each feature."""
    entries = features.argsort(axis=1)
    values = np.take_along_axis(features, entries, axis=1)
    entries[:, 1:] |= (values[:, :-1] < values[:, 1:]).cumsum(axis=1) << _ROW_BITS
    return entries


def _group_by_size(
    batches: Iterable[_PendingNodes], num_features: int
) -> Iterator[_PendingNodes]:
    """Yield batches of equal-sized nodes, with entries shaped as [node, feature, position]."""
    if not (columns := [np.concatenate(column, axis=None) for column in zip(*batches)]):
        return
    series_ids, node_ids, sizes, entries = columns
    starts = (sizes.cumsum() - sizes) * num_features
    order = sizes.argsort(kind="stable")
    itemsize = entries.itemsize
    for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        size = int(sizes[group[0]])
        shape = (len(entries) - num_features * size + 1, num_features, size)
        strides = (itemsize, size * itemsize, itemsize)
        windows = np.ndarray(shape, entries.dtype, entries, strides=strides)
        yield _PendingNodes(
            series_ids[group], node_ids[group], sizes[group], windows[starts[group]]
        )


def _best_splits(
    entries: np.ndarray, residuals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split as feature index and left child size. The size is 0 if no split reduces squared error."""
    num_nodes, _, num_rows = entries.shape
    gains = residuals.take(entries & _ROW_MASK)
    gains -= (gains[:, 0].sum(axis=1) / num_rows)[:, None, None]
    gains = gains.cumsum(axis=2)
    gains *= gains
    left_sizes = np.arange(1.0, num_rows)
    weights = np.zeros(num_rows)
    weights[:-1] = 1 / (left_sizes * left_sizes[::-1])
    gains *= weights
    entries, gains = entries.ravel(), gains.ravel()
    gains[:-1] *= (entries[:-1] | _ROW_MASK) < entries[1:]
    gains = gains.reshape(num_nodes, -1)
    best_idx = gains.argmax(axis=1)
    return best_idx // num_rows, (best_idx % num_rows + 1) * (
        gains[np.arange(num_nodes), best_idx] > 0
    )


def _split_nodes(
    nodes: _PendingNodes,
    feature_idx: np.ndarray,
    left_sizes: np.ndarray,
    features: np.ndarray,
    into_leaves: bool,
) -> tuple[NodeArrays, _PendingNodes, _PendingNodes]:
    """Return the split nodes and their left and right children. Leaves keep entries for only one feature."""
    node_idx = np.arange(len(feature_idx))
    rows = nodes.entries[node_idx, feature_idx] & _ROW_MASK
    lower = features[feature_idx, rows[node_idx, left_sizes - 1]]
    upper = features[feature_idx, rows[node_idx, left_sizes]]
    threshold = np.where((midpoint := (lower + upper) / 2) < upper, midpoint, lower)
    entries = rows
    is_left = np.arange(rows.shape[1]) < left_sizes[:, None]
    if not into_leaves:
        is_left_by_row = np.empty(features.shape[1], bool)
        is_left_by_row[rows] = is_left
        entries = nodes.entries
        is_left = is_left_by_row.take(nodes.entries & _ROW_MASK)
    return (
        NodeArrays(nodes.series, nodes.number, feature_idx, threshold),
        _PendingNodes(
            nodes.series,
            2 * nodes.number,
            left_sizes,
            entries.compress(is_left.ravel()),
        ),
        _PendingNodes(
            nodes.series,
            2 * nodes.number + 1,
            nodes.size - left_sizes,
            entries.compress(~is_left.ravel()),
        ),
    )
