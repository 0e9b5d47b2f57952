"""Additive regression tree ensembles and their model registry representation."""

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np

from hazecast.models.scoring import Columns


class Split(NamedTuple):
    """An internal node that routes a row left if its `feature` is at most `threshold`."""

    feature: str
    threshold: float
    left: "Tree"
    right: "Tree"


Tree = Split | float


class Leaf(NamedTuple):
    """A leaf's value and the (low, high] range of each feature on its decision path."""

    value: float
    ranges: dict[str, tuple[float, float]]


@dataclass(frozen=True)
class TreeEnsemble:
    """A regressor that predicts `base_value` plus the sum of its trees' outputs."""

    feature_names: Sequence[str]
    base_value: float
    trees: Sequence[Tree]

    @classmethod
    def from_nodes(
        cls, feature_names: Sequence[str], base_value: float, nodes: Iterable[Mapping]
    ) -> "TreeEnsemble":
        """Build an ensemble from registry node records. Each root is node 1, and node n has children 2n and 2n + 1."""
        nodes_by_key = {(node["tree"], node["node"]): node for node in nodes}

        def build_subtree(tree_id: int, node_id: int) -> Tree:
            node = nodes_by_key[tree_id, node_id]
            if node["feature"] is None:
                return node["leaf_value"]
            return Split(
                node["feature"],
                node["threshold"],
                build_subtree(tree_id, 2 * node_id),
                build_subtree(tree_id, 2 * node_id + 1),
            )

        trees = tuple(
            build_subtree(tree_id, 1)
            for tree_id in sorted({tree_id for tree_id, _ in nodes_by_key})
        )
        return cls(tuple(feature_names), base_value, trees)

    def nodes(self) -> list[dict[str, Any]]:
        """Flatten all trees into registry node records."""

        def walk(tree_id: int, node_id: int, node: Tree) -> Iterator[dict[str, Any]]:
            if isinstance(node, Split):
                yield dict(
                    tree=tree_id,
                    node=node_id,
                    feature=node.feature,
                    threshold=node.threshold,
                    leaf_value=None,
                )
                yield from walk(tree_id, 2 * node_id, node.left)
                yield from walk(tree_id, 2 * node_id + 1, node.right)
            else:
                yield dict(
                    tree=tree_id,
                    node=node_id,
                    feature=None,
                    threshold=None,
                    leaf_value=node,
                )

        return [
            node
            for tree_id, root in enumerate(self.trees)
            for node in walk(tree_id, 1, root)
        ]

    def leaves(self) -> list[Leaf]:
        """Return the leaves of all trees."""

        def walk(node: Tree, ranges: dict[str, tuple[float, float]]) -> Iterator[Leaf]:
            if isinstance(node, Split):
                low, high = ranges.get(node.feature, (-math.inf, math.inf))
                yield from walk(
                    node.left,
                    {**ranges, node.feature: (low, min(high, node.threshold))},
                )
                yield from walk(
                    node.right,
                    {**ranges, node.feature: (max(low, node.threshold), high)},
                )
            else:
                yield Leaf(node, ranges)

        return [leaf for root in self.trees for leaf in walk(root, {})]

    def predict(self, columns: Columns) -> np.ndarray:
        """Return one prediction per row."""
        predictions = np.full(
            len(next(iter(columns.values()))), self.base_value, dtype=np.float64
        )
        for tree in self.trees:
            predictions += np.take(_leaf_values(tree), leaf_numbers(tree, columns))
        return predictions


def leaf_numbers(tree: Tree, columns: Columns) -> np.ndarray:
    """Return each row's leaf index, numbering leaves left to right from 0."""
    leaf_counter = map(
        np.min_scalar_type(len(_leaf_values(tree))).type, itertools.count()
    )

    def get_leaf_indices(node: Tree) -> np.ndarray:
        if not isinstance(node, Split):
            return next(leaf_counter)
        left = get_leaf_indices(node.left)
        right = get_leaf_indices(node.right)
        # uint8 arithmetic is several times faster than conditionally selecting from two arrays.
        return left + (columns[node.feature] > node.threshold).view(np.uint8) * (
            right - left
        )

    return np.broadcast_to(get_leaf_indices(tree), len(next(iter(columns.values()))))


def _leaf_values(tree: Tree) -> list[float]:
    return (
        _leaf_values(tree.left) + _leaf_values(tree.right)
        if isinstance(tree, Split)
        else [tree]
    )
