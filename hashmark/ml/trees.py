"""Regression trees stored as flat arrays, with vectorized batch evaluation."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np

LEAF = -1
# Above this many splits, traversing each row's path is cheaper than evaluating every split.
SMALL_TREE_MAX_SPLITS = 63

# A tree is an array of nodes, with the root first and every child after its parent. `feature` is
# an index into the ensemble's inputs, or LEAF; the `on_*` fields are child node indices.
NODE_DTYPE = np.dtype(
    [
        ("feature", "int32"),
        ("threshold", "float64"),
        ("on_less", "int32"),
        ("on_else", "int32"),
        ("on_missing", "int32"),
        ("gain", "float64"),
        ("leaf", "float64"),
    ]
)


def _traverse_tree(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Traverse the tree level by level and return the leaf index for each row of `matrix`."""
    is_leaf = tree["feature"] == LEAF
    children = np.column_stack([tree["on_else"], tree["on_less"], tree["on_missing"]])
    transitions = np.where(is_leaf[:, None], np.arange(len(tree))[:, None], children)
    features = np.where(is_leaf, 0, tree["feature"]).astype(np.intp)
    thresholds = tree["threshold"].copy()
    row_offsets = np.arange(0, matrix.size, matrix.shape[1])
    node_indices = np.zeros(len(matrix), np.intp)
    while not is_leaf.take(node_indices).all():
        values = matrix.take(row_offsets + features.take(node_indices))
        branch = np.isnan(values) * np.int8(2) + (
            values < thresholds.take(node_indices)
        )
        node_indices = transitions.take(3 * node_indices + branch)
    return node_indices


@dataclass(frozen=True, eq=False)
class Ensemble:
    """A tree ensemble over `inputs` that predicts `base_score` plus the sum of the leaf values."""

    inputs: tuple[str, ...]
    base_score: float
    trees: tuple[np.ndarray, ...]

    def leaves(self, columns: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the per-row leaf values for each tree.

        Small trees are evaluated bottom-up: each split selects between its children's leaf indices
        for all rows at once, and comparisons are cached across trees. That cost doubles with every
        level, so large trees use a vectorized top-down traversal instead.
        """
        index_dtype = np.min_scalar_type(-max(map(len, self.trees), default=1))
        nan_masks = [np.isnan(column) for column in columns]
        missing = [
            mask.astype(index_dtype) if mask.any() else None for mask in nan_masks
        ]

        @lru_cache(maxsize=4096)
        def is_below(feature: int, threshold: float) -> np.ndarray:
            return (columns[feature] < threshold).astype(index_dtype)

        @cache
        def get_feature_matrix() -> np.ndarray:
            return np.column_stack(columns)

        for tree in self.trees:
            splits = np.flatnonzero(tree["feature"] != LEAF)[::-1]
            if len(splits) > SMALL_TREE_MAX_SPLITS:
                yield tree["leaf"].take(_traverse_tree(tree, get_feature_matrix()))
                continue
            leaf_indices = list(range(len(tree)))
            for node_index, node in zip(splits.tolist(), tree[splits].tolist()):
                feature, threshold, on_less, on_else, on_missing, *_ = node
                else_leaf = leaf_indices[on_else]
                selected = else_leaf + is_below(feature, threshold) * (
                    leaf_indices[on_less] - else_leaf
                )
                if on_missing != on_else and missing[feature] is not None:
                    selected += missing[feature] * (
                        leaf_indices[on_missing] - else_leaf
                    )
                leaf_indices[node_index] = selected
            yield tree["leaf"].take(leaf_indices[0])

    def predict(self, columns: list[np.ndarray], n_rows: int) -> np.ndarray:
        """Return a prediction per row, given one column per input with NaN for missing values."""
        predictions = np.full(n_rows, self.base_score)
        for leaf_values in self.leaves(columns):
            predictions += leaf_values
        return predictions

    def importances(self) -> dict[str, float]:
        """Return each input's mean split gain, normalized to sum to 1 (all 0 with no splits)."""
        nodes = np.concatenate([np.empty(0, NODE_DTYPE), *self.trees])
        splits = nodes[nodes["feature"] != LEAF]
        split_counts = np.bincount(splits["feature"], minlength=len(self.inputs))
        gains = np.bincount(
            splits["feature"], splits["gain"], len(self.inputs)
        ) / split_counts.clip(1)
        return dict(zip(self.inputs, (gains / (gains.sum() or 1)).tolist()))
