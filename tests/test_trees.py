"""Tests for batch prediction with small and large decision trees."""

import tracemalloc

import numpy as np
import pytest

from hashmark.ml.trees import LEAF, NODE_DTYPE, Ensemble

INPUT_COLUMNS = ("a", "b", "c")
FEATURE_VALUES = [-np.inf, *range(9), np.inf, np.nan]


def make_random_tree(n_splits):
    """Build a tree in level order, with a random branch for missing values at each split."""
    rng = np.random.default_rng(n_splits)
    tree = np.zeros(2 * n_splits + 1, NODE_DTYPE)
    tree["feature"], tree["leaf"] = LEAF, rng.normal(size=len(tree))
    splits = tree[:n_splits]
    splits["feature"] = rng.integers(len(INPUT_COLUMNS), size=n_splits)
    splits["threshold"] = rng.integers(9, size=n_splits)
    splits["on_less"] = 2 * np.arange(n_splits) + 1
    splits["on_else"] = splits["on_less"] + 1
    splits["on_missing"] = splits["on_less"] + rng.integers(2, size=n_splits)
    return tree


def make_random_columns(n_rows):
    return list(
        np.random.default_rng(0).choice(FEATURE_VALUES, (len(INPUT_COLUMNS), n_rows))
    )


def find_leaf(row, tree):
    node = tree[0]
    while node["feature"] != LEAF:
        value = row[node["feature"]]
        branch = "on_less" if value < node["threshold"] else "on_else"
        node = tree[node["on_missing" if np.isnan(value) else branch]]
    return node["leaf"]


@pytest.mark.parametrize("n_rows", [0, 1, 500])
@pytest.mark.parametrize("n_splits", [0, 7, 63, 64, 700, 4095])
def test_batch_predictions_match_row_by_row_traversal(n_splits, n_rows):
    tree = make_random_tree(n_splits)
    columns = make_random_columns(n_rows)
    predictions = Ensemble(INPUT_COLUMNS, 20.0, (tree,)).predict(columns, n_rows)
    assert predictions.tolist() == [20 + find_leaf(row, tree) for row in zip(*columns)]


def test_deep_tree_peak_memory_is_under_one_byte_per_row_per_split():
    n_splits, n_rows = 1023, 10_000
    ensemble = Ensemble(INPUT_COLUMNS, 0.0, (make_random_tree(n_splits),))
    columns = make_random_columns(n_rows)
    tracemalloc.start()
    try:
        ensemble.predict(columns, n_rows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < n_splits * n_rows
