"""Tests for tree training: optimal splits, stopping criteria and determinism across blocks."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lagcast.config import ForestSettings
from lagcast.kernels.trees import LEAF, grow_trees, sum_tree_predictions
from tests import brute_force


def make_training_set(
    num_rows: int, num_features: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate features with many ties and one constant column, plus a zero-inflated target."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(num_rows, num_features)).round(1)
    x[:, -1] = 3
    return x, np.maximum(0, 100 * x[:, 0] + 20 * x[:, 1] + rng.normal(size=num_rows))


@given(
    st.integers(1, 40),
    st.integers(0, 1000),
    st.integers(1, 6),
    st.integers(2, 6),
    st.integers(1, 3),
)
def test_every_node_matches_exhaustive_search(
    num_rows, seed, max_depth, min_split, min_leaf
):
    x, y = make_training_set(num_rows, 3, seed)
    trees = grow_trees(
        x, y, range(3), ForestSettings(3, max_depth, min_split, min_leaf, "all", seed)
    )

    def check_node(
        node: int, row_indices: np.ndarray, weights: np.ndarray, depth: int
    ) -> None:
        assert trees.rows[node] == len(row_indices)
        assert trees.value[node] == pytest.approx(
            np.average(y[row_indices], weights=weights[row_indices])
        )
        min_error = brute_force.min_split_error(
            x[row_indices], y[row_indices], weights[row_indices], min_leaf
        )
        can_split = (
            depth < max_depth
            and len(row_indices) >= min_split
            and np.ptp(y[row_indices]) > 0
            and min_error < np.inf
        )
        assert (trees.feature[node] != LEAF) == can_split
        if can_split:
            left_mask = x[row_indices, trees.feature[node]] <= trees.threshold[node]
            assert brute_force.split_error(
                y[row_indices], weights[row_indices], left_mask
            ) == pytest.approx(min_error, abs=1e-5)
            check_node(trees.left[node], row_indices[left_mask], weights, depth + 1)
            check_node(
                trees.left[node] + 1, row_indices[~left_mask], weights, depth + 1
            )

    for tree_id in range(3):
        bootstrap_counts = np.bincount(
            np.random.default_rng([seed, tree_id]).integers(num_rows, size=num_rows),
            minlength=num_rows,
        )
        check_node(tree_id, np.flatnonzero(bootstrap_counts), bootstrap_counts, 0)


@pytest.mark.parametrize(
    "limits",
    [{"max_depth": 4}, {"min_split_rows": 9}, {"max_depth": 6, "min_split_rows": 5}],
)
def test_pruned_forest_matches_forest_trained_with_same_limits(limits):
    x, y = make_training_set(200, 12)
    full_settings = ForestSettings(tree_count=20, max_depth=20)
    pruned_settings = replace(full_settings, tree_count=8, **limits)
    pruned_sums = sum_tree_predictions(
        grow_trees(x, y, range(20), full_settings), 8, x, pruned_settings
    )
    assert (
        pruned_sums.tolist()
        == sum_tree_predictions(
            grow_trees(x, y, range(8), pruned_settings), 8, x, pruned_settings
        ).tolist()
    )


def test_predictions_are_independent_of_block_size():
    x, y = make_training_set(150, 12)
    settings = ForestSettings()
    single_block_sums = sum_tree_predictions(
        grow_trees(x, y, range(6), settings), 6, x, settings
    )
    multi_block_sums = sum(
        sum_tree_predictions(
            grow_trees(x, y, range(n, n + 1), settings), 1, x, settings
        )
        for n in range(6)
    )
    assert single_block_sums.tolist() == multi_block_sums.tolist()


def test_split_features_are_sampled_uniformly():
    rng = np.random.default_rng(0)
    trees = grow_trees(
        rng.random((50, 3)), rng.random(50), range(900), ForestSettings(max_depth=1)
    )
    assert np.bincount(trees.feature[:900]) == pytest.approx([300] * 3, abs=45)


def test_constant_features_do_not_prevent_splits():
    x = np.ones((60, 48))
    x[:, 17] = np.arange(60) % 2
    assert (
        grow_trees(x, 5 * x[:, 17], range(100), ForestSettings()).feature[:100].tolist()
        == [17] * 100
    )


def test_split_separates_adjacent_doubles():
    low = np.nextafter(1.0, 2)
    x = np.array([[low], [np.nextafter(low, 2)]] * 20)
    y = np.array([0.0, 8.0] * 20)
    assert (
        sum_tree_predictions(
            grow_trees(x, y, range(1), ForestSettings()), 1, x, ForestSettings()
        ).tolist()
        == y.tolist()
    )
