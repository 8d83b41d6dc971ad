"""Vectorised, level-wise training of a block of random forest regression trees (Breiman, 2001).

A tree's bootstrap sample depends only on the seed and the tree ID. A node's candidate features depend only on
its path from the root and on which features are non-constant in its rows. Training is therefore deterministic
across tasks, and pruning a tree to a smaller maximum depth or a larger minimum split size gives exactly the tree
that training with those limits would produce.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lagcast.config import ForestSettings

LEAF = -1

# Targets are quantised over their range to integers of up to this many bits, so cumulative sums are exact.
_TARGET_BITS = 40


class TreeEnsemble(NamedTuple):
    """Per-node arrays, roots first. Rows at or below the threshold go to ``left``, and the rest to ``left + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    rows: np.ndarray
    value: np.ndarray


def grow_trees(
    x: np.ndarray, y: np.ndarray, tree_ids: range, settings: ForestSettings
) -> TreeEnsemble:
    """Fit one tree per ID in ``tree_ids`` on the features ``x`` and targets ``y``."""
    row_count, feature_count = x.shape
    ranks = np.stack([np.unique(column, return_inverse=True)[1] for column in x.T])
    row_ranks = np.ascontiguousarray(ranks.T, np.min_scalar_type(row_count))
    y_scale = 2 ** min(_TARGET_BITS, 62 - row_count.bit_length())
    y_quantised = np.rint((y - y.min()) / (np.ptp(y) or 1) * y_scale).astype(np.int64)
    rngs = [np.random.default_rng([settings.seed, tree_id]) for tree_id in tree_ids]
    bootstrap_counts = np.stack(
        [
            np.bincount(rng.integers(row_count, size=row_count), minlength=row_count)
            for rng in rngs
        ]
    )
    path_hash = np.array([rng.integers(2**63) for rng in rngs], np.uint64)

    # A sample is an in-bag row of one tree. Samples stay sorted by their node in the current level.
    node, row = np.nonzero(bootstrap_counts)
    weight = bootstrap_counts[node, row]
    levels, next_level_offset = [], len(path_hash)
    for depth in range(settings.max_depth + 1):
        sizes = np.bincount(node)
        starts = np.cumsum(sizes) - sizes
        value = np.bincount(node, weight * y[row]) / np.bincount(node, weight)
        is_impure = np.maximum.reduceat(y_quantised[row], starts) > np.minimum.reduceat(
            y_quantised[row], starts
        )
        can_split = (
            is_impure
            & (sizes >= settings.min_split_rows)
            & (depth < settings.max_depth)
        )

        feature = np.full(len(path_hash), LEAF)
        threshold = np.zeros(len(path_hash))
        if can_split.any():
            feature_hashes = _splitmix64(
                path_hash[can_split, None]
                + np.arange(2, 2 + feature_count, dtype=np.uint64)
            )
            sample_mask = can_split[node]
            max_features = settings.features_per_split(feature_count)
            if max_features < feature_count:
                feature_hashes[
                    ~_non_constant_features(
                        row_ranks[row[sample_mask]], sizes[can_split]
                    )
                ] = np.iinfo(np.uint64).max
            candidates = np.argsort(feature_hashes, axis=1)[:, :max_features].T
            feature[can_split], threshold[can_split] = _find_best_splits(
                x,
                ranks,
                y_quantised,
                row[sample_mask],
                weight[sample_mask],
                sizes[can_split],
                candidates,
                settings.min_leaf_rows,
            )
        is_split = feature != LEAF
        left_child = 2 * (np.cumsum(is_split) - 1)
        levels.append(
            (
                feature,
                threshold,
                np.where(is_split, next_level_offset + left_child, LEAF),
                sizes,
                value,
            )
        )
        if not is_split.any():
            break

        sample_mask = is_split[node]
        node = node[sample_mask]
        row = row[sample_mask]
        weight = weight[sample_mask]
        child = left_child[node] + (x[row, feature[node]] > threshold[node])
        order = np.argsort(child, kind="stable")
        node = child[order]
        row = row[order]
        weight = weight[order]
        path_hash = _splitmix64(
            path_hash[is_split, None] + np.arange(2, dtype=np.uint64)
        ).ravel()
        next_level_offset += len(path_hash)
    return TreeEnsemble(*map(np.concatenate, zip(*levels)))


def sum_tree_predictions(
    trees: TreeEnsemble, tree_count: int, x: np.ndarray, settings: ForestSettings
) -> np.ndarray:
    """For each row of ``x``, sum the predictions of the first ``tree_count`` trees, pruned to ``settings``."""
    row = np.tile(np.arange(len(x)), tree_count)
    node = np.repeat(np.arange(tree_count), len(x))
    can_descend = (trees.feature != LEAF) & (trees.rows >= settings.min_split_rows)
    active = np.arange(len(node))
    for _ in range(settings.max_depth):
        active = active[can_descend[node[active]]]
        current = node[active]
        node[active] = trees.left[current] + (
            x[row[active], trees.feature[current]] > trees.threshold[current]
        )
    return trees.value[node].reshape(tree_count, len(x)).cumsum(axis=0)[-1]


def _non_constant_features(ranks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a mask of non-constant features per node. Rows of ``ranks`` are grouped into nodes of ``sizes``."""
    starts = np.cumsum(sizes) - sizes
    differs = np.packbits(ranks != np.repeat(ranks[starts], sizes, axis=0), axis=1)
    return np.unpackbits(
        np.bitwise_or.reduceat(differs, starts), axis=1, count=ranks.shape[1]
    ).view(bool)


def _sort_with_indices(
    keys: np.ndarray, key_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted keys and argsort indices. For speed, pack both into one integer when they fit."""
    index_bits = keys.shape[1].bit_length()
    if key_count.bit_length() + index_bits > 63:
        order = np.argsort(keys, axis=1, kind="stable")
        return np.take_along_axis(keys, order, axis=1), order
    packed = keys << index_bits
    packed += np.arange(keys.shape[1])
    packed.sort(axis=1)
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def _find_best_splits(
    x: np.ndarray,
    ranks: np.ndarray,
    y_quantised: np.ndarray,
    row: np.ndarray,
    weight: np.ndarray,
    sizes: np.ndarray,
    candidates: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold that minimise each node's squared error; ``LEAF`` if no split is valid.

    ``candidates`` has one row per candidate feature and one column per node. The intermediate arrays have the
    same rows and one column per sample, where each column represents the split just after that sample.
    """
    nodes = np.arange(len(sizes))
    samples = np.arange(len(row))
    node = np.repeat(nodes, sizes)
    starts = np.cumsum(sizes) - sizes

    # A single sort on a composite (node, rank) key orders each node's samples by every candidate feature.
    rank = ranks.take(np.repeat(candidates * len(x), sizes, axis=1) + row)
    sort_key, order = _sort_with_indices(rank + node * len(x), len(sizes) * len(x))

    def compute_left_and_total_sums(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        totals = np.add.reduceat(terms, starts)
        sorted_terms = terms.take(order)
        sorted_terms[:, starts[1:]] -= totals[:-1]
        return (
            sorted_terms.cumsum(axis=1).astype(np.float64),
            totals.astype(np.float64)[node],
        )

    left_weight, node_weight = compute_left_and_total_sums(weight)
    left_sum, node_sum = compute_left_and_total_sums(weight * y_quantised[row])
    left_residual = left_sum - left_weight * (node_sum / node_weight)
    gain = (
        left_residual
        * left_residual
        / np.maximum(left_weight * (node_weight - left_weight), 1)
    )

    left_rows = samples + 1 - starts[node]
    np.copyto(
        gain, -1, where=np.minimum(left_rows, sizes[node] - left_rows) < min_leaf_rows
    )
    np.copyto(gain[:, :-1], -1, where=sort_key[:, 1:] == sort_key[:, :-1])

    candidate_gain = np.maximum.reduceat(gain, starts, axis=1)
    best_candidate = candidate_gain.argmax(axis=0)
    best_gain = candidate_gain.max(axis=0)
    best_positions = np.flatnonzero(
        gain[best_candidate[node], samples] == best_gain[node]
    )
    split_idx = best_positions[np.searchsorted(best_positions, starts)]
    feature = candidates[best_candidate, nodes]
    lower = x[row[order[best_candidate, split_idx]], feature]
    upper = x[row[order[best_candidate, split_idx + 1]], feature]
    midpoint = lower / 2 + upper / 2
    return np.where(best_gain < 0, LEAF, feature), np.where(
        (lower <= midpoint) & (midpoint < upper), midpoint, lower
    )


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 hash (Steele, Lea and Flood, 2014), which decorrelates consecutive integers."""
    state = state + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))
