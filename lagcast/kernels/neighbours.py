"""Mutual information estimation for two series using k-nearest-neighbour distances.

Implements the first estimator of Kraskov, Stögbauer and Grassberger (Phys. Rev. E 69, 066138, 2004).
"""

from __future__ import annotations

import numpy as np

# Series are quantised to integers in units of 1e-15 standard deviations, so strict distance comparisons are exact.
_UNITS_PER_DEVIATION = 1e15
_TIE_NOISE = 1e-10


def estimate_mutual_information(
    x: np.ndarray, y: np.ndarray, n_neighbours: int, tie_breaks: int
) -> float:
    """Estimate mutual information in nats, averaged over ``tie_breaks`` runs with seeded tie-breaking jitter.

    Return 0 if either series is constant or has at most ``n_neighbours`` samples.
    """
    n_samples = len(x)
    if n_samples <= n_neighbours or x.min() == x.max() or y.min() == y.max():
        return 0.0
    # digamma(n + 1) equals the n-th harmonic number minus a constant, which cancels out.
    harmonic = np.concatenate([[0.0], np.cumsum(1 / np.arange(1, n_samples))])
    canonical_order = np.lexsort((x, y))
    # The neighbour search is fastest along the series with fewer ties.
    primary, secondary = sorted(
        (x[canonical_order], y[canonical_order]),
        key=lambda series: -len(np.unique(series)),
    )
    scores = []
    for seed in range(tie_breaks):
        rng = np.random.default_rng(seed)
        first = _standardise_with_jitter(primary, rng)
        second = _standardise_with_jitter(secondary, rng)
        radius = kth_neighbour_distance(first, second, n_neighbours)
        marginal_terms = (
            harmonic[_count_within_radius(first, radius)]
            + harmonic[_count_within_radius(second, radius)]
        )
        scores.append(
            max(
                0.0,
                harmonic[n_samples - 1]
                + harmonic[n_neighbours - 1]
                - marginal_terms.mean(),
            )
        )
    return float(np.mean(scores))


def kth_neighbour_distance(x: np.ndarray, y: np.ndarray, k: int) -> np.ndarray:
    """Return the Chebyshev distance from each integer point to its k-th nearest neighbour, excluding itself.

    Search a window around each point in ``x`` order, and widen it until the ``x`` distance at both edges
    rules out any closer neighbour.
    """
    max_distance = np.iinfo(np.int64).max
    order = np.argsort(x)
    x, y = x[order], y[order]
    radius = np.empty(len(x), np.int64)
    active, half_window = np.arange(len(x)), 4 * k
    while len(active):
        window_idx = active[:, None] + np.arange(-half_window, half_window + 1)
        clipped_idx = window_idx.clip(0, len(x) - 1)
        dx = np.where(
            window_idx == clipped_idx,
            np.abs(x[clipped_idx] - x[active, None]),
            max_distance,
        )
        distance = np.maximum(dx, np.abs(y[clipped_idx] - y[active, None]))
        kth_distance = np.partition(distance, k, axis=1)[:, k]
        radius[order[active]] = kth_distance
        active = active[np.minimum(dx[:, 0], dx[:, -1]) < kth_distance]
        half_window = 3 * half_window
    return radius


def _standardise_with_jitter(
    series: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    z_scores = (series - series.mean()) / series.std()
    noise = _TIE_NOISE * rng.standard_normal(len(series))
    return np.rint((z_scores + noise) * _UNITS_PER_DEVIATION).astype(np.int64)


def _count_within_radius(series: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Count the other values strictly within each value's radius."""
    sorted_values = np.sort(series)
    counts = np.searchsorted(sorted_values, series + radius, "left") - np.searchsorted(
        sorted_values, series - radius, "right"
    )
    return np.maximum(counts - 1, 0)
