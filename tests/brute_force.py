"""Brute-force reference implementations of logic that cannot be expressed in SQL."""

import math
from datetime import timedelta

import numpy as np


def filter_usable_frames(rows: list[dict]) -> list[dict]:
    def is_usable(row: dict) -> bool:
        width, height, channels = (
            row[name] or 0 for name in ("width", "height", "channels")
        )
        return (
            width >= 2
            and height > 0
            and channels > 0
            and len(row["pixels"] or b"") == width * height * channels
        )

    return sorted(
        {row["frame_id"]: row for row in rows if is_usable(row)}.values(),
        key=lambda row: row["frame_id"],
    )


def decode_image(row: dict) -> np.ndarray:
    return np.frombuffer(row["pixels"], np.uint8).reshape(
        row["height"], row["width"], row["channels"]
    )


def throttle_frames(
    rows: list[dict], min_interval: timedelta = timedelta(seconds=5)
) -> list[dict]:
    """Return frames at least ``min_interval`` apart per camera, ordered by camera and an added ``frame_index``."""
    last_ts, counts, sampled_frames = {}, {}, []
    for row in sorted(
        rows, key=lambda row: (row["camera_id"], row["ts"], row["frame_id"])
    ):
        camera = row["camera_id"]
        if row["ts"] - last_ts.setdefault(camera, row["ts"]) >= min_interval:
            sampled_frames.append({**row, "frame_index": counts.get(camera, 0)})
            last_ts[camera], counts[camera] = row["ts"], counts.get(camera, 0) + 1
    return sampled_frames


def crop_and_resize(
    image: np.ndarray, top=0.0, bottom=1.0, left=0.17, right=0.83
) -> np.ndarray:
    height, width, _ = image.shape
    region = image[
        int(height * top) : int(height * bottom), int(width * left) : int(width * right)
    ]
    row_weights = _cubic_interpolation_matrix(region.shape[0], height)
    column_weights = _cubic_interpolation_matrix(region.shape[1], width)
    return (
        np.einsum(
            "yi,ijc,xj->yxc",
            row_weights,
            region.astype(float),
            column_weights,
            optimize=True,
        )
        .round()
        .clip(0, 255)
    )


def _cubic_interpolation_matrix(
    source_size: int, target_size: int, a: float = -0.75
) -> np.ndarray:
    matrix = np.zeros((target_size, source_size))
    for target in range(target_size):
        centre = (target + 0.5) * source_size / target_size - 0.5
        for tap in range(math.floor(centre) - 1, math.floor(centre) + 3):
            d = abs(centre - tap)
            weight = (
                (a + 2) * d**3 - (a + 3) * d**2 + 1
                if d <= 1
                else a * d**3 - 5 * a * d**2 + 8 * a * d - 4 * a
            )
            matrix[target, min(max(tap, 0), source_size - 1)] += weight
    return matrix


def find_bright_regions(image: np.ndarray) -> list[tuple]:
    """Return the class, confidence and bounding box of each bright region, using flood fill."""
    unvisited = set(map(tuple, np.argwhere(image >= 200).tolist()))
    boxes = []
    while unvisited:
        region = [unvisited.pop()]
        for y, x, channel in region:
            neighbours = {
                (y - 1, x, channel),
                (y + 1, x, channel),
                (y, x - 1, channel),
                (y, x + 1, channel),
            } & unvisited
            unvisited -= neighbours
            region += neighbours
        ys, xs, channels = zip(*region)
        boxes.append(
            (
                channels[0],
                min(len(region) / 20, 1),
                min(xs),
                min(ys),
                max(xs) + 1,
                max(ys) + 1,
            )
        )
    return sorted(boxes)


def mutual_information(x, y, seed: int = 0, k: int = 3) -> float:
    """Compute the first Kraskov (KSG) estimator from all pairwise distances, breaking ties with random noise."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    if len(x) <= k or np.ptp(x) == 0 or np.ptp(y) == 0:
        return 0.0
    noise = np.random.default_rng(seed).normal(0, 1e-10, (2, len(x)))
    x = x / x.std() + noise[0]
    y = y / y.std() + noise[1]
    dx = np.abs(x[:, None] - x)
    dy = np.abs(y[:, None] - y)
    radius = np.partition(np.maximum(dx, dy), k, axis=1)[:, [k]]
    digamma = (
        np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(x)))])
        - np.euler_gamma
    )
    marginal_terms = (
        digamma[(dx < radius).sum(axis=1)] + digamma[(dy < radius).sum(axis=1)]
    )
    return max(0.0, digamma[len(x)] + digamma[k] - marginal_terms.mean())


def min_split_error(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, min_leaf_rows: int
) -> float:
    """Return the minimum weighted squared error over all valid splits, or infinity if there are none."""
    left_masks = (column <= value for column in x.T for value in np.unique(column))
    valid_masks = [
        left for left in left_masks if min(left.sum(), (~left).sum()) >= min_leaf_rows
    ]
    return min((split_error(y, weight, left) for left in valid_masks), default=math.inf)


def split_error(y: np.ndarray, weight: np.ndarray, left: np.ndarray) -> float:
    return sum(
        weight[mask] @ (y[mask] - np.average(y[mask], weights=weight[mask])) ** 2
        for mask in (left, ~left)
    )
