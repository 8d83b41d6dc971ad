"""Kernels for batching raw frames by shape and resizing image batches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Target size of an image batch, which bounds memory use per task.
STACK_BYTES = 1 << 20

# Number of values resized per chunk, chosen to fit in the CPU cache.
_VALUES_PER_STEP = 1 << 15

# The free parameter of cubic convolution (Keys, IEEE Trans. ASSP 29, 1981).
CUBIC_A = -0.75


def stack_images_by_size(
    pixels: pa.Array, width: pa.Array, height: pa.Array, channels: pa.Array
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Batch valid frames by shape, yielding their row indices and a (batch, height, width, channels) array."""
    indices_by_shape = defaultdict(list)
    for idx, shape in enumerate(
        zip(height.to_pylist(), width.to_pylist(), channels.to_pylist())
    ):
        indices_by_shape[shape].append(idx)
    for shape, indices in indices_by_shape.items():
        batch_size = max(1, STACK_BYTES // int(np.prod(shape)))
        for start in range(0, len(indices), batch_size):
            batch_indices = indices[start : start + batch_size]
            frames = [
                np.frombuffer(pixels[idx].as_buffer(), np.uint8)
                for idx in batch_indices
            ]
            yield batch_indices, np.stack(frames).reshape(len(batch_indices), *shape)


def resize(
    images: np.ndarray, height: int, width: int, cubic: bool = True
) -> np.ndarray:
    """Resize an image batch with bicubic or bilinear interpolation, using half-pixel centres and edge replication."""
    batch_size, old_height, old_width, channels = images.shape
    resized = images
    if width != old_width:
        # Move columns to the first axis so that resampling operates on long, contiguous vectors.
        columns = images.transpose(2, 3, 0, 1).reshape(old_width, -1)
        resized = _resample(columns, width, cubic, exact=height != old_height)
        resized = resized.reshape(width, channels, batch_size, old_height).transpose(
            2, 3, 0, 1
        )
    if height != old_height:
        rows = resized.transpose(1, 0, 2, 3).reshape(old_height, -1)
        resized = (
            _resample(rows, height, cubic)
            .reshape(height, batch_size, width, channels)
            .transpose(1, 0, 2, 3)
        )
    return np.ascontiguousarray(resized)


def _resample(
    values: np.ndarray, size: int, cubic: bool, exact: bool = False
) -> np.ndarray:
    """Resample the first axis to length ``size``. Return uint8, or unrounded and unclipped float32 if ``exact``."""
    src_coords = (np.arange(size) + 0.5) * len(values) / size - 0.5
    taps = np.floor(src_coords).astype(np.intp)[:, None] + (
        (-1, 0, 1, 2) if cubic else (0, 1)
    )
    distance = np.abs(src_coords[:, None] - taps)
    weights = (_cubic_weight(distance) if cubic else 1 - distance).astype(np.float32)
    values = np.ascontiguousarray(values)
    result = np.empty((size, values.shape[1]), np.float32 if exact else np.uint8)
    chunk_size = max(1, _VALUES_PER_STEP // values.shape[1])
    for start in range(0, size, chunk_size):
        chunk = slice(start, start + chunk_size)
        interpolated = np.einsum(
            "lt,ltv->lv",
            weights[chunk],
            values.take(taps[chunk], axis=0, mode="clip").astype(np.float32),
        )
        result[chunk] = interpolated if exact else np.rint(interpolated).clip(0, 255)
    return result


def _cubic_weight(distance: np.ndarray) -> np.ndarray:
    near = ((CUBIC_A + 2) * distance - (CUBIC_A + 3)) * distance**2 + 1
    far = CUBIC_A * (((distance - 5) * distance + 8) * distance - 4)
    return np.where(distance <= 1, near, far)
