"""Crop and zoom frames in batch or streaming queries, without shuffling pixel data."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagcast.config import CropFractions
from lagcast.functions.frames import crop_box, is_usable
from lagcast.kernels.images import stack_images_by_size, resize

IMAGE_COLUMNS = ("pixels", "width", "height", "channels")


def crop_frames(frames: DataFrame, crop: CropFractions = CropFractions()) -> DataFrame:
    """Return the usable frames with ``pixels`` cropped and the crop bounds added as ``x1``, ``y1``, ``x2``, ``y2``.

    ``width`` and ``height`` are set to the cropped size. ``pixels`` is null if either is less than one pixel.
    """
    crop_columns = {
        "pixels": _transform_region(crop, lambda region, height, width: region),
        **crop_box(crop),
    }
    size_columns = {
        "width": F.col("x2") - F.col("x1"),
        "height": F.col("y2") - F.col("y1"),
    }
    return (
        frames.filter(is_usable()).withColumns(crop_columns).withColumns(size_columns)
    )


def zoom_frames(frames: DataFrame, crop: CropFractions = CropFractions()) -> DataFrame:
    """Return the usable frames with the crop region resized to the full frame size by bicubic interpolation.

    ``pixels`` is null if the region's width or height is less than one pixel.
    """
    return frames.filter(is_usable()).withColumn(
        "pixels", _transform_region(crop, resize)
    )


def _transform_region(
    crop: CropFractions, transform: Callable[[np.ndarray, int, int], np.ndarray]
) -> Column:
    """Return a binary column with the result of ``transform(regions, frame height, frame width)`` for each frame."""

    @F.arrow_udf("binary")
    def transform_region(*columns: pa.Array) -> pa.Array:
        image_columns = columns[: len(IMAGE_COLUMNS)]
        bounds = columns[len(IMAGE_COLUMNS) :]
        results = [None] * len(columns[0])
        for row_indices, images in stack_images_by_size(*image_columns):
            x1, y1, x2, y2 = (bound[row_indices[0]].as_py() for bound in bounds)
            if x1 < x2 and y1 < y2:
                for row_index, image in zip(
                    row_indices, transform(images[:, y1:y2, x1:x2], *images.shape[1:3])
                ):
                    results[row_index] = image.tobytes()
        return pa.array(results, pa.binary())

    return transform_region(*IMAGE_COLUMNS, *crop_box(crop).values())
