"""Column expressions for camera frames: validation, late arrival checks, crop bounds and file names."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lagcast.config import CropFractions
from lagcast.functions.calendar import to_micros

OK = "ok"


def frame_status() -> Column:
    """Validate a frame's pixel data, dimensions and byte length, returning the first error code or ``'ok'``."""
    width = F.col("width")
    height = F.col("height")
    channels = F.col("channels")
    byte_count = F.zeroifnull(F.octet_length("pixels"))
    has_valid_size = ((width >= 2) & (height >= 1) & (channels >= 1)).eqNullSafe(True)
    # Cast to double to avoid overflow on huge dimensions; doubles are exact for any possible byte length.
    expected_bytes = width.cast("double") * height * channels
    return (
        F.when(byte_count == 0, "no_pixels")
        .when(~has_valid_size, "bad_size")
        .when(byte_count != expected_bytes, "bad_length")
        .otherwise(OK)
    )


def is_usable() -> Column:
    """Check whether a frame's pixel data forms a valid image of the declared dimensions."""
    return frame_status() == OK


def is_timely(max_delay: timedelta) -> Column:
    """Check whether a frame arrived no more than ``max_delay`` after it was captured."""
    return F.unix_micros("arrived_at") - F.unix_micros("ts") <= to_micros(max_delay)


def crop_box(crop: CropFractions) -> dict[str, Column]:
    """Return the crop's pixel bounds ``x1``, ``y1``, ``x2`` and ``y2``, rounded down. Upper bounds are exclusive."""
    edges = {
        "x1": ("width", crop.left),
        "y1": ("height", crop.top),
        "x2": ("width", crop.right),
        "y2": ("height", crop.bottom),
    }
    return {
        name: F.floor(F.col(size_col) * float(fraction)).cast("int")
        for name, (size_col, fraction) in edges.items()
    }


def frame_file_name(index: Column | str) -> Column:
    """Format the file name for a sampled frame, such as ``frame_0007.jpg``."""
    return F.format_string("frame_%04d.jpg", index)
