"""Column expressions for a frame's array of bounding boxes. They are evaluated per row and need no shuffle."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_confident(confidence: Column, threshold: float) -> Column:
    """Check whether ``confidence`` exceeds ``threshold``. Excludes NaN, which Spark orders above any number."""
    return (confidence > threshold) & ~F.isnan(confidence)


def filter_confidence(boxes: Column | str, threshold: float) -> Column:
    """Keep boxes with a confidence strictly above ``threshold``."""
    return F.filter(boxes, lambda box: is_confident(box["confidence"], threshold))


def filter_classes(boxes: Column | str, class_indexes: Collection[int]) -> Column:
    """Keep boxes that belong to the given classes."""
    return F.filter(boxes, lambda box: box["class_index"].isin(list(class_indexes)))


def filter_zone(boxes: Column | str, left: Column, right: Column) -> Column:
    """Keep boxes whose horizontal centre is in ``[left, right)``."""

    def is_in_zone(box: Column) -> Column:
        centre_x = (box["x1"] + box["x2"]) / 2
        return (centre_x >= left) & (centre_x < right)

    return F.filter(boxes, is_in_zone)


def box_caption(class_name: Column, confidence: Column) -> Column:
    """Format a bounding box label, such as ``Surfer 0.50``. Returns null if the class name is null."""
    # Unlike format_string and bround, format_number resolves rounding ties using the double's exact binary value.
    return F.concat(
        class_name,
        F.lit(" "),
        F.call_function("format_number", confidence, F.lit("0.00")),
    )
