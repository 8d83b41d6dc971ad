"""Run object detection on frames, then label and count the bounding boxes. Pixel data is never shuffled."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from typing import Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lagcast.config import COUNTED_CLASS, MIN_CONFIDENCE, CropFractions
from lagcast.functions.boxes import (
    box_caption,
    filter_classes,
    filter_confidence,
    filter_zone,
    is_confident,
)
from lagcast.functions.frames import crop_box, is_usable
from lagcast.kernels.detectors import BOX_LINE_LENGTH, Detector, NetworkDetector
from lagcast.kernels.images import stack_images_by_size
from lagcast.operators.joins import broadcast_if_small
from lagcast.operators.pixels import IMAGE_COLUMNS
from lagcast.sources.schemas import BOX

BOX_COORDINATES = ("x1", "y1", "x2", "y2")

# These are capped because the model is copied to every executor and the counted classes to every task.
MAX_MODEL_BYTES = 1 << 30
MAX_COUNTED_CLASSES = 100_000


def with_detections(
    frames: DataFrame, detector_factory: Callable[[], Detector]
) -> DataFrame:
    """Run detection on the usable frames, replacing ``pixels`` with the detected ``boxes``.

    ``detector_factory`` is called once per task, so the loaded model is reused for all of the task's frames.
    """

    @F.arrow_udf(ArrayType(BOX))
    def detect(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        detector = detector_factory()
        for image_columns in batches:
            detections = [np.empty((0, BOX_LINE_LENGTH))]
            for frame_indexes, images in stack_images_by_size(*image_columns):
                box_rows = np.array(detector(images), np.float64).reshape(
                    -1, BOX_LINE_LENGTH
                )
                box_rows[:, 0] = np.take(frame_indexes, box_rows[:, 0].astype(np.intp))
                detections.append(box_rows)
            yield _group_boxes_by_frame(
                np.concatenate(detections), len(image_columns[0])
            )

    # Mark the UDF nondeterministic so the optimizer cannot inline it into a filter and evaluate it twice.
    boxes = detect.asNondeterministic()(*IMAGE_COLUMNS)
    return frames.filter(is_usable()).withColumn("boxes", boxes).drop("pixels")


def detect_and_deduplicate(
    frames: DataFrame, detector_factory: Callable[[], Detector]
) -> DataFrame:
    """Run :func:`with_detections`, then deduplicate by ``frame_id`` once the pixel data has been dropped."""
    return with_detections(frames, detector_factory).dropDuplicates(["frame_id"])


def make_onnx_detector_factory(
    spark: SparkSession, model: bytes, **options
) -> Callable[[], Detector]:
    """Broadcast a trained ONNX model and return a detector factory. ``options`` go to :class:`NetworkDetector`."""
    if len(model) > MAX_MODEL_BYTES:
        raise ValueError(
            "the model is too large to broadcast; pass a make_detector that loads it from storage"
        )
    # Score a blank frame so that a broken model fails fast on the driver instead of in every task.
    NetworkDetector.from_onnx(model, **options)(np.zeros((1, 2, 2, 3), np.uint8))
    broadcast_model = spark.sparkContext.broadcast(model)
    return lambda: NetworkDetector.from_onnx(broadcast_model.value, **options)


def explode_boxes(detections: DataFrame) -> DataFrame:
    """Return one row per box, with its array index as ``box_position`` and its coordinates truncated to integers."""
    frame_columns = [name for name in detections.columns if name != "boxes"]
    boxes = detections.select(
        *frame_columns, F.posexplode("boxes").alias("box_position", "box")
    )
    corners = [
        F.col("box")[corner].try_cast("int").alias(corner) for corner in BOX_COORDINATES
    ]
    return boxes.select(
        *frame_columns, "box_position", "box.class_index", "box.confidence", *corners
    )


def flatten_detections(
    detections: DataFrame, classes: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return one row per confident box, with ``class_name`` and ``caption`` (both null for an unknown class)."""
    return (
        explode_boxes(detections)
        .filter(is_confident(F.col("confidence"), min_confidence))
        .join(broadcast_if_small(classes), "class_index", "left")
        .withColumn("caption", box_caption(F.col("class_name"), F.col("confidence")))
    )


@dataclass(frozen=True)
class ClassCounter:
    """Counts boxes per frame, filtered by class and confidence. Objects are not tracked across frames."""

    class_indexes: Collection[int]
    min_confidence: float = MIN_CONFIDENCE

    @classmethod
    def named(
        cls,
        classes: DataFrame,
        name: str = COUNTED_CLASS,
        min_confidence: float = MIN_CONFIDENCE,
    ) -> ClassCounter:
        """Create a counter for the detector classes whose name exactly matches ``name``."""
        matches = (
            classes.filter(F.col("class_name") == name)
            .select("class_index")
            .take(MAX_COUNTED_CLASSES + 1)
        )
        if len(matches) > MAX_COUNTED_CLASSES:
            raise ValueError(
                f"more than {MAX_COUNTED_CLASSES} classes are named {name!r}; is this a class list?"
            )
        return cls(tuple(match["class_index"] for match in matches), min_confidence)

    def count_class(self) -> Column:
        """Count the matching boxes. The result is 0 for an empty array and null where detection failed."""
        return F.array_size(self._counted_boxes())

    def count_confident(self) -> Column:
        """Count the boxes of any class that pass the confidence threshold."""
        return F.array_size(filter_confidence("boxes", self.min_confidence))

    def count_in_zone(self, crop: CropFractions = CropFractions()) -> dict[str, Column]:
        """Return the zone's left and right bounds and the number of matching boxes centred between them."""
        bounds = crop_box(crop)
        zone_count = F.array_size(
            filter_zone(self._counted_boxes(), bounds["x1"], bounds["x2"])
        )
        return {
            "zone_left": bounds["x1"],
            "zone_right": bounds["x2"],
            "zone_count": F.when(F.col("width").isNotNull(), zone_count),
        }

    def _counted_boxes(self) -> Column:
        return filter_confidence(
            filter_classes("boxes", self.class_indexes), self.min_confidence
        )


def _group_boxes_by_frame(box_rows: np.ndarray, frame_count: int) -> pa.Array:
    """Build one list of boxes per frame in a batch. The first column of ``box_rows`` is the frame index."""
    frame_index, class_index, *box_fields = box_rows[
        np.argsort(box_rows[:, 0], kind="stable")
    ].T
    boxes = pa.StructArray.from_arrays(
        [class_index.astype(np.int64), *box_fields], BOX.names
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(frame_index, np.arange(frame_count + 1)).astype(np.int32), boxes
    )
