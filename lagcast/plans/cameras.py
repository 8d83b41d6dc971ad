"""Batch plans for archived camera frames and detections: throttling, cropping, zooming, detection and counting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.config import CropFractions
from lagcast.functions.frames import is_usable
from lagcast.functions.numeric import named
from lagcast.kernels.detectors import BrightRegions, Detector
from lagcast.operators.detection import (
    BOX_COORDINATES,
    ClassCounter,
    detect_and_deduplicate,
    explode_boxes,
    flatten_detections,
)
from lagcast.operators.pixels import crop_frames, zoom_frames
from lagcast.operators.throttle import with_file_name, throttle
from lagcast.plans import inputs
from lagcast.plans.inputs import DETECTIONS_TABLE, FRAMES_TABLE
from lagcast.sources.frames import deduplicate_frames, read_frames, scan_frames
from lagcast.sources.schemas import DETECTIONS, FRAMES
from lagcast.sources.tables import scan_table, get_table_path

_FRAME = ("frame_id", "camera_id", "ts")
_LABELLED_BOX = (
    "frame_id",
    "box_position",
    "camera_id",
    "class_name",
    "confidence",
    *BOX_COORDINATES,
    "caption",
)


def throttled_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each camera's valid frames to at least five seconds apart and add frame indexes and file names."""
    frames = (
        scan_table(spark, get_table_path(data_dir, FRAMES_TABLE), FRAMES)
        .filter(is_usable())
        .select(*_FRAME)
    )
    return with_file_name(throttle(frames)).select(
        "camera_id", "frame_index", "frame_id", "ts", "file_name"
    )


def cropped_frames(
    spark: SparkSession, data_dir: str, crop: CropFractions = CropFractions()
) -> DataFrame:
    """Return the bounds, byte length and SHA-256 hash of each valid frame's region of interest."""
    cropped = crop_frames(
        scan_table(spark, get_table_path(data_dir, FRAMES_TABLE), FRAMES), crop
    )
    digest_columns = {
        "crop_bytes": F.octet_length("pixels").cast("long"),
        "crop_sha256": F.sha2("pixels", 256),
    }
    return cropped.select(
        "frame_id", *BOX_COORDINATES, *named(digest_columns)
    ).distinct()


def zoomed_frames(
    spark: SparkSession, data_dir: str, crop: CropFractions = CropFractions()
) -> DataFrame:
    """Zoom each valid frame into its region of interest."""
    zoomed = zoom_frames(
        read_frames(spark, get_table_path(data_dir, FRAMES_TABLE)), crop
    )
    return zoomed.select("frame_id", "width", "height", "channels", "pixels")


def detect_objects(
    spark: SparkSession,
    data_dir: str,
    make_detector: Callable[[], Detector] = BrightRegions,
) -> DataFrame:
    """Run a detector on the valid frames and return all bounding boxes, regardless of confidence."""
    detections = detect_and_deduplicate(
        scan_frames(spark, get_table_path(data_dir, FRAMES_TABLE)), make_detector
    )
    return explode_boxes(detections).select(
        "frame_id", "camera_id", "class_index", "confidence", *BOX_COORDINATES
    )


def score_frames(
    spark: SparkSession, data_dir: str, make_detector: Callable[[], Detector]
) -> DataFrame:
    """Run a detector, such as a trained network, and return labelled boxes above the confidence threshold."""
    detections = detect_and_deduplicate(
        scan_frames(spark, get_table_path(data_dir, FRAMES_TABLE)), make_detector
    )
    boxes = flatten_detections(detections, inputs.detector_classes(spark, data_dir))
    return boxes.select(*_LABELLED_BOX, "class_index")


def confident_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored bounding boxes above the confidence threshold, with class names and captions."""
    detections = deduplicate_frames(
        scan_table(spark, get_table_path(data_dir, DETECTIONS_TABLE), DETECTIONS)
    )
    return flatten_detections(
        detections, inputs.detector_classes(spark, data_dir)
    ).select(*_LABELLED_BOX)


def surfer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored detections above the confidence threshold per frame, for surfers and for all classes."""
    counter = ClassCounter.named(inputs.detector_classes(spark, data_dir))
    counts = {
        "surfer_count": counter.count_class(),
        "confident_count": counter.count_confident(),
    }
    detections = scan_table(
        spark, get_table_path(data_dir, DETECTIONS_TABLE), DETECTIONS
    )
    return detections.select(*_FRAME, *named(counts)).distinct()


def sampled_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count surfers in the full frame and its zoom region, sampling scored frames at least five seconds apart."""
    counter = ClassCounter.named(inputs.detector_classes(spark, data_dir))
    scored_frames = scan_table(
        spark, get_table_path(data_dir, DETECTIONS_TABLE), DETECTIONS
    ).filter(F.col("boxes").isNotNull())
    counts = scored_frames.select(
        *_FRAME,
        *named({"surfer_count": counter.count_class(), **counter.count_in_zone()}),
    )
    return throttle(counts).drop("frame_index")
