"""Streaming jobs for camera frames and detections: ingestion, live object counts and per-minute aggregates.

Each job deduplicates frames, even when files arrive out of order or arbitrarily late.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagcast.config import COUNTED_CLASS, MAX_FRAME_DELAY, MIN_CONFIDENCE
from lagcast.functions.boxes import filter_confidence
from lagcast.functions.calendar import minute_start
from lagcast.functions.frames import OK, frame_status, is_timely
from lagcast.kernels.detectors import Detector
from lagcast.operators.detection import (
    BOX_COORDINATES,
    ClassCounter,
    flatten_detections,
    with_detections,
)
from lagcast.sources.frames import ROW_LOCATION, exclude_frames, with_row_location
from lagcast.sources.store import Commit
from lagcast.streaming.repeats import DeduplicationState
from lagcast.streaming.sinks import (
    Output,
    RunningStream,
    IncrementalAggregate,
    cached,
    start_append_stream,
)

_FRAME_COLUMNS = ("frame_id", "camera_id", "ts")
_SEEN = DeduplicationState("seen_frames")
_COUNTS = DeduplicationState("counts")


def ingest_frames(frames: DataFrame, output: Output) -> RunningStream:
    """Deduplicate a file stream, add ``frame_status``, and write valid rows to ``frames`` and others to ``quarantine``.

    One row per new frame is selected using only metadata, so its pixels go directly from the scan to the store.
    """

    def write_new_frames(batch: DataFrame, commit: Commit) -> None:
        with cached(batch.select("frame_id", "ts", ROW_LOCATION)) as headers:
            with _SEEN.unseen(
                headers.groupBy("frame_id", "ts").agg(
                    F.min(ROW_LOCATION).alias(ROW_LOCATION)
                ),
                commit.store,
            ) as new_headers:
                selected = _SEEN.add(new_headers, commit)
            with cached(
                headers.drop("ts").join(
                    selected, ["frame_id", ROW_LOCATION], "left_anti"
                )
            ) as duplicates:
                new_frames = exclude_frames(batch, duplicates).drop(ROW_LOCATION)
                is_valid = F.col("frame_status") == OK
                commit.write_all(
                    frames=new_frames.filter(is_valid),
                    quarantine=new_frames.filter(~is_valid),
                )

    with_status = with_row_location(frames).withColumn("frame_status", frame_status())
    return start_append_stream(
        with_status,
        output,
        write_new_frames,
        ["frames", "quarantine"],
        like=with_status.drop(ROW_LOCATION),
    )


def build_frame_manifest(ingested_frames: DataFrame) -> DataFrame:
    """Return each ingested frame's status, with the byte count and SHA-256 of its pixel data, if any."""
    pixels = F.when(F.octet_length("pixels") > 0, F.col("pixels"))
    return ingested_frames.select(
        *_FRAME_COLUMNS,
        "frame_status",
        F.octet_length(pixels).cast("long").alias("byte_count"),
        F.sha2(pixels, 256).alias("pixels_sha256"),
    )


def stream_object_counts(
    frames: DataFrame,
    detector_factory: Callable[[], Detector],
    classes: DataFrame,
    output: Output,
    class_name: str = COUNTED_CLASS,
    min_confidence: float = MIN_CONFIDENCE,
    with_boxes: bool = False,
) -> RunningStream:
    """Run a detector on every usable frame and write the number of ``class_name`` objects per frame to ``counts``.

    If ``with_boxes`` is set, boxes that meet ``min_confidence`` are also written to ``boxes`` with their label and their
    frame's count, and that table becomes the stream's result. Deduplication runs after detection, because rescoring
    an occasional duplicate is far cheaper than shuffling all pixel data.
    """
    count = (
        ClassCounter.named(classes, class_name, min_confidence)
        .count_class()
        .alias("surfer_count")
    )
    text = F.concat(
        F.lit(f"{class_name}s detected: "), F.col("surfer_count").cast("string")
    )
    boxes = (
        [filter_confidence("boxes", min_confidence).alias("boxes")]
        if with_boxes
        else []
    )
    detections = (
        with_detections(frames, detector_factory)
        .select(*_FRAME_COLUMNS, count, *boxes)
        .withColumn("counter_text", text)
    )

    def build_labelled_boxes(df: DataFrame) -> DataFrame:
        return flatten_detections(df, classes, min_confidence).select(
            *_FRAME_COLUMNS,
            "class_index",
            "class_name",
            "confidence",
            *BOX_COORDINATES,
            "caption",
            "surfer_count",
        )

    def write_counts_and_boxes(batch: DataFrame, commit: Commit) -> None:
        with _COUNTS.unseen(
            batch.dropDuplicates(["frame_id"]), commit.store
        ) as new_detections, cached(new_detections):
            _COUNTS.add(new_detections.drop("boxes"), commit)
            commit.write("boxes", build_labelled_boxes(new_detections))

    if with_boxes:
        return start_append_stream(
            detections,
            output,
            write_counts_and_boxes,
            ["boxes"],
            like=build_labelled_boxes(detections),
        )
    return start_append_stream(
        detections, output, _COUNTS.add_unseen, ["counts"], like=detections
    )


def stream_crowd_per_minute(
    detections: DataFrame,
    counter: ClassCounter,
    output: Output,
    max_delay: timedelta = MAX_FRAME_DELAY,
) -> RunningStream:
    """Maintain the mean and maximum count per camera and minute, over scored frames received within ``max_delay``."""
    scored = detections.filter(F.col("boxes").isNotNull() & is_timely(max_delay))
    counts = scored.select(*_FRAME_COLUMNS, counter.count_class().alias("count"))
    merge_functions = {
        "frame_count": F.sum,
        "mean_surfers": _weighted_mean,
        "max_surfers": F.max,
    }
    minute_stats = IncrementalAggregate(
        "crowd_per_minute",
        ("camera_id", "minute_start"),
        merge_functions,
        time_key="minute_start",
    )

    def merge_batch(batch: DataFrame, commit: Commit) -> None:
        minute_stats.merge(
            _aggregate_crowd_by_minute(_SEEN.add_unseen(batch, commit)), commit
        )

    return minute_stats.start(
        counts, output, merge_batch, like=_aggregate_crowd_by_minute(counts)
    )


def _aggregate_crowd_by_minute(counts: DataFrame) -> DataFrame:
    return counts.groupBy("camera_id", minute_start("ts").alias("minute_start")).agg(
        F.count("*").alias("frame_count"),
        F.avg("count").alias("mean_surfers"),
        F.max("count").alias("max_surfers"),
    )


def _weighted_mean(mean: str) -> Column:
    """Merge partial means, weighted by frame count. Rounding recovers each integer sum, so batching has no effect."""
    return F.sum(F.round(F.col(mean) * F.col("frame_count"))) / F.sum("frame_count")
