"""Frame collector: throttle each camera to one frame per gap, then zoom, index and store the selected frames.

Files may arrive in any order, and the result always matches a single batch run over all data received. To achieve
this, the collector stores the header (no pixels) of every on-time frame, and each micro-batch recomputes a camera's
selection from its earliest new frame onwards. If an index is reassigned, the new frame is appended and the old one is
recorded in ``replaced``; nothing is overwritten. A previously skipped frame that is now selected is reloaded from the
source, so source files must be retained for as long as earlier frames can still arrive.

Each micro-batch runs the parallel :mod:`~lagcast.operators.throttle` on headers. A stateful function keyed by camera
would send all of a busy camera's pixel data through a single task.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagcast.config import FRAME_GAP, MAX_FRAME_DELAY, CropFractions
from lagcast.functions.frames import is_timely, is_usable
from lagcast.operators.joins import broadcast_if_small
from lagcast.operators.key_filter import BloomFilter
from lagcast.operators.pixels import zoom_frames
from lagcast.operators.throttle import (
    INITIAL_FRAME_INDEX,
    throttle_with_initial_frames,
    with_file_name,
)
from lagcast.session import empty_dataframe
from lagcast.sources.frames import ROW_LOCATION, select_frames, with_row_location
from lagcast.sources.schemas import FRAMES
from lagcast.sources.store import Commit, TableStore
from lagcast.sources.tables import scan_table, stream_table
from lagcast.streaming.sinks import Output, RunningStream, cached, commit_batches

_COLLECTED_SCHEMA = (
    "camera_id long, frame_index long, frame_id long, ts timestamp, file_name string, "
    "width int, height int, channels int, pixels binary"
)
_HEADER_COLUMNS = ["camera_id", "frame_id", "ts"]
_SLOT_COLUMNS = [*_HEADER_COLUMNS, "frame_index"]


def read_collected_frames(store: TableStore) -> DataFrame:
    """Read the frames in a collector's output directory, excluding those that have been replaced."""
    if "frames" not in store:
        return empty_dataframe(store.spark, StructType.fromDDL(_COLLECTED_SCHEMA))
    frames = store.appended("frames")
    if "replaced" not in store:
        return frames
    return BloomFilter(store.appended("replaced"), "frame_id").treat_suspects(
        frames, partial(_exclude_replaced_frames, store)
    )


def read_replaced_frames(store: TableStore) -> DataFrame:
    """Read the camera, index, id and timestamp of each stored frame whose index was reassigned to an earlier frame."""
    if "replaced" not in store:
        return empty_dataframe(
            store.spark, StructType.fromDDL(_COLLECTED_SCHEMA)
        ).select(*_SLOT_COLUMNS)
    return store.appended("replaced").filter(
        F.col("frame_index") != INITIAL_FRAME_INDEX
    )


@dataclass(frozen=True)
class FrameCollector:
    """Collects usable frames that arrived within ``max_delay`` of their capture time."""

    gap: timedelta = FRAME_GAP
    crop: CropFractions = CropFractions()
    max_delay: timedelta = MAX_FRAME_DELAY

    def __post_init__(self) -> None:
        if self.gap <= timedelta(0) or self.max_delay < timedelta(0):
            raise ValueError(
                "the gap must be positive and the delay must not be negative"
            )

    def start(
        self,
        spark: SparkSession,
        source: str,
        output: Output,
        files_per_batch: int | None = None,
    ) -> RunningStream:
        """Start collecting frames from ``source``, resuming each camera's throttle state and index if present."""
        store = TableStore(spark, output.folder)
        frames = with_row_location(stream_table(spark, source, FRAMES, files_per_batch))
        eligible_frames = frames.filter(is_usable() & is_timely(self.max_delay))
        query = output.start(
            commit_batches(
                eligible_frames.writeStream, store, partial(self._collect, source)
            )
        )
        return RunningStream(query, lambda: read_collected_frames(store))

    def _collect(self, source: str, batch: DataFrame, commit: Commit) -> None:
        """Write the batch's headers, new or changed ``slots`` (index assignments), and pixels for those slots only."""
        headers = commit.write(
            "headers",
            batch.groupBy(_HEADER_COLUMNS).agg(F.min(ROW_LOCATION).alias(ROW_LOCATION)),
        )
        has_state = "slots" in commit.store
        if has_state:
            slots = self._decide_again(headers.select(_HEADER_COLUMNS), commit)
        else:
            slots = commit.write(
                "slots",
                throttle_with_initial_frames(headers.select(_HEADER_COLUMNS), self.gap),
            )
        next_indexes = slots.select(
            "camera_id", (F.col("frame_index") + 1).alias("next_index")
        )
        next_indexes = (
            next_indexes.union(commit.store.latest("cameras"))
            if has_state
            else next_indexes
        )

        with cached(
            slots.filter(F.col("frame_index") != INITIAL_FRAME_INDEX).join(
                headers, _HEADER_COLUMNS, "left"
            )
        ) as pending_slots:
            selected = select_frames(
                batch,
                pending_slots.select("frame_id", ROW_LOCATION, "frame_index").dropna(),
            )
            if (
                has_state
                and (
                    reloaded := _reload_frames(
                        source, pending_slots.filter(F.col(ROW_LOCATION).isNull())
                    )
                )
                is not None
            ):
                selected = selected.unionByName(reloaded)
            commit.write_all(
                frames=with_file_name(zoom_frames(selected, self.crop)).select(
                    *StructType.fromDDL(_COLLECTED_SCHEMA).names
                ),
                cameras=next_indexes.groupBy("camera_id").agg(
                    F.max("next_index").alias("next_index")
                ),
            )

    def _decide_again(self, new_headers: DataFrame, commit: Commit) -> DataFrame:
        """Rerun the throttle from the last slot that the new frames cannot affect, and write the changes."""
        store, ts = commit.store, F.col("ts")
        with ExitStack() as stack:
            earliest_by_camera = stack.enter_context(
                cached(
                    new_headers.groupBy("camera_id").agg(F.min(ts).alias("earliest"))
                )
            )
            earliest_micros = earliest_by_camera.agg(
                F.unix_micros(F.min("earliest"))
            ).first()[0]
            is_recent = ts > F.timestamp_micros(
                F.lit(earliest_micros).cast("long")
            ) - F.lit(self.gap)
            current_slots = (
                _exclude_replaced_frames(
                    store, store.appended("slots").filter(is_recent)
                )
                .join(broadcast_if_small(earliest_by_camera), "camera_id")
                .filter(ts > F.col("earliest") - F.lit(self.gap))
                .select(_SLOT_COLUMNS)
            )
            stack.enter_context(cached(current_slots))
            # If a slot is less than one gap before the earliest new frame, restart the throttle there. Otherwise that
            # frame is selected and takes the index of the first slot after it, or the camera's next index.
            first_slots = current_slots.groupBy("camera_id").agg(
                F.min(ts).alias("clock"), F.min("frame_index").alias("index")
            )
            restart_points = (
                earliest_by_camera.join(first_slots, "camera_id", "left")
                .join(store.latest("cameras"), "camera_id", "left")
                .select(
                    "camera_id",
                    F.least("clock", "earliest").alias("since"),
                    (
                        F.coalesce("index", "next_index", F.lit(INITIAL_FRAME_INDEX))
                        - INITIAL_FRAME_INDEX
                    ).alias("shift"),
                )
            )
            stack.enter_context(cached(restart_points))
            frames = (
                store.appended("headers")
                .filter(is_recent)
                .select(_HEADER_COLUMNS)
                .union(new_headers)
            )
            frames = (
                frames.join(broadcast_if_small(restart_points), "camera_id")
                .filter(ts >= F.col("since"))
                .drop("since")
            )
            recomputed_slots = throttle_with_initial_frames(
                frames, self.gap
            ).withColumn("frame_index", F.expr("frame_index + shift"))
            stack.enter_context(cached(recomputed_slots))
            if not (
                replaced := current_slots.join(
                    recomputed_slots, _SLOT_COLUMNS, "left_anti"
                )
            ).isEmpty():
                commit.write("replaced", replaced)
            return commit.write(
                "slots",
                recomputed_slots.select(_SLOT_COLUMNS).join(
                    current_slots, _SLOT_COLUMNS, "left_anti"
                ),
            )


def _exclude_replaced_frames(store: TableStore, rows: DataFrame) -> DataFrame:
    """Drop replaced slots. An index is only ever reassigned to an earlier frame, so replacement is permanent."""
    return (
        rows.join(store.appended("replaced"), _SLOT_COLUMNS, "left_anti")
        if "replaced" in store
        else rows
    )


def _reload_frames(source: str, slots: DataFrame) -> DataFrame | None:
    """Reload earlier batches' frames for ``slots``, or return ``None`` if empty. Skips files outside their time range."""
    count, *time_range = slots.agg(
        F.count("*"), F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))
    ).first()
    if not count:
        return None
    archive = with_row_location(scan_table(slots.sparkSession, source, FRAMES))
    archive = archive.filter(
        F.col("ts").between(*(F.timestamp_micros(F.lit(bound)) for bound in time_range))
    )
    row_locations = archive.groupBy("frame_id").agg(
        F.min(ROW_LOCATION).alias(ROW_LOCATION)
    )
    selected = slots.select("frame_id", "frame_index").join(row_locations, "frame_id")
    if missing_count := count - selected.count():
        raise FileNotFoundError(
            f"late frames call for {missing_count} earlier ones that are no longer in {source}"
        )
    return select_frames(archive, selected)
