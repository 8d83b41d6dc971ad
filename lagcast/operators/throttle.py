"""Throttle each camera's frames by enforcing a minimum gap between consecutive selected frames.

This is not fixed-window sampling: each decision depends on the previous one. To avoid processing a high-volume
camera in a single task, its frames are partitioned into time buckets (the ``stretch`` column) and throttled in three steps:

1. For each bucket, compute the transitions: for every candidate first frame, the number of frames that would be
   selected and the timestamp of the last one. This is independent of all other buckets.
2. For each camera, propagate the throttle state through those transitions to get each bucket's initial state.
3. For each bucket, select and index the frames.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagcast.config import FRAME_GAP
from lagcast.functions.calendar import to_micros
from lagcast.functions.frames import frame_file_name
from lagcast.sources.schemas import extend_schema

GAPS_PER_BUCKET = 256

# The index of a camera's first frame, which initializes the throttle state but is excluded from the output.
INITIAL_FRAME_INDEX = -1

_BUCKET_KEYS = ["camera_id", "stretch"]


def throttle(
    frames: DataFrame,
    gap: timedelta = FRAME_GAP,
    gaps_per_bucket: int = GAPS_PER_BUCKET,
) -> DataFrame:
    """Return the throttled frames, with a zero-based ``frame_index`` per camera.

    Frames are ordered by ``ts``, then ``frame_id``, so input order and duplicates do not affect the result.
    All columns are shuffled, so drop the pixel data first.
    """
    return throttle_with_initial_frames(frames, gap, gaps_per_bucket).filter(
        F.col("frame_index") != INITIAL_FRAME_INDEX
    )


def with_file_name(frames: DataFrame) -> DataFrame:
    """Add a ``file_name`` derived from each ``frame_index``."""
    return frames.withColumn("file_name", frame_file_name("frame_index"))


def throttle_with_initial_frames(
    frames: DataFrame, gap: timedelta, gaps_per_bucket: int = GAPS_PER_BUCKET
) -> DataFrame:
    """Like :func:`throttle`, but also return each camera's first frame, with index ``INITIAL_FRAME_INDEX``."""
    gap_micros = to_micros(gap)
    if gap_micros < 1 or gaps_per_bucket < 1:
        raise ValueError("the gap and the stretch must be positive")

    # Only the first frame per camera and timestamp can be selected. This also deduplicates before the shuffle.
    payload_columns = [
        name for name in frames.columns if name not in ("camera_id", "ts")
    ]
    deduplicated = frames.groupBy("camera_id", F.unix_micros("ts").alias("time")).agg(
        *[F.min_by(name, "frame_id").alias(name) for name in payload_columns]
    )
    deduplicated = deduplicated.withColumn(
        "stretch", F.col("time") - F.pmod("time", gap_micros * gaps_per_bucket)
    )
    buckets = deduplicated.groupBy(*_BUCKET_KEYS)
    key_schema = deduplicated.select(*_BUCKET_KEYS).schema

    transitions = buckets.applyInArrow(
        lambda bucket: _compute_bucket_transitions(bucket, gap_micros),
        extend_schema(key_schema, "latest_entry long, last_kept long, kept long"),
    )
    initial_states = transitions.groupBy("camera_id").applyInArrow(
        lambda group: _propagate_throttle_state(group, gap_micros),
        extend_schema(key_schema, "due long, first_index long"),
    )
    selected_frames = buckets.cogroup(
        initial_states.groupBy(*_BUCKET_KEYS)
    ).applyInArrow(
        lambda bucket, initial_state: _select_bucket_frames(
            bucket, initial_state, gap_micros
        ),
        extend_schema(deduplicated.schema, "frame_index long"),
    )
    return selected_frames.withColumn("ts", F.timestamp_micros("time")).select(
        *frames.columns, "frame_index"
    )


def _compute_bucket_transitions(bucket: pa.Table, gap: int) -> pa.Table:
    """Compute a bucket's distinct outcomes: the last selected timestamp (``last_kept``) and frame count (``kept``).

    The previously selected frame precedes the bucket, so candidate first frames end at the first frame a full gap
    into it. Adjacent candidates with the same outcome share one row, keyed by their latest timestamp (``latest_entry``).
    """
    times = np.sort(bucket["time"].to_numpy())
    candidates = np.arange(min(times.searchsorted(times[0] + gap) + 1, len(times)))
    last_times = times[candidates]
    counts = np.ones_like(candidates)
    active = candidates
    while len(active := active[last_times[active] + gap <= times[-1]]):
        last_times[active] = times[times.searchsorted(last_times[active] + gap)]
        counts[active] += 1
    run_ends = np.flatnonzero(
        np.append((np.diff(last_times) != 0) | (np.diff(counts) != 0), True)
    )
    keys = bucket.select(_BUCKET_KEYS).slice(0, len(run_ends))
    return _with_columns(
        keys,
        latest_entry=times[run_ends],
        last_kept=last_times[run_ends],
        kept=counts[run_ends],
    )


def _propagate_throttle_state(transitions: pa.Table, gap: int) -> pa.Table:
    """Compute each bucket's initial state for one camera: the next eligible timestamp (``due``) and ``first_index``."""
    transitions = transitions.sort_by("latest_entry")
    entry_times, last_times, counts = (
        transitions[name].to_numpy() for name in ("latest_entry", "last_kept", "kept")
    )
    offsets = np.unique(transitions["stretch"].to_numpy(), return_index=True)[1]
    eligible_time = np.iinfo(np.int64).min
    next_index = INITIAL_FRAME_INDEX
    eligible_times, first_indices = [], []
    for start, end in zip(offsets, [*offsets[1:], len(transitions)]):
        eligible_times.append(eligible_time)
        first_indices.append(next_index)
        position = start + entry_times[start:end].searchsorted(eligible_time)
        if position < end:
            eligible_time = last_times[position] + gap
            next_index = next_index + counts[position]
    return _with_columns(
        transitions.select(_BUCKET_KEYS).take(offsets),
        due=eligible_times,
        first_index=first_indices,
    )


def _select_bucket_frames(
    bucket: pa.Table, initial_state: pa.Table, gap: int
) -> pa.Table:
    """Throttle a bucket starting from ``initial_state``, adding ``frame_index`` to the selected frames."""
    sort_indices = np.argsort(bucket["time"].to_numpy())
    times = bucket["time"].to_numpy()[sort_indices]
    eligible_time = initial_state["due"][0].as_py()
    positions = []
    while (position := times.searchsorted(eligible_time)) < len(times):
        positions.append(position)
        eligible_time = times[position] + gap
    frame_indices = initial_state["first_index"][0].as_py() + np.arange(len(positions))
    return _with_columns(
        bucket.take(sort_indices[positions]), frame_index=frame_indices
    )


def _with_columns(table: pa.Table, **columns: Sequence[int]) -> pa.Table:
    return pa.table({**dict(zip(table.column_names, table.columns)), **columns})
