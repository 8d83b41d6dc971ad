"""Test that parallel throttling selects the same frames as a sequential pass over each camera."""

import random
from datetime import timedelta

import pytest

from lagcast.operators.throttle import throttle
from lagcast.sources.schemas import FRAMES
from tests import brute_force
from tests.compare import collect_column, collect_rows
from tests.tables import make_frame, to_dataframe


def headers(spark, rows: list[dict]):
    return to_dataframe(spark, rows, FRAMES).select("camera_id", "frame_id", "ts")


def test_gap_is_measured_from_last_selected_frame(spark):
    throttled = throttle(
        headers(spark, [make_frame(second, second) for second in (17, 0, 4, 7, 11, 12)])
    )
    assert collect_column(throttled, "frame_id", "frame_index") == [7, 12, 17]


@pytest.mark.parametrize("gaps_per_stretch", [1, 2, 7, 256])
@pytest.mark.parametrize("gap", [timedelta(seconds=5), timedelta(microseconds=333_333)])
def test_result_is_independent_of_time_bucket_boundaries(spark, gap, gaps_per_stretch):
    rng = random.Random(5)
    intervals_by_camera = {
        1: [0.04],
        2: [1],
        3: [0, 0.2, 0.7, 2.5, 4.999999, 5, 5.000001],
        4: [0.1] * 30 + [6, 90_000],
        5: [0],
    }
    rows, frame_ids = [make_frame(-1, 0, camera=6)], iter(
        rng.sample(range(10**6), 7500)
    )
    for camera, intervals in intervals_by_camera.items():
        offset_seconds = rng.choice([0, -1_740_873_500])
        for _ in range(1500):
            offset_seconds += rng.choice(intervals)
            rows.append(make_frame(next(frame_ids), offset_seconds, camera=camera))
    rows += rng.sample(rows, 500)
    rng.shuffle(rows)

    throttled = collect_rows(
        throttle(headers(spark, rows), gap, gaps_per_stretch),
        "camera_id",
        "frame_index",
    )
    assert throttled == [
        {name: row[name] for name in throttled[0]}
        for row in brute_force.throttle_frames(rows, gap)
    ]


def test_throttles_continuous_recording_from_single_camera(spark):
    # At this frame rate every 151st frame is selected, and sequences with different offsets never converge.
    frames = spark.range(400_000).selectExpr(
        "7L AS camera_id", "id AS frame_id", "timestamp_micros(id * 33333) AS ts"
    )
    assert collect_column(throttle(frames), "frame_id", "frame_index") == list(
        range(151, 400_000, 151)
    )


def test_gap_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        throttle(headers(spark, [make_frame(1, 0)]), timedelta(0))
