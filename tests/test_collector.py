"""Tests that incremental frame collection matches a batch run over all input received so far."""

from dataclasses import asdict
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lagcast.config import CropFractions
from lagcast.plans.streams import frame_collector
from lagcast.sources.schemas import FRAMES
from lagcast.sources.store import TableStore
from lagcast.sources.tables import get_table_path
from lagcast.streaming.collector import FrameCollector, read_replaced_frames
from lagcast.streaming.sinks import Output
from tests import brute_force
from tests.brute_force import decode_image
from tests.compare import collect_column, collect_rows
from tests.tables import (
    to_arrow_table,
    make_frame,
    make_edge_case_tables,
    read_rows,
    write_tables,
)


def assert_collected(
    actual, folder: str, collector: FrameCollector = FrameCollector()
) -> None:
    usable_frames = brute_force.filter_usable_frames(read_rows(folder, "camera_frames"))
    on_time_frames = [
        row
        for row in usable_frames
        if row["arrived_at"] - row["ts"] <= collector.max_delay
    ]
    expected, actual = brute_force.throttle_frames(
        on_time_frames, collector.gap
    ), collect_rows(actual, "camera_id", "frame_index")

    metadata_cols = (
        "camera_id",
        "frame_index",
        "frame_id",
        "ts",
        "width",
        "height",
        "channels",
    )
    assert [[row[name] for name in metadata_cols] for row in actual] == [
        [row[name] for name in metadata_cols] for row in expected
    ]
    for row, original in zip(actual, expected):
        assert row["file_name"] == f"frame_{row['frame_index']:04d}.jpg"
        assert (
            np.abs(
                decode_image(row)
                - brute_force.crop_and_resize(
                    decode_image(original), **asdict(collector.crop)
                )
            ).max()
            <= 1
        )


def test_collects_full_archive_in_single_batch(spark, data_dir):
    assert_collected(frame_collector(spark, data_dir), data_dir)


def in_arrival_order(frames: list[dict]) -> list[list[dict]]:
    frames = sorted(frames, key=lambda row: row["arrived_at"])
    return [frames[:3], frames[3:150], frames[150:300], frames[300:] + frames[::9]]


def latest_first(frames: list[dict]) -> list[list[dict]]:
    frames = sorted(frames, key=lambda row: row["ts"], reverse=True)
    return [frames[:150], frames[150:300], frames[300:]]


def by_camera(frames: list[dict]) -> list[list[dict]]:
    return [
        [row for row in frames if row["camera_id"] % 2 == parity] for parity in (0, 1)
    ]


def interleaved(frames: list[dict]) -> list[list[dict]]:
    return [frames[offset::3] for offset in range(3)]


@pytest.mark.parametrize(
    "deliver", [in_arrival_order, latest_first, by_camera, interleaved]
)
def test_handles_out_of_order_files_without_overwriting_stored_frames(
    spark, tmp_path, monkeypatch, deliver
):
    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda _: pytest.fail("a batch left a checkpoint behind"),
    )
    stored_rows = []
    for batch in deliver(make_edge_case_tables()["camera_frames"]):
        folder = write_tables(tmp_path / "data", camera_frames=batch)
        collected_df = frame_collector(spark, folder, str(tmp_path / "out"))
        assert_collected(collected_df, folder)
        previous_rows, stored_rows = stored_rows, collect_rows(
            TableStore(spark, tmp_path / "out").appended("frames")
        )
        assert all(row in stored_rows for row in previous_rows)
    assert (
        len(stored_rows)
        == collected_df.count()
        + read_replaced_frames(TableStore(spark, tmp_path / "out")).count()
    )


def test_raises_when_required_frame_is_missing_from_source(spark, tmp_path):
    folder = write_tables(tmp_path / "data", camera_frames=[make_frame(10, 10)])
    frame_collector(spark, folder, str(tmp_path / "out"))
    pq.write_table(
        to_arrow_table([], FRAMES),
        f"{get_table_path(folder, 'camera_frames')}/part-000.parquet",
    )
    write_tables(folder, camera_frames=[make_frame(0, 0)])
    with pytest.raises(
        StreamingQueryException, match="1 earlier ones that are no longer in"
    ):
        frame_collector(spark, folder, str(tmp_path / "out"))


def test_late_frame_is_throttled_in_event_time_order(spark, tmp_path):
    folder = write_tables(
        tmp_path / "data",
        camera_frames=[make_frame(second, second) for second in (0, 7, 11, 65)],
    )
    assert collect_column(
        frame_collector(spark, folder, str(tmp_path / "out")), "frame_id", "frame_index"
    ) == [7, 65]
    write_tables(tmp_path / "data", camera_frames=[make_frame(5, 5, delay=60)])
    assert collect_column(
        frame_collector(spark, folder, str(tmp_path / "out")), "frame_id", "frame_index"
    ) == [5, 11, 65]


def test_custom_gap_crop_and_delay_with_auto_broadcast_disabled(
    spark, session_setting, tmp_path
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    collector = FrameCollector(
        timedelta(seconds=2), CropFractions(0.5, 1.0, 0.0, 0.5), timedelta(seconds=3)
    )
    rng = np.random.default_rng(0)
    frames = [
        make_frame(n, 0.7 * n, rng.integers(0, 256, (6, 8, 3)), delay=n % 5)
        for n in range(60)
    ]
    for batch in (frames[1::2], [], frames[::2]):
        folder = write_tables(tmp_path / "data", camera_frames=batch)
    stream = collector.start(
        spark,
        get_table_path(folder, "camera_frames"),
        Output(f"{tmp_path}/out"),
        files_per_batch=1,
    )
    assert_collected(stream.finish(), folder, collector)
