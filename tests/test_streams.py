"""Test that streams match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import hashlib
import os
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from lagcast.config import Periods
from lagcast.kernels.detectors import BrightRegions
from lagcast.operators.daily import build_merchant_daily_features
from lagcast.operators.payments import label_payments, filter_by_period
from lagcast.operators.pooled_forest import PooledForest
from lagcast.plans import streams, streams_sql
from lagcast.plans.cameras import score_frames
from lagcast.plans.inputs import detector_classes, read_oos_payments
from lagcast.sources import files
from lagcast.sources.extracts import Extracts
from lagcast.sources.schemas import FRAMES
from lagcast.sources.store import TableStore
from lagcast.sources.tables import stream_table, get_table_path
from lagcast.streaming.cameras import (
    stream_object_counts,
    build_frame_manifest,
    ingest_frames,
)
from lagcast.streaming.payments import stream_label_totals
from lagcast.streaming.repeats import DeduplicationState
from lagcast.streaming.sinks import Output
from tests import brute_force
from tests.compare import (
    assert_matches_sql,
    collect_column,
    get_executed_plan,
    collect_rows,
    get_reference_sql,
)
from tests.tables import (
    RECORDING_START,
    make_frame,
    january,
    make_edge_case_tables,
    make_payment,
    write_tables,
)


def make_input_batches(count: int, whole: tuple[str, ...] = ()) -> list[dict]:
    """Split the edge-case tables into ``count`` batches.

    ``detector_classes`` and the tables named in ``whole`` go entirely into the first batch.
    """
    batches = [{} for _ in range(count)]
    for name, rows in make_edge_case_tables().items():
        batch_size = (
            len(rows)
            if name in (*whole, "detector_classes")
            else -(-len(rows) // count)
        )
        for i, batch in enumerate(batches):
            batch[name] = rows[i * batch_size : (i + 1) * batch_size]
    return batches


def run_incrementally(spark, query, batches: list[dict], tmp_path: Path):
    """Write each input batch and rerun the query. Return the final result and the input directory."""
    for batch in batches:
        input_dir = write_tables(tmp_path / "data", **batch)
        result = query(spark, input_dir, str(tmp_path / "out"))
    return result, input_dir


@pytest.mark.parametrize(
    "query, delivered",
    [
        (streams.daily_volume_stream, {}),
        (streams.late_label_totals_stream, {}),
        (streams.known_history_stream, {}),
        (
            streams.cancellation_load_stream,
            {"whole": ("card_status_oos", "card_tx_train")},
        ),
        (streams.merchant_registry_stream, {"whole": ("card_tx_train",)}),
        (streams.high_risk_payment_stream, {"whole": ("card_tx_train",)}),
        (streams.crowd_per_minute_stream, {}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restarted_streams_match_batch_results(spark, tmp_path, query, delivered):
    result, input_dir = run_incrementally(
        spark, query, make_input_batches(3, **delivered), tmp_path
    )
    assert_matches_sql(result, get_reference_sql(query), input_dir)


@pytest.mark.parametrize("after_commit", [False, True])
@pytest.mark.parametrize(
    "query", [streams.daily_volume_stream, streams.merchant_registry_stream]
)
def test_exactly_once_output_with_crash_before_or_after_commit(
    spark, tmp_path, monkeypatch, query, after_commit
):
    first_batch, second_batch, third_batch = make_input_batches(
        3, whole=("card_tx_train",)
    )
    run_incrementally(spark, query, [first_batch], tmp_path)
    original_touch = files.touch

    def simulate_crash(*args):
        if after_commit:
            original_touch(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(files, "touch", simulate_crash)
        run_incrementally(spark, query, [second_batch], tmp_path)
    result, input_dir = run_incrementally(spark, query, [third_batch], tmp_path)
    assert_matches_sql(result, get_reference_sql(query), input_dir)


def test_stream_rejects_existing_output_without_checkpoint(spark, odd_dir, tmp_path):
    with TableStore(spark, tmp_path).commit("batch_0"):
        pass
    with pytest.raises(FileNotFoundError, match="not its checkpoint"):
        streams.late_label_totals_stream(spark, odd_dir, str(tmp_path))


def test_running_stream_rewrites_only_changed_dates(spark, tmp_path):
    on_time_rows = [make_payment(january(day), "5", 1, january(day)) for day in (1, 2)]
    input_dir = write_tables(tmp_path / "data", card_tx_train=on_time_rows)
    payments = label_payments(
        Extracts.in_folder(input_dir).payment_stream(spark, files_per_batch=1)
    )
    stream = stream_label_totals(
        payments, Output(str(tmp_path / "out"), every="100 milliseconds")
    )
    try:
        stream.query.processAllAvailable()
        staging_dir = write_tables(
            tmp_path / "staged",
            card_tx_oos=[make_payment(january(1), "7", 1, "2024-08-01")],
        )
        [late_file] = Path(get_table_path(staging_dir, "card_tx_oos")).iterdir()
        Path(get_table_path(input_dir, "card_tx_oos"), "late.parquet").hardlink_to(
            late_file
        )
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert_matches_sql(stream.read(), streams_sql.LATE_LABEL_TOTALS_STREAM, input_dir)
    assert collect_column(
        TableStore(spark, tmp_path / "out").latest("label_totals"), "known_loss"
    ) == [12]


def test_clock_skew_does_not_drop_frames_from_any_camera(spark, tmp_path):
    future_frame = make_frame(1, 10**7, camera=8, delay=-(10**7), boxes=[])
    epoch_frame = make_frame(4, -RECORDING_START.timestamp(), camera=9, boxes=[])
    frame_batches = (
        [future_frame, epoch_frame],
        [make_frame(2, 1, boxes=[])],
        [make_frame(3, 2, boxes=[]), future_frame],
    )
    batches = [{"frame_detections": rows} for rows in frame_batches]
    result, _ = run_incrementally(
        spark, streams.crowd_per_minute_stream, batches, tmp_path
    )
    assert collect_column(result, "frame_count", "camera_id") == [2, 1, 1]


def test_live_counter_emits_each_usable_frame_once(spark, tmp_path):
    counts, _ = run_incrementally(
        spark, streams.live_surfer_counter, make_input_batches(3), tmp_path
    )
    expected = []
    for row in brute_force.filter_usable_frames(
        make_edge_case_tables()["camera_frames"]
    ):
        regions = brute_force.find_bright_regions(brute_force.decode_image(row))
        surfer_count = sum(
            class_index in (0, 2) and confidence > 0.1
            for class_index, confidence, *_ in regions
        )
        expected.append(
            (
                row["frame_id"],
                row["camera_id"],
                row["ts"],
                surfer_count,
                f"Surfers detected: {surfer_count}",
            )
        )
    assert [tuple(row.values()) for row in collect_rows(counts, "frame_id")] == expected


def test_exactly_once_output_with_task_retries(spark, odd_dir, tmp_path):
    def flaky_detector_factory():
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return BrightRegions()

    frames = stream_table(spark, get_table_path(odd_dir, "camera_frames"), FRAMES)
    result = stream_object_counts(
        frames,
        flaky_detector_factory,
        detector_classes(spark, odd_dir),
        Output(str(tmp_path)),
    ).finish()
    assert collect_rows(result, "frame_id") == collect_rows(
        streams.live_surfer_counter(spark, odd_dir), "frame_id"
    )


def test_stream_reads_new_file_with_old_modification_time(spark, tmp_path):
    batch = {"card_tx_oos": [make_payment(january(1), "5", 1, january(1))]}
    _, input_dir = run_incrementally(
        spark, streams.late_label_totals_stream, [batch], tmp_path
    )
    write_tables(input_dir, **batch)
    os.utime(
        f"{get_table_path(input_dir, 'card_tx_oos')}/part-001.parquet", (86400, 86400)
    )
    assert collect_column(
        streams.late_label_totals_stream(spark, input_dir, str(tmp_path / "out")),
        "known_loss",
    ) == [10]


def test_ingest_deduplicates_and_quarantines_invalid_frames(spark, tmp_path):
    def ingest(spark, input_dir, output_dir):
        return ingest_frames(
            stream_table(spark, get_table_path(input_dir, "camera_frames"), FRAMES),
            Output(output_dir),
        ).finish()

    ingested, _ = run_incrementally(spark, ingest, make_input_batches(3), tmp_path)
    input_rows = make_edge_case_tables()["camera_frames"]
    distinct_rows = sorted(
        {row["frame_id"]: row for row in input_rows}.values(),
        key=lambda row: row["frame_id"],
    )
    assert collect_rows(ingested.select(FRAMES.names), "frame_id") == distinct_rows
    valid, quarantined = map(
        TableStore(spark, tmp_path / "out").appended, ("frames", "quarantine")
    )
    assert collect_rows(
        valid.select(FRAMES.names), "frame_id"
    ) == brute_force.filter_usable_frames(input_rows)
    assert set(collect_column(quarantined, "frame_status")) == {
        "no_pixels",
        "bad_size",
        "bad_length",
    }
    digests = [
        hashlib.sha256(row["pixels"]).hexdigest() if row["pixels"] else None
        for row in distinct_rows
    ]
    assert (
        collect_column(build_frame_manifest(ingested), "pixels_sha256", "frame_id")
        == digests
    )


def test_late_frames_from_lagging_camera_are_not_dropped(spark, tmp_path):
    on_time_frames = [
        make_frame(i, 86400 + 7200 * i, camera=1, boxes=[]) for i in range(3)
    ]
    late_frames = [make_frame(10 + i, i, camera=2, boxes=[]) for i in range(3)]
    for rows in (on_time_frames, [], late_frames[::-1], late_frames + on_time_frames):
        input_dir = write_tables(tmp_path / "data", frame_detections=rows)
    result = streams.crowd_per_minute_stream(
        spark, input_dir, str(tmp_path / "out"), max_files=1
    )
    assert collect_column(result, "frame_count", "camera_id") == [1, 1, 1, 3]
    assert len(TableStore(spark, tmp_path / "out").labels) == 4


def test_live_boxes_and_counts_match_batch_results_after_restarts(spark, tmp_path):
    boxes, input_dir = run_incrementally(
        spark, streams.live_labelled_boxes, make_input_batches(2), tmp_path
    )
    expected = score_frames(spark, input_dir, BrightRegions).drop("box_position")
    assert collect_rows(
        boxes.select(expected.columns), *expected.columns
    ) == collect_rows(expected, *expected.columns)
    counts = collect_rows(
        TableStore(spark, tmp_path / "out").appended("counts"), "frame_id"
    )
    assert counts == collect_rows(
        streams.live_surfer_counter(spark, input_dir), "frame_id"
    )
    counts_by_frame = {
        row["frame_id"]: (row["ts"], row["surfer_count"]) for row in counts
    }
    assert all(
        (box["ts"], box["surfer_count"]) == counts_by_frame[box["frame_id"]]
        for box in collect_rows(boxes)
    )


def test_scoring_stream_fits_model_once_and_matches_batch_predictions(spark, tmp_path):
    batches = make_input_batches(2, whole=("card_tx_train",))
    result, input_dir = run_incrementally(
        spark, streams.stored_model_scoring_stream, batches, tmp_path
    )
    assert len(TableStore(spark, tmp_path / "out/model").labels) == 1
    daily_features = build_merchant_daily_features(
        filter_by_period(read_oos_payments(spark, input_dir), Periods().test)
    )
    expected = PooledForest.load(spark, f"{tmp_path}/out/model").predict(daily_features)
    expected = expected.selectExpr(
        "*", "double(coalesce(fraud_amount_accepted, 0)) AS actual"
    ).select(result.columns)
    assert collect_rows(result, *result.columns[:2]) == collect_rows(
        expected, *result.columns[:2]
    )


def test_deduplication_reads_state_only_for_batch_dates(
    spark, tmp_path, session_setting
):
    session_setting("spark.sql.maxMetadataStringLength", "1000")
    state = DeduplicationState("cards", ("day", "card"), "day")
    store = TableStore(spark, tmp_path)
    schema = "day date, card string"
    with store.commit() as commit:
        state.add_unseen(
            spark.createDataFrame(
                [(date(2024, month, 9), None) for month in (1, 2, 3)], schema
            ),
            commit,
        )
    batch_df = spark.createDataFrame(
        [(date(2024, 2, 9), None), (date(2024, 2, 9), "new")], schema
    )
    with state.unseen(batch_df, store) as unseen_df:
        assert collect_column(unseen_df, "card") == ["new"]
        assert {Path(file).parent.name for file in unseen_df.inputFiles()} == {
            "month=2024-02-01"
        }
        assert "EqualTo(day,2024-02-09)" in get_executed_plan(
            unseen_df
        ) and "Python" not in get_executed_plan(unseen_df)
