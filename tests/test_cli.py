"""Each CLI command forwards its options to the corresponding job."""

from datetime import date

import numpy as np
import pytest

from lagcast import cli
from lagcast.columns import LOSS
from lagcast.config import MERCHANT_DAY_FEATURES, ForestSettings
from lagcast.operators.daily import build_merchant_daily_features
from lagcast.operators.pooled_forest import fit_pooled_forest
from lagcast.sources.store import TableStore
from lagcast.sources.tables import get_table_path
from lagcast.streaming.collector import read_collected_frames
from tests.compare import collect_column, collect_rows
from tests.tables import make_frame, make_labelled_payments, make_payment, write_tables


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)
    return lambda command: cli.main(command.split())


@pytest.fixture
def camera_dir(tmp_path) -> str:
    bright_spot_image = np.zeros((4, 6, 2))
    bright_spot_image[0, :3, 1] = 255
    return write_tables(
        tmp_path / "data",
        camera_frames=[
            make_frame(second, second, bright_spot_image) for second in range(5)
        ]
        + [make_frame(9, 0, pixels=None)],
        detector_classes=[{"class_index": 1, "class_name": "Boat"}],
    )


def test_scoring_with_saved_model_reproduces_forecast(
    spark, run, odd_dir, tmp_path, capsys
):
    input_args = f"--data {odd_dir} --train-period 2024-11-10 2024-12-20 --test-period 2024-12-21 2024-12-24"
    grid_args = "--tree-count 5 --max-depth 2 4 --min-split-rows 2 --min-leaf-rows 1 --max-features all"
    assert (
        run(
            f"forecast {input_args} {grid_args} --horizons 2 --output {tmp_path}/forecast"
        )
        == 0
    )
    assert "penalized_mae" in capsys.readouterr().out
    forecast_store = TableStore(spark, tmp_path / "forecast")
    assert collect_column(
        forecast_store.latest("grid_scores"), "max_depth", "max_depth"
    ) == [2, 4]
    assert collect_column(forecast_store.latest("error_report"), "horizon") == [2]
    predictions = collect_rows(forecast_store.latest("predictions"), "transaction_date")
    assert [row["transaction_date"] for row in predictions] == [
        date(2024, 12, day) for day in range(21, 25)
    ]

    assert (
        run(
            f"score {input_args} --model {tmp_path}/forecast --output {tmp_path}/scores"
        )
        == 0
    )
    scores_df = (
        TableStore(spark, tmp_path / "scores")
        .latest("predictions")
        .filter("data_split = 'test'")
        .drop("data_split")
    )
    assert collect_rows(scores_df, "transaction_date") == predictions


def test_load_refresh_and_query(spark, run, odd_dir, tmp_path, capsys):
    assert run(f"load --data {odd_dir} --output {tmp_path}/loaded") == 0
    assert run(f"query daily_volume --data {odd_dir} --output {tmp_path}/volume") == 0
    payments_df = TableStore(spark, tmp_path / "loaded").latest("payments")
    assert (
        sum(
            collect_column(
                TableStore(spark, tmp_path / "volume").latest("daily_volume"),
                "total_tx",
            )
        )
        == payments_df.count()
    )

    for _ in range(2):
        assert (
            run(
                f"query late_label_totals_stream --data {odd_dir} --output {tmp_path}/labels"
            )
            == 0
        )
    assert TableStore(spark, tmp_path / "labels").labels == ["batch_0"]
    assert "verdict_rows" in capsys.readouterr().out

    for _ in range(2):
        assert (
            run(
                f"refresh --source {get_table_path(odd_dir, 'card_tx_oos')} --name week-1 --output {tmp_path}/daily"
            )
            == 0
        )
    assert capsys.readouterr().out.splitlines() == [
        "week-1: applied",
        "week-1: already applied, nothing changed",
    ]


def test_publish_and_monitor(spark, run, tmp_path):
    rows = [make_payment("2025-01-01", "4", 1)] * 2
    input_dir = write_tables(tmp_path / "data", card_tx_oos=rows)
    assert (
        run(
            f"publish --data {input_dir} --names cli_payments cli_status --output {tmp_path}/tables"
        )
        == 0
    )
    assert (spark.table("cli_payments").count(), spark.table("cli_status").count()) == (
        2,
        0,
    )

    model = fit_pooled_forest(
        build_merchant_daily_features(make_labelled_payments(spark, *rows)),
        MERCHANT_DAY_FEATURES,
        LOSS,
        ForestSettings(1),
    )
    model.save(f"{tmp_path}/model")
    source_path = get_table_path(input_dir, "card_tx_oos")
    assert (
        run(
            f"monitor --source {source_path} --model {tmp_path}/model --output {tmp_path}/live"
        )
        == 0
    )
    assert collect_column(
        TableStore(spark, tmp_path / "live").latest("merchant_predictions"), "predicted"
    ) == [8]


def test_camera_commands(spark, run, camera_dir, tmp_path):
    source_args = f"--source {get_table_path(camera_dir, 'camera_frames')}"
    class_args = (
        f"--classes {get_table_path(camera_dir, 'detector_classes')} --class-name Boat"
    )
    assert run(f"ingest {source_args} --output {tmp_path}/ingest") == 0
    assert (
        run(f"detect --source {tmp_path}/ingest/frames --output {tmp_path}/detect") == 0
    )
    assert (
        run(f"count {source_args} {class_args} --boxes --output {tmp_path}/count") == 0
    )
    assert run(f"collect {source_args} --gap 2 --output {tmp_path}/collect") == 0

    detections_df = TableStore(spark, tmp_path / "detect").latest("detections")
    assert [len(boxes) for boxes in collect_column(detections_df, "boxes")] == [1] * 5
    count_store = TableStore(spark, tmp_path / "count")
    assert (
        collect_column(count_store.appended("counts"), "counter_text")
        == ["Boats detected: 1"] * 5
    )
    assert collect_column(count_store.appended("boxes"), "caption") == ["Boat 0.15"] * 5
    assert collect_column(
        read_collected_frames(TableStore(spark, tmp_path / "collect")),
        "frame_id",
        "frame_index",
    ) == [2, 4]


def test_invalid_schema_exits_with_error_message(run, camera_dir, tmp_path, capsys):
    assert (
        run(
            f"collect --source {get_table_path(camera_dir, 'frame_detections')} --output {tmp_path}/out"
        )
        == 1
    )
    assert "column pixels is missing" in capsys.readouterr().err
