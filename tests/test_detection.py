"""Tests for object detectors and batch inference over a frame archive."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from lagcast.kernels.detectors import BrightRegions, NetworkDetector
from lagcast.operators.detection import (
    explode_boxes,
    make_onnx_detector_factory,
    with_detections,
)
from lagcast.plans.cameras import detect_objects, score_frames
from lagcast.sources.schemas import FRAMES
from tests import brute_force
from tests.compare import collect_rows
from tests.tables import make_frame, read_rows, to_dataframe, write_tables
from tests.tiny_network import build_tiny_model


def make_stub_network(*candidates: list[float]):
    """Return a stub network that outputs fixed candidates: centre x, centre y, width, height and two class scores."""
    output = np.array(candidates, np.float32).reshape(-1, 6).T[None]
    return lambda image: output


@given(
    arrays(
        np.uint8,
        array_shapes(min_dims=4, max_dims=4, max_side=7),
        elements=st.sampled_from([199, 200]),
    )
)
def test_bright_regions_match_flood_fill(images):
    expected = [
        (image_index, *box)
        for image_index, image in enumerate(images)
        for box in brute_force.find_bright_regions(image)
    ]
    assert sorted(map(tuple, BrightRegions()(images).tolist())) == expected


def test_detects_full_extent_of_large_irregular_regions():
    images = 255 * (np.random.default_rng(0).random((1, 120, 160, 1)) < 0.6).astype(
        np.uint8
    )
    assert sorted(
        map(tuple, BrightRegions()(images)[:, 1:].tolist())
    ) == brute_force.find_bright_regions(images[0])


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_detect_objects_returns_all_boxes_for_usable_frames(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = [
        (row["frame_id"], row["camera_id"], *box)
        for row in brute_force.filter_usable_frames(read_rows(folder, "camera_frames"))
        for box in brute_force.find_bright_regions(brute_force.decode_image(row))
    ]
    assert (
        sorted(
            tuple(row.values()) for row in collect_rows(detect_objects(spark, folder))
        )
        == expected
    )


def test_custom_detector_is_created_once_per_task_and_processes_each_frame_once(
    spark, session_setting
):
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    detectors_created = spark.sparkContext.accumulator(0)
    frames_processed = spark.sparkContext.accumulator(0)

    def make_detector():
        detectors_created.add(1)

        def classify_by_first_byte(images):
            frames_processed.add(len(images))
            return [
                [image_index, byte, 0.5, 0, 0, 1.9, 1]
                for image_index, byte in enumerate(images[:, 0, 0, 0])
                if byte % 2
            ]

        return classify_by_first_byte

    frames_df = to_dataframe(
        spark,
        [*(make_frame(n, n) for n in range(20)), make_frame(21, 0, pixels=b"cut")],
        FRAMES,
    ).repartition(2)
    boxes = collect_rows(
        explode_boxes(with_detections(frames_df, make_detector)), "frame_id"
    )
    assert [(box["frame_id"], box["class_index"], box["x2"]) for box in boxes] == [
        (n, n, 1) for n in range(1, 20, 2)
    ]
    assert (detectors_created.value, frames_processed.value) == (2, 20)


def test_network_input_is_letterboxed_with_grey_padding():
    inputs = []

    def spy_network(image):
        inputs.append(image.copy())
        return np.zeros((1, 6, 3), np.float32)

    blue_batch = np.broadcast_to(np.array([255, 0, 0], np.uint8), (1, 2, 4, 3))
    assert (
        len(NetworkDetector(spy_network, 8, 8, swap_red_and_blue=True)(blue_batch)) == 0
    )
    NetworkDetector(spy_network, 8, 8)(np.full((1, 16, 8, 1), 51, np.uint8))

    expected_wide, expected_tall = np.full((2, 3, 8, 8), 114 / 255)
    expected_wide[:2, 2:6], expected_wide[2, 2:6], expected_tall[:, :, 2:6] = 0, 1, 0.2
    np.testing.assert_allclose(
        np.concatenate(inputs), [expected_wide, expected_tall], atol=1e-6
    )


def test_decodes_network_candidates_to_labelled_boxes_in_frame_coordinates(
    spark, tmp_path
):
    network = make_stub_network(
        [21, 30, 20, 20, 0.75, 0.2],
        [20, 30, 20, 20, 0.875, 0.2],
        [21, 30, 20, 20, 0.2, 0.5],
        [60, 16, 20, 8, 0.25, 0.0],
        [50, 40, 10, 10, 0.0625, 0.0],
    )
    folder = write_tables(
        tmp_path,
        camera_frames=[make_frame(1, 0, np.zeros((64, 128, 3)))],
        detector_classes=[
            {"class_index": 0, "class_name": "Surfer"},
            {"class_index": 1, "class_name": "Boat"},
        ],
    )
    boxes = collect_rows(
        score_frames(spark, folder, lambda: NetworkDetector(network, 64, 64)),
        "box_position",
    )
    assert [
        (box["caption"], box["x1"], box["y1"], box["x2"], box["y2"]) for box in boxes
    ] == [
        ("Surfer 0.88", 20, 8, 60, 48),
        ("Boat 0.50", 22, 8, 62, 48),
        ("Surfer 0.25", 100, 0, 128, 8),
    ]


def score_with_tiny_network(spark, folder: str):
    return score_frames(
        spark,
        folder,
        make_onnx_detector_factory(spark, build_tiny_model(), max_overlap=0.1),
    )


def test_network_detects_synthetic_squares(spark, tmp_path):
    image = np.zeros((64, 128, 3))
    image[8:24, 16:32, 0] = image[40:56, 96:112, 2] = 255
    classes = [
        {"class_index": 0, "class_name": "Surfer"},
        {"class_index": 2, "class_name": "Boat"},
    ]
    folder = write_tables(
        tmp_path, camera_frames=[make_frame(1, 0, image)] * 2, detector_classes=classes
    )
    boxes = collect_rows(score_with_tiny_network(spark, folder), "class_index")
    assert [
        (box["caption"], box["x1"], box["y1"], box["x2"], box["y2"]) for box in boxes
    ] == [
        ("Surfer 1.00", 16, 8, 32, 24),
        ("Boat 1.00", 96, 40, 112, 56),
    ]


def test_spark_scoring_matches_local_per_frame_scoring(spark, odd_dir):
    detector = NetworkDetector.from_onnx(build_tiny_model(), max_overlap=0.1)
    expected = [
        (row["frame_id"], class_index, confidence, *map(int, corners))
        for row in brute_force.filter_usable_frames(read_rows(odd_dir, "camera_frames"))
        for _, class_index, confidence, *corners in detector(
            brute_force.decode_image(row)[None]
        ).tolist()
    ]
    boxes = collect_rows(
        score_with_tiny_network(spark, odd_dir), "frame_id", "box_position"
    )
    columns = ("frame_id", "class_index", "confidence", "x1", "y1", "x2", "y2")
    assert [tuple(box[name] for name in columns) for box in boxes] == expected != []


def test_rejects_invalid_model_before_running_tasks(spark):
    with pytest.raises(ValueError, match="not a usable ONNX model"):
        make_onnx_detector_factory(spark, build_tiny_model()[:100])
