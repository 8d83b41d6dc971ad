"""Test that cropping preserves pixel values and zooming matches a reference cubic convolution."""

from dataclasses import asdict

import numpy as np
import pytest

from lagcast.config import CropFractions
from lagcast.kernels.images import resize
from lagcast.operators.pixels import crop_frames, zoom_frames
from lagcast.plans.cameras import zoomed_frames
from lagcast.sources.schemas import FRAMES
from tests import brute_force
from tests.brute_force import decode_image
from tests.compare import collect_column, collect_rows
from tests.tables import make_frame, read_rows, to_dataframe

CROP_REGION = CropFractions(top=0.25, bottom=0.75, left=0.5, right=1.0)


@pytest.fixture
def images() -> list[np.ndarray]:
    """Return random images of several sizes. The large frames do not fit in a single stacked batch."""
    rng = np.random.default_rng(0)
    return [
        rng.integers(0, 256, shape, np.uint8)
        for shape in [(360, 640, 3), (8, 10, 1), (360, 640, 3), (4, 4, 2)]
    ]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_every_usable_frame_is_zoomed_once(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    originals = brute_force.filter_usable_frames(read_rows(input_dir, "camera_frames"))
    zoomed = collect_rows(zoomed_frames(spark, input_dir), "frame_id")
    assert [row["frame_id"] for row in zoomed] == [row["frame_id"] for row in originals]
    for row, original in zip(zoomed, originals):
        assert (
            np.abs(
                decode_image(row) - brute_force.crop_and_resize(decode_image(original))
            ).max()
            <= 1
        )


def test_crop_and_zoom_support_custom_region(spark, images):
    frames = to_dataframe(
        spark, [make_frame(n, 0, image) for n, image in enumerate(images)], FRAMES
    ).coalesce(1)
    cropped, zoomed = (
        collect_rows(operator(frames, CROP_REGION), "frame_id")
        for operator in (crop_frames, zoom_frames)
    )
    for image, cropped_row, zoomed_row in zip(images, cropped, zoomed, strict=True):
        height, width, _ = image.shape
        assert np.array_equal(
            decode_image(cropped_row),
            image[height // 4 : 3 * height // 4, width // 2 :],
        )
        assert (
            np.abs(
                decode_image(zoomed_row)
                - brute_force.crop_and_resize(image, **asdict(CROP_REGION))
            ).max()
            <= 1
        )


def test_zoom_returns_null_for_empty_region(spark):
    one_pixel_high_df = to_dataframe(
        spark, [make_frame(1, 0, np.zeros((1, 6, 1)))], FRAMES
    )
    assert collect_column(zoom_frames(one_pixel_high_df, CROP_REGION), "pixels") == [
        None
    ]


@pytest.mark.parametrize("cubic", [True, False])
def test_resize_preserves_solid_colours(cubic):
    solid_images = np.broadcast_to(
        np.arange(256, dtype=np.uint8)[:, None, None, None], (256, 3, 21, 1)
    )
    assert np.array_equal(
        resize(solid_images, 7, 32, cubic),
        np.broadcast_to(solid_images[:, :1, :1], (256, 7, 32, 1)),
    )


def test_bilinear_resize_matches_hand_computed_values():
    pixel_row = np.array([0, 100], np.uint8).reshape(1, 1, 2, 1)
    assert resize(pixel_row, 1, 4, cubic=False).ravel().tolist() == [0, 25, 75, 100]
