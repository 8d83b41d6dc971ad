"""Object detectors for :func:`lagcast.operators.detection.with_detections`.

A detector is any callable that takes an image batch of shape (batch, height, width, channels) and returns one row
per bounding box: the image's batch index, ``class_index``, ``confidence``, ``x1``, ``y1``, ``x2``, ``y2``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from lagcast.config import MIN_CONFIDENCE
from lagcast.kernels.images import resize

Detector = Callable[[np.ndarray], np.ndarray]

BOX_LINE_LENGTH = 7


@dataclass(frozen=True)
class BrightRegions:
    """Threshold detector that needs no training: emits one box per 4-connected bright region in each channel.

    The class is the channel index. Confidence grows linearly with region area and reaches 1 at ``certain_area``.
    """

    brightness: int = 200
    certain_area: int = 20

    def __call__(self, images: np.ndarray) -> np.ndarray:
        # Zero-pad so that runs and regions cannot wrap into the next row or channel once flattened.
        mask = np.pad(
            images.transpose(0, 3, 1, 2) >= self.brightness,
            ((0, 0), (0, 0), (0, 1), (0, 1)),
        )
        edges = np.flatnonzero(np.diff(mask.ravel(), prepend=False))
        starts, ends = edges[0::2], edges[1::2]
        if not len(starts):
            return np.empty((0, BOX_LINE_LENGTH))
        labels = _label_connected_runs(starts, ends, mask.shape[-1])
        order = np.argsort(labels, kind="stable")
        first_run = np.flatnonzero(np.diff(labels[order], prepend=-1))
        image_idx, channel, y, x = np.unravel_index(starts[order], mask.shape)
        run_lengths = (ends - starts)[order]
        confidence = np.minimum(
            np.add.reduceat(run_lengths, first_run) / self.certain_area, 1
        )
        left = np.minimum.reduceat(x, first_run)
        right = np.maximum.reduceat(x + run_lengths, first_run)
        bottom = np.maximum.reduceat(y, first_run) + 1
        return np.column_stack(
            [
                image_idx[first_run],
                channel[first_run],
                confidence,
                left,
                y[first_run],
                right,
                bottom,
            ]
        )


@dataclass(frozen=True)
class NetworkDetector:
    """A trained single-stage detection network with its preprocessing and postprocessing.

    ``network`` maps one float32 image of shape (1, 3, ``height``, ``width``), scaled to [0, 1], to candidates of
    shape (1, 4 + classes, n): centre x, centre y, width and height in input pixels, then a score per class.
    """

    network: Callable[[np.ndarray], np.ndarray]
    height: int
    width: int
    min_confidence: float = MIN_CONFIDENCE
    max_overlap: float = 0.7
    swap_red_and_blue: bool = False
    padding: int = 114

    @classmethod
    def from_onnx(
        cls, model: bytes, default_size: int = 640, **options
    ) -> NetworkDetector:
        """Load an ONNX model. Inference is single-threaded because Spark already runs one task per core."""
        try:
            import onnxruntime
        except ImportError as error:
            raise ImportError(
                "scoring with an ONNX model needs onnxruntime on every executor"
            ) from error
        session_options = onnxruntime.SessionOptions()
        session_options.intra_op_num_threads = 1
        try:
            session = onnxruntime.InferenceSession(
                model, session_options, providers=["CPUExecutionProvider"]
            )
        except Exception as error:
            raise ValueError(f"not a usable ONNX model: {error}") from error
        model_input = session.get_inputs()[0]
        height, width = (
            size if isinstance(size, int) else default_size
            for size in model_input.shape[2:]
        )
        return cls(
            lambda image: session.run(None, {model_input.name: image})[0],
            height,
            width,
            **options,
        )

    def __call__(self, images: np.ndarray) -> np.ndarray:
        _, height, width, channels = images.shape
        colour_images = images[..., :3] if channels >= 3 else images[..., :1]
        if self.swap_red_and_blue:
            colour_images = colour_images[..., ::-1]

        # Letterbox: scale each image to the network input, preserving aspect ratio, and centre it on a grey canvas.
        scale = min(self.height / height, self.width / width)
        scaled_height = max(1, round(height * scale))
        scaled_width = max(1, round(width * scale))
        top = (self.height - scaled_height) // 2
        left = (self.width - scaled_width) // 2
        canvas = np.full(
            (1, 3, self.height, self.width), self.padding / 255, np.float32
        )
        roi = canvas[0, :, top : top + scaled_height, left : left + scaled_width]
        pad_offset = np.tile([left, top], 2)
        inverse_scale = np.tile([width / scaled_width, height / scaled_height], 2)

        detections = []
        for image_idx, image in enumerate(colour_images):
            resized = resize(image[None], scaled_height, scaled_width, cubic=False)[0]
            np.divide(resized.transpose(2, 0, 1), np.float32(255), out=roi)
            classes, confidence, boxes = self._decode(self.network(canvas)[0])
            boxes = ((boxes - pad_offset) * inverse_scale).clip(
                0, [width, height, width, height]
            )
            detections.append(
                np.column_stack(
                    [np.full(len(classes), image_idx), classes, confidence, boxes]
                )
            )
        return np.concatenate(detections)

    def _decode(
        self, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the confidence threshold and per-class non-maximum suppression; sort results by descending score."""
        scores = candidates[4:].max(axis=0).astype(np.float64)
        confident_idx = np.flatnonzero(scores > self.min_confidence)
        sorted_idx = confident_idx[np.argsort(-scores[confident_idx], kind="stable")]
        classes = candidates[4:, sorted_idx].argmax(axis=0)
        centre = candidates[:2, sorted_idx].T.astype(np.float64)
        size = candidates[2:4, sorted_idx].T.astype(np.float64)
        xy_min = centre - size / 2
        xy_max = centre + size / 2
        area = size.prod(axis=1)

        keep, remaining = [], np.arange(len(sorted_idx))
        while len(remaining):
            best, remaining = remaining[0], remaining[1:]
            keep.append(best)
            intersection = (
                (
                    np.minimum(xy_max[remaining], xy_max[best])
                    - np.maximum(xy_min[remaining], xy_min[best])
                )
                .clip(0)
                .prod(axis=1)
            )
            exceeds_iou = intersection > self.max_overlap * (
                area[remaining] + area[best] - intersection
            )
            remaining = remaining[
                ~(exceeds_iou & (classes[remaining] == classes[best]))
            ]
        return (
            classes[keep],
            scores[sorted_idx][keep],
            np.hstack([xy_min, xy_max])[keep],
        )


def _label_connected_runs(
    starts: np.ndarray, ends: np.ndarray, row_length: int
) -> np.ndarray:
    """Label horizontal runs by their component's first run index. Overlapping runs in adjacent rows are connected."""
    first_below = np.searchsorted(ends, starts + row_length, "right")
    count_below = np.searchsorted(starts, ends + row_length, "left") - first_below
    upper = np.repeat(np.arange(len(starts)), count_below)
    lower = (
        first_below[upper]
        + np.arange(len(upper))
        - (np.cumsum(count_below) - count_below)[upper]
    )
    labels = np.arange(len(starts))
    while not np.array_equal(labels[upper], labels[lower]):
        upper_labels = labels[upper]
        lower_labels = labels[lower]
        np.minimum.at(
            labels,
            np.maximum(upper_labels, lower_labels),
            np.minimum(upper_labels, lower_labels),
        )
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
    return labels
