"""A tiny ONNX detection network with synthetic weights, for testing model loading and inference.

It has the input and output layout of an exported single-stage detector. Its protobuf messages are encoded manually so
that the tests do not need the ``onnx`` package.
"""

import numpy as np

INPUT_SIZE = 64
CELL_SIZE = 8
CELL_STRIDE = 4
NUM_CLASSES = 3
BRIGHTNESS_THRESHOLD = 200 / 255

_FLOAT, _INT64 = 1, 7
_INT_ATTRIBUTE, _INTS_ATTRIBUTE = 2, 7


def build_tiny_model() -> bytes:
    """Serialize a model that outputs one box per grid cell, scoring each class by its channel's bright-pixel fraction."""
    centres = np.arange(CELL_SIZE / 2, INPUT_SIZE - CELL_SIZE / 2 + 1, CELL_STRIDE)
    x, y = (axis.ravel() for axis in np.meshgrid(centres, centres))
    boxes = np.stack([x, y, np.full(len(x), CELL_SIZE), np.full(len(x), CELL_SIZE)])[
        None
    ]
    initializers = {
        "cells": boxes.astype(np.float32),
        "weights": 400
        * np.eye(NUM_CLASSES, dtype=np.float32).reshape(NUM_CLASSES, NUM_CLASSES, 1, 1),
        "bias": np.full(NUM_CLASSES, -400 * BRIGHTNESS_THRESHOLD, np.float32),
        "flat_shape": np.array([1, NUM_CLASSES, -1], np.int64),
    }
    nodes = [
        _encode_node("Conv", ["images", "weights", "bias"], "contrast"),
        _encode_node("Sigmoid", ["contrast"], "bright"),
        _encode_node(
            "AveragePool",
            ["bright"],
            "shares",
            kernel_shape=[CELL_SIZE] * 2,
            strides=[CELL_STRIDE] * 2,
        ),
        _encode_node("Reshape", ["shares", "flat_shape"], "scores"),
        _encode_node("Concat", ["cells", "scores"], "candidates", axis=1),
    ]
    graph = _encode_message(
        *[(1, node) for node in nodes],
        (2, "tiny_detector"),
        *[(5, _encode_tensor(name, values)) for name, values in initializers.items()],
        (11, _encode_value_info("images", [1, 3, INPUT_SIZE, INPUT_SIZE])),
        (12, _encode_value_info("candidates", [1, 4 + NUM_CLASSES, len(x)])),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))


def _encode_node(
    op_type: str, inputs: list[str], output: str, **attributes: int | list[int]
) -> bytes:
    encoded_attributes = [
        (
            _encode_message((1, name), (3, value), (20, _INT_ATTRIBUTE))
            if isinstance(value, int)
            else _encode_message(
                (1, name), *[(8, item) for item in value], (20, _INTS_ATTRIBUTE)
            )
        )
        for name, value in attributes.items()
    ]
    return _encode_message(
        *[(1, name) for name in inputs],
        (2, output),
        (4, op_type),
        *[(5, item) for item in encoded_attributes],
    )


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    data_type = _FLOAT if values.dtype == np.float32 else _INT64
    return _encode_message(
        *[(1, size) for size in values.shape],
        (2, data_type),
        (8, name),
        (9, values.tobytes()),
    )


def _encode_value_info(name: str, shape: list[int]) -> bytes:
    dimensions = _encode_message(*[(1, _encode_message((1, size))) for size in shape])
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, _FLOAT), (2, dimensions))))),
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
