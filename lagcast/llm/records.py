"""Rank integer records within a task and serialize them for a shuffle.

Records are stored as a matrix of non-negative 64-bit integers, with one row per field and one column per record.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lagcast.llm.arrays import run_start_mask

_HEADER_FORMAT = "<qq"


def dense_ranks(fields: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each record's lexicographic dense rank, and the index of one representative record per rank.

    After sorting by the first field, only tied groups that differ in a later field are re-sorted.
    """
    order = np.argsort(fields[0])
    is_group_start = run_start_mask(fields[0][order])
    for field in fields[1:]:
        values = field[order]
        is_new_boundary = run_start_mask(values) & ~is_group_start
        if not is_new_boundary.any():
            continue
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[is_new_boundary]] = True
        tied_indices = np.flatnonzero(needs_sort[group_ids])
        keys = values[tied_indices]
        if int(keys.max()).bit_length() + len(order).bit_length() > 62:
            keys = np.unique(keys, return_inverse=True)[1]
        sorted_indices = tied_indices[
            np.argsort(group_ids[tied_indices] * (keys.max() + 1) + keys)
        ]
        order[tied_indices], values[tied_indices] = (
            order[sorted_indices],
            values[sorted_indices],
        )
        is_group_start |= run_start_mask(values)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_group_start) - 1
    return ranks, order[is_group_start]


def pack(records: np.ndarray) -> bytes:
    """Serialize records, or the values of a single field, to compressed bytes."""
    records = np.atleast_2d(records)
    return pack_parts(records, [0, records.shape[1]])[0]


def pack_parts(records: np.ndarray, bounds: Sequence[int]) -> list[bytes]:
    """Serialize the records between each pair of consecutive bounds as a separate part.

    Fields that are non-decreasing within every part are delta-encoded. Fields are compressed as byte planes, omitting
    planes that are zero in all records.
    """
    records, starts = (
        np.array(records, "<i8", order="C"),
        np.array(bounds[:-1], np.int64)[: records.shape[1]],
    )
    is_delta_encoded = np.zeros(len(records), bool)
    for field_index, field in enumerate(records):
        deltas = np.diff(field, prepend=0)
        deltas[starts] = field[starts]
        if deltas.min(initial=0) >= 0:
            field[:], is_delta_encoded[field_index] = deltas, True
    plane_mask = (
        np.bitwise_or.reduce(records, axis=1).view(np.uint8).reshape(-1, 8) != 0
    )
    planes = _to_byte_planes(records)[plane_mask]
    layout = is_delta_encoded.tobytes() + plane_mask.tobytes()
    codec = pa.Codec("zstd", 1)
    return [
        struct.pack(_HEADER_FORMAT, len(records), end - start)
        + layout
        + codec.compress(planes[:, start:end].tobytes(), True)
        for start, end in pairwise(bounds)
    ]


def packed_count(packed: bytes) -> int:
    """Read the record count from the header of a packed buffer."""
    return struct.unpack_from(_HEADER_FORMAT, packed)[1]


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize a packed buffer into a record matrix."""
    n_fields, n_records = struct.unpack_from(_HEADER_FORMAT, packed)
    layout = np.frombuffer(packed, bool, 9 * n_fields, struct.calcsize(_HEADER_FORMAT))
    field_indices, byte_indices = layout[n_fields:].reshape(-1, 8).nonzero()
    body = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) + len(layout) :],
        len(field_indices) * n_records,
        "zstd",
        True,
    )
    records = np.zeros((n_fields, n_records), "<i8")
    _to_byte_planes(records)[field_indices, byte_indices] = np.frombuffer(
        body, np.uint8
    ).reshape(len(field_indices), n_records)
    for field_index in layout[:n_fields].nonzero()[0]:
        records[field_index].cumsum(out=records[field_index])
    return records


def _to_byte_planes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)
