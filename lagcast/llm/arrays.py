"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_single_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def get_string_buffers(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings that are not null, end to end, and the bounds between them."""
    array = to_single_array(texts).cast(pa.large_binary())
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The raw bytes of ``data`` between each two ``bounds``, which count elements."""
    offsets = (np.asarray(bounds, np.int64) * data.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of the given lengths start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers scrambled one to one, with the constants of the SplitMix64 generator."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def chunk_by_size(bounds: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive stretches that together span at most ``limit``; a longer stretch stands alone."""
    first = 0
    while first < len(bounds) - 1:
        last = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        )
        yield first, last
        first = last


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Batches sorted by ``keys``, cut anew so that no group is split, each with the bounds of its groups.

    One call then handles many small groups, where a grouped map would make a round trip for each.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        starts = np.zeros(table.num_rows, bool)
        starts[0] = True
        for key in keys:
            starts[1:] |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy()
        bounds = np.flatnonzero(starts)
        if len(bounds) > 1:
            yield table[: bounds[-1]], bounds
        held = table[bounds[-1] :]
    if held is not None:
        yield held, np.array([0, held.num_rows])
