"""Bit-sliced index (BSI) arithmetic.

Slice ``b`` of an attribute is a bitmap holding bit ``b`` of every row's value, packed 64 rows per word.
The first array axis indexes slices, least significant first, and the last axis indexes words.
"""

from __future__ import annotations

import numpy as np


def pack_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack boolean flags along the last axis into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view(np.uint64)


def unpack_bitmap(words: np.ndarray) -> np.ndarray:
    """Unpack the output of ``pack_bitmap`` into boolean flags, including the last word's zero padding."""
    return np.unpackbits(words.view(np.uint8), axis=-1, bitorder="little").view(bool)


def to_bit_slices(values: np.ndarray) -> np.ndarray:
    """Encode rows of non-negative integers as bit slices of shape (slices, attributes, words)."""
    n_slices = max(1, int(values.max(initial=0)).bit_length())
    return np.stack([pack_bitmap(values.T >> bit & 1 == 1) for bit in range(n_slices)])


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced numbers of the same shape. The result has one extra slice for the carry."""
    total = np.empty((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = np.zeros_like(total[0])
    for bit, (left_slice, right_slice) in enumerate(zip(left, right)):
        half_sum = left_slice ^ right_slice
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        carry |= left_slice & right_slice
    total[-1] = carry
    return total


def weighted_sums(operands: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute a weighted attribute sum for each row of non-negative ``weights``, with shape (slices, sums, words).

    The last attribute of ``operands`` must be zero and has no weight. For each weight bit, the attributes whose
    weight has that bit set are summed by tree reduction, shifted left by the bit position and added to the total.
    """
    total = np.zeros((1, len(weights), operands.shape[-1]), np.uint64)
    for bit in range(int(weights.max(initial=0)).bit_length()):
        has_bit = weights >> bit & 1 == 1
        max_terms = max(1, has_bit.sum(axis=1).max())
        attribute_idx = np.sort(
            np.where(has_bit, np.arange(weights.shape[1]), weights.shape[1]), axis=1
        )[:, :max_terms]
        partial = operands.take(attribute_idx.T, axis=1)
        while (count := partial.shape[1]) > 1:
            pair_sums = add(
                partial[:, : count // 2], partial[:, count // 2 : count // 2 * 2]
            )
            partial = (
                np.concatenate(
                    [pair_sums, _pad_slices(partial[:, -1:], len(pair_sums))], axis=1
                )
                if count % 2
                else pair_sums
            )
        total = _pad_slices(total, bit + len(partial))
        total = np.concatenate(
            [
                total[:bit],
                add(total[bit:], _pad_slices(partial[:, 0], len(total) - bit)),
            ]
        )
    return total


def top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and row indices of the top ``k`` ``eligible`` rows per sum, breaking ties by lowest row index.

    Slices are scanned most significant first, with each row either selected, eliminated or still tied at the cutoff.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bits in sums[::-1]:
        candidates = selected | (tied & bits)
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, bits, ~bits)
    selected = unpack_bitmap(selected)
    tied = unpack_bitmap(tied)
    return np.nonzero(
        selected
        | tied & (tied.cumsum(axis=1) <= k - selected.sum(axis=1, keepdims=True))
    )


def decode_values(
    sums: np.ndarray, sum_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Decode the integer value at each (``sum_idx``, ``row_idx``) pair, modulo 2 ** 64."""
    bits = sums[:64, sum_idx, row_idx // 64] >> (row_idx % 64).astype(
        np.uint64
    ) & np.uint64(1)
    return (
        (bits << np.arange(len(bits), dtype=np.uint64)[:, None])
        .sum(axis=0, dtype=np.uint64)
        .view(np.int64)
    )


def _pad_slices(slices: np.ndarray, n_slices: int) -> np.ndarray:
    zeros = np.zeros((max(0, n_slices - len(slices)), *slices.shape[1:]), np.uint64)
    return np.concatenate([slices, zeros])
