"""Depth-limited suffix sorting of many strings with the distributed difference-cover (DC3) algorithm.

Positions that are 1 or 2 modulo 3 form the sample. The triples at those positions are sorted across the cluster and
replaced by their lexicographic names, and the reduced string, two thirds as long, is sorted recursively. Any two
positions both land in the sample after a common shift of at most two, so the remaining suffixes are merged in by
comparing a few symbols and the rank of one sampled suffix.

Only the first ``depth`` symbols of a suffix are compared. Each level needs a third of the depth, so the recursion ends
after a few levels regardless of string length, and suffixes get equal ranks if and only if those prefixes are equal.

Strings are concatenated into blocks: rows with a ``block`` id, ``n_bytes``, and the packed ``lengths`` and ``symbols``
of the strings. Each sort uses range partitions of about ``range_size`` positions. Blocks are read in place, and each
level's symbols are shuffled only once, to be joined with the ranks of their sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagcast.llm.lookups import (
    ShardedLookup,
    distributed_lookup,
    map_single_row_blocks,
    totals,
)
from lagcast.llm.records import dense_ranks, pack, unpack
from lagcast.session import materialize_and_release_shuffles

STRING_BLOCK_SCHEMA = "block long, n_bytes long, lengths binary, symbols binary"

# Block columns that stay the same at every recursion level.
_LAYOUT_COLUMNS = ["block", "n_bytes", "lengths"]
# A global rank combines the range partition id with the rank within that partition, stored in this many low bits.
_LOCAL_RANK_BITS = 32
# Range boundaries are computed from a sample of at most 8 x 65,536 records of 72 bytes.
_MAX_RANGES = 1 << 16
_MAX_SAMPLE = 1 << 19
_SAMPLE_PER_RANGE = 96
# Prefixes up to this length are sorted directly, without recursion.
_DIRECT_DEPTH = 4
# For each pair of residues modulo 3, the shift that moves both to sampled positions.
_STEPS = {(0, 1): 1, (1, 2): 0, (2, 0): 2}


def sampling_period(depth: int) -> int:
    """Return the period of the sampling pattern across all levels.

    A block can locally deduplicate equal suffixes whose positions differ by a multiple of this period.
    """
    return 1 if depth <= _DIRECT_DEPTH else 3 * sampling_period((depth - 2) // 3)


def rank_suffixes(blocks: DataFrame, depth: int, range_size: int) -> DataFrame:
    """Replace each byte in the blocks with its suffix's rank, or 0 if the suffix is shorter than ``depth``."""
    return _SuffixSorter(blocks, range_size).rank(blocks, 0, depth)


def flag_repeated_prefixes(blocks: DataFrame, depth: int, range_size: int) -> DataFrame:
    """Replace each byte in the blocks with a flag for whether the ``depth`` bytes starting there occur more than once.

    A suffix is flagged if it has the same prefix as a neighbour in sort order. Prefixes never cross string boundaries.
    """
    return _SuffixSorter(blocks, range_size).rank(blocks, 0, depth, _has_tied_rank)


def _to_global_rank(places: np.ndarray, weights: np.ndarray, owner: int) -> np.ndarray:
    return places + (owner << _LOCAL_RANK_BITS)


def _has_tied_rank(places: np.ndarray, weights: np.ndarray, owner: int) -> np.ndarray:
    return totals(places, weights) > 1


class _SuffixSorter:
    """Runs the recursive DC3 sort over blocks of strings."""

    def __init__(self, blocks: DataFrame, range_size: int):
        self._n_blocks, n_bytes = blocks.agg(F.count("*"), F.sum("n_bytes")).first()
        self._top_ranges = (n_bytes or 0) / range_size

    def rank(
        self,
        blocks: DataFrame,
        level: int,
        depth: int,
        result_fn: Callable = _to_global_rank,
        above: DataFrame | None = None,
    ) -> DataFrame:
        """Replace each symbol with the output of ``result_fn`` for its suffix, by default the global rank.

        If ``blocks`` is the sample of the parent level ``above``, return the parent blocks with the output as ``ranks``.
        """
        if depth <= _DIRECT_DEPTH:
            return self._sort(blocks, _WindowOrdering(level, depth), result_fn, above)
        if level == 0:
            reduced_blocks = materialize_and_release_shuffles(
                map_single_row_blocks(blocks, _encode_byte_triples, STRING_BLOCK_SCHEMA)
            )
        else:
            reduced_blocks = self._sort(
                blocks, _TripleOrdering(level, 3), _to_global_rank
            )
        ordering = _SuffixOrdering(level, depth)
        with_ranks = self.rank(
            reduced_blocks, level + 1, ordering.sample_depth, above=blocks
        )
        return self._sort(with_ranks, ordering, result_fn, above)

    def _sort(
        self,
        blocks: DataFrame,
        ordering: _WindowOrdering,
        result_fn: Callable,
        above: DataFrame | None = None,
    ) -> DataFrame:
        """Run a sample sort, ranking each range partition independently. Equal records always share a partition."""
        splitters = self._splitters(blocks, ordering)
        if above is None:
            target_blocks, column, schema = (
                blocks.select(*_LAYOUT_COLUMNS),
                "symbols",
                STRING_BLOCK_SCHEMA,
            )
        else:
            target_blocks, column, schema = (
                above.select(*_LAYOUT_COLUMNS, "symbols"),
                "ranks",
                f"{STRING_BLOCK_SCHEMA}, ranks binary",
            )

        def extract_records(block: pa.Table) -> np.ndarray:
            return ordering.records(block, np.flatnonzero(ordering.takes_part(block)))

        def attach_results(block: pa.Table, results: np.ndarray) -> pa.Table:
            sort_mask = ordering.takes_part(block)
            symbols = np.zeros(len(sort_mask), np.int64)
            symbols[sort_mask] = results
            return _with_symbols(block, ordering.arrange(symbols), column)

        def assign_partitions(records: np.ndarray) -> np.ndarray:
            return ordering.count_splitters(splitters, records)

        def rank_partition(records: np.ndarray, weights: np.ndarray) -> np.ndarray:
            return result_fn(
                ordering.places(records), weights, assign_partitions(records[:, :1])[0]
            )

        return materialize_and_release_shuffles(
            distributed_lookup(
                blocks,
                extract_records,
                ShardedLookup(
                    splitters.shape[1] + 1, assign_partitions, rank_partition
                ),
                attach_results,
                schema,
                target_blocks,
            )
        )

    def _splitters(self, blocks: DataFrame, ordering: _WindowOrdering) -> np.ndarray:
        """Sample a level's records and return the sorted range partition boundaries."""
        n_ranges = min(
            math.ceil(self._top_ranges * (2 / 3) ** ordering.level), _MAX_RANGES
        )
        if n_ranges < 2:
            return np.empty((ordering.n_fields, 0), np.int64)
        samples_per_block = (
            min(_SAMPLE_PER_RANGE * n_ranges, _MAX_SAMPLE) / self._n_blocks
        )

        def sample_block(block: pa.Table) -> pa.Table:
            rng = np.random.default_rng(block["block"][0].as_py())
            positions = ordering.splitting(np.flatnonzero(ordering.takes_part(block)))
            n_samples = min(int(samples_per_block + rng.random()), len(positions))
            records = ordering.records(block, rng.choice(positions, n_samples))
            return pa.table(
                {"records": pa.array([pack(records)] if n_samples else [], pa.binary())}
            )

        rows = map_single_row_blocks(blocks, sample_block, "records binary").collect()
        sample = np.hstack(
            [
                np.empty((ordering.n_fields, 0), np.int64),
                *(unpack(bytes(row.records)) for row in rows),
            ]
        )
        quantile_indices = np.unique(
            np.arange(1, n_ranges) * sample.shape[1] // n_ranges
        )[: sample.shape[1]]
        return sample[:, np.argsort(ordering.places(sample))[quantile_indices]]


@dataclass(frozen=True)
class _WindowOrdering:
    """Orders suffixes by their first ``depth`` symbols, with one record field per symbol."""

    level: int
    depth: int

    @property
    def n_fields(self) -> int:
        return self.depth

    def takes_part(self, block: pa.Table) -> np.ndarray:
        """Return a mask of the positions to sort: those whose prefix fits within a single string."""
        return _remaining_symbols(block, self.level) >= self.depth

    def splitting(self, positions: np.ndarray) -> np.ndarray:
        """Return the positions that are eligible as splitters."""
        return positions

    def records(self, block: pa.Table, positions: np.ndarray) -> np.ndarray:
        """Build the sort records for the given positions."""
        return _unpack_column(block, "symbols")[
            positions + np.arange(self.depth)[:, None]
        ]

    def places(self, records: np.ndarray) -> np.ndarray:
        """Rank the records. Two ranks are equal if and only if the prefixes are equal."""
        return dense_ranks(records)[0]

    def count_splitters(self, splitters: np.ndarray, records: np.ndarray) -> np.ndarray:
        """Count the splitters that are less than or equal to each record."""
        return _searchsorted_right(splitters, records)

    def arrange(self, results: np.ndarray) -> np.ndarray:
        """Convert per-position results to output symbols."""
        return results


class _TripleOrdering(_WindowOrdering):
    """Orders the sampled triples, whose ranks become the symbols of the next level."""

    def takes_part(self, block: pa.Table) -> np.ndarray:
        sample_mask = super().takes_part(block)
        sample_mask[::3] = False
        return sample_mask

    def arrange(self, results: np.ndarray) -> np.ndarray:
        return _select_sample_positions(results)


class _SuffixOrdering(_WindowOrdering):
    """Orders all suffixes using the ranks of the sampled suffixes.

    A record holds the ranks at the two sampled positions among the suffix's first three, its residue, its first two
    symbols, and the last few symbols of its prefix, which the ranks may not cover.
    """

    _RESIDUE, _HEAD, _TAIL = 2, 3, 5

    @property
    def sample_depth(self) -> int:
        """Number of triples covered by a sampled rank. They fit within the prefix even after a shift of two."""
        return (self.depth - 2) // 3

    @property
    def n_fields(self) -> int:
        return self._TAIL + self.depth - 3 * self.sample_depth

    def splitting(self, positions: np.ndarray) -> np.ndarray:
        return positions[positions % 3 == 1]

    def records(self, block: pa.Table, positions: np.ndarray) -> np.ndarray:
        symbols = _unpack_column(block, "symbols")
        ranks = np.zeros(len(symbols), np.int64)
        ranks[_select_sample_positions(np.arange(len(symbols)))] = _unpack_column(
            block, "ranks"
        )
        residues = positions % 3
        sample_ranks = [
            ranks[positions + (residues == 0)],
            ranks[positions + 2 - (residues == 1)],
        ]
        offsets = [0, 1, *range(3 * self.sample_depth, self.depth)]
        return np.stack(
            [
                *sample_ranks,
                residues,
                *(symbols[offset:][positions] for offset in offsets),
            ]
        )

    def places(self, records: np.ndarray) -> np.ndarray:
        """Merge the three residue classes pairwise, ranking each suffix by the total number of smaller suffixes."""
        indices = [
            np.flatnonzero(records[self._RESIDUE] == residue) for residue in range(3)
        ]
        ranks = np.zeros(records.shape[1], np.int64)
        for (left, right), shift in _STEPS.items():
            keys = [
                self._key(records, indices[residue], residue, shift)
                for residue in (left, right)
            ]
            merged_ranks, _ = dense_ranks(np.hstack(keys))
            left_ranks, right_ranks = np.split(merged_ranks, [len(indices[left])])
            ranks[indices[left]] += _count_smaller_ranks(
                merged_ranks, len(merged_ranks)
            )[left_ranks]
            ranks[indices[right]] += _count_smaller_ranks(
                left_ranks, len(merged_ranks)
            )[right_ranks]
        return ranks

    def count_splitters(self, splitters: np.ndarray, records: np.ndarray) -> np.ndarray:
        counts = np.zeros(records.shape[1], np.int64)
        splitter_indices = np.arange(splitters.shape[1])
        for residue, shift in enumerate((1, 0, 0)):
            indices = np.flatnonzero(records[self._RESIDUE] == residue)
            bounds = self._key(splitters, splitter_indices, 1, shift)
            counts[indices] = _searchsorted_right(
                bounds, self._key(records, indices, residue, shift)
            )
        return counts

    def _key(
        self, records: np.ndarray, indices: np.ndarray, residue: int, shift: int
    ) -> np.ndarray:
        """Build sort keys from the first ``shift`` symbols, the sampled rank at that offset, and the prefix tail."""
        rank_field = 0 if shift == (1 if residue == 0 else 0) else 1
        fields = [
            *range(self._HEAD, self._HEAD + shift),
            rank_field,
            *range(self._TAIL, self.n_fields),
        ]
        return np.stack([records[field][indices] for field in fields])


def _encode_byte_triples(block: pa.Table) -> pa.Table:
    """Pack each sampled byte triple into an order-preserving integer, which serves as its lexicographic name."""
    data = np.append(_unpack_column(block, "symbols"), [0, 0])
    return _with_symbols(
        block.select(_LAYOUT_COLUMNS),
        _select_sample_positions(data[:-2] << 16 | data[1:-1] << 8 | data[2:]),
    )


def _select_sample_positions(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[1::3], values[2::3]])


def _remaining_symbols(block: pa.Table, level: int) -> np.ndarray:
    """Return the number of complete symbols left in the string at each position of the given level."""
    lengths = _unpack_column(block, "lengths")
    remaining = np.repeat(lengths.cumsum(dtype=np.int32), lengths) - np.arange(
        lengths.sum(), dtype=np.int32
    )
    for _ in range(level):
        remaining = _select_sample_positions(remaining) // 3
    return remaining


def _count_smaller_ranks(ranks: np.ndarray, n_ranks: int) -> np.ndarray:
    """For each possible rank, count the smaller values in ``ranks``."""
    counts = np.bincount(ranks, minlength=n_ranks)
    return np.cumsum(counts) - counts


def _searchsorted_right(bounds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Count the sorted ``bounds`` that are less than or equal to each key. Most keys need only their first field."""

    def to_byte_keys(records: np.ndarray) -> np.ndarray:
        return (
            np.ascontiguousarray(records.T, ">u8").view(f"S{8 * len(records)}").ravel()
        )

    counts = np.searchsorted(bounds[0], keys[0], "right")
    tied = np.flatnonzero(np.append(-1, bounds[0])[counts] == keys[0])
    counts[tied] = np.searchsorted(
        to_byte_keys(bounds), to_byte_keys(keys[:, tied]), "right"
    )
    return counts


def _unpack_column(block: pa.Table, column: str) -> np.ndarray:
    return unpack(block[column][0].as_py())[0]


def _with_symbols(
    block: pa.Table, symbols: np.ndarray, column: str = "symbols"
) -> pa.Table:
    return block.append_column(column, [[pack(symbols)]])
