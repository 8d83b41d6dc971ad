"""Exact substring deduplication using a distributed suffix array.

A suffix array needs tens of bytes per input byte, so two steps first shrink the input without losing any match. Exact
duplicate texts are sorted only once, and segments that cannot repeat are pruned: every window of the target length
contains an anchor (minimizer) that depends only on its bytes, so a window whose anchors are all unique in the corpus is
also unique. The remaining segments go to ``suffix_sort``, which makes the final decision on which windows are
duplicates, without hashing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_string_buffers,
    to_single_array,
    mix64,
    chunk_by_size,
    concat_ranges,
)
from lagcast.llm.distinct_texts import (
    DistinctTexts,
    partition_distinct_texts,
    text_digest,
)
from lagcast.llm.lookups import distributed_lookup, build_count_lookup
from lagcast.llm.records import pack, unpack
from lagcast.llm.rows import ROW, struct_to_row, row_to_struct
from lagcast.llm.spans import evaluate_once
from lagcast.llm.suffix_sort import (
    STRING_BLOCK_SCHEMA,
    flag_repeated_prefixes,
    sampling_period,
)
from lagcast.session import materialize_and_release_shuffles

_CANDIDATE_SCHEMA = (
    "digest binary, start long, anchor long, anchor_at long, data binary"
)
_SPANS_TYPE = "array<struct<start:long,end:long>>"
# Bytes hashed per chunk, small enough to fit in the CPU cache.
_HASHED_BYTES = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15


def dedup_substrings(
    documents: DataFrame,
    length: int = 400,
    block_bytes: int = 4 << 20,
    sorted_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and repeats within a document; matches never cross document
    boundaries. Returns every input row with its original columns plus ``n_bytes``, ``removed`` (maximal ``start`` and
    ``end`` byte ranges) and ``kept`` (the remaining bytes, which may be cut mid-character). These overwrite input
    columns of the same names. ``block_bytes`` and ``sorted_bytes`` set the text and suffix block sizes and do not
    affect the result.

    Null text is treated as empty, and texts shorter than ``length`` are kept whole. Repeated rows count as duplicates
    of each other, and ids are ignored. Empty input produces an empty result.
    """
    if length < 1:
        raise ValueError("a repeated string has at least one byte")
    texts = partition_distinct_texts(documents, block_bytes)
    segment_blocks = materialize_and_release_shuffles(
        _build_segment_blocks(
            _find_candidate_segments(texts, length, sorted_bytes),
            sorted_bytes,
            sampling_period(length),
        )
    )
    duplicate_flags = flag_repeated_prefixes(
        segment_blocks.drop("digests", "starts"), length, sorted_bytes
    )
    duplicate_spans = (
        duplicate_flags.join(
            segment_blocks.select("block", "digests", "starts"), "block"
        )
        .groupBy("block")
        .applyInArrow(
            lambda block: _find_duplicate_spans(block, length),
            "digest binary, start long, end long",
        )
    )
    exact_duplicates = (
        texts.members.groupBy("digest")
        .count()
        .filter("count > 1")
        .select("digest", F.lit(True).alias("copied"))
    )
    duplicates_by_digest = materialize_and_release_shuffles(
        duplicate_spans.select("digest", F.struct("start", "end").alias("span"))
        .unionByName(exact_duplicates, allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            F.bool_or("copied").alias("copied"),
            _merge_spans(F.sort_array(F.collect_list("span"))).alias("spans"),
        )
    )

    data = F.col("data")
    size = F.length("data").cast("long")
    full_span = F.array(F.struct(F.lit(0), size)).cast(_SPANS_TYPE)
    removed = F.coalesce(
        F.when(F.col("copied") & (size >= length), full_span),
        "spans",
        F.array().cast(_SPANS_TYPE),
    )
    annotated = (
        documents.select(row_to_struct(), text_digest())
        .join(duplicates_by_digest, "digest", "left")
        .withColumn("data", F.coalesce(F.col(ROW)["text"], F.lit("")).cast("binary"))
        .withColumn("removed", removed)
    )
    return struct_to_row(
        annotated,
        n_bytes=size,
        removed="removed",
        kept=_remove_spans(data, F.col("removed")),
    )


class MinimizerSampler:
    """Selects anchors: in each ``length``-byte window, the slightly shorter substrings with the lowest rolling hash."""

    def __init__(self, length: int):
        self.choices = 1 << max(0, length.bit_length() - 4)
        self.size = length - self.choices + 1
        self._length = length
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(_HASHED_BYTES + length, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of each anchor, sorted by position."""
        positions = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for start in range(0, len(data) - self._length + 1, _HASHED_BYTES):
            chunk = data[start : start + _HASHED_BYTES + self._length - 1]
            sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * self._powers[: len(chunk)], out=sums[1:])
            rolling_hashes = (
                sums[self.size :] - sums[: -self.size]
            ) * self._inverse_powers[: len(sums) - self.size]
            anchor_indices = np.flatnonzero(
                self._is_smallest((rolling_hashes >> 32).astype(np.uint32))
            )
            positions.append(anchor_indices + start)
            hashes.append(rolling_hashes[anchor_indices])
        unique_positions, first_indices = np.unique(
            np.concatenate(positions), return_index=True
        )
        return unique_positions, mix64(np.concatenate(hashes)[first_indices])

    def _is_smallest(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the values that are the minimum of at least one sliding window of size ``choices``."""
        minima = self._sliding(np.minimum, values)
        return values == self._sliding(np.maximum, np.pad(minima, self.choices - 1))

    def _sliding(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        for step in range(self.choices.bit_length() - 1):
            values = reducer(values[: -(1 << step)], values[1 << step :])
        return values


def _find_candidate_segments(
    texts: DistinctTexts, length: int, max_windows: int
) -> DataFrame:
    """Return segments whose windows contain a repeated anchor, each with its minimum anchor and that anchor's offset."""
    key_bits = min(texts.n_bytes.bit_length() + 10, 62)

    def find_anchors(block: pa.Table) -> np.ndarray:
        """Return each anchor's key, its position, and the range covered by its windows, clipped to its text."""
        sampler, (data, offsets) = MinimizerSampler(length), get_string_buffers(
            block["text"]
        )
        positions, hashes = sampler.find(data)
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        starts = np.maximum(positions - sampler.choices + 1, offsets[text_indices])
        ends = np.minimum(positions + length, offsets[text_indices + 1])
        anchors = np.stack(
            [(hashes >> 64 - key_bits).view(np.int64), positions, starts, ends]
        )
        return anchors.compress(ends - starts >= length, axis=1)

    def extract_segments(block: pa.Table, counts: np.ndarray) -> pa.Table:
        block = block.sort_by("digest")
        (data, offsets), (keys, positions, starts, ends) = (
            get_string_buffers(block["text"]),
            find_anchors(block)[:, counts > 1],
        )
        # Windows barely overlap at an edit, so a segment ends there and has the same anchors in every copy.
        first_indices, seg_starts, seg_ends = _merge_intervals(
            starts, ends, beyond=length // 2
        )
        min_indices = np.lexsort(
            (keys, np.repeat(first_indices, np.diff(first_indices, append=len(keys))))
        )[first_indices]
        n_chunks = (seg_ends - seg_starts - length) // max_windows + 1
        seg_starts = (
            np.repeat(seg_starts, n_chunks)
            + concat_ranges(0 * n_chunks, n_chunks) * max_windows
        )
        min_indices = np.repeat(min_indices, n_chunks)
        sizes = np.minimum(
            np.repeat(seg_ends, n_chunks) - seg_starts, max_windows + length - 1
        )
        text_indices = np.searchsorted(offsets, seg_starts, "right") - 1
        return pa.table(
            {
                "digest": block["digest"].take(text_indices),
                "start": seg_starts - offsets[text_indices],
                "anchor": keys[min_indices],
                "anchor_at": positions[min_indices] - seg_starts,
                "data": to_binary_array(
                    data[concat_ranges(seg_starts, sizes)], lengths_to_offsets(sizes)
                ),
            }
        )

    count_lookup = build_count_lookup(texts.n_blocks, key_bits)
    return distributed_lookup(
        texts.blocks,
        lambda block: find_anchors(block.sort_by("digest"))[:1],
        count_lookup,
        extract_segments,
        _CANDIDATE_SCHEMA,
    )


def _build_segment_blocks(
    candidates: DataFrame, sorted_bytes: int, period: int
) -> DataFrame:
    """Pack segments into blocks, preceding each with padding that is too short to contain a window.

    Segments with the same anchor are co-located, and the padding aligns every anchor to a multiple of ``period``. This
    lets each block deduplicate most equal suffixes locally, before any shuffle.
    """

    def build_block(segments: pa.RecordBatch) -> pa.RecordBatch:
        (data, offsets), anchor_offsets = (
            get_string_buffers(segments["data"]),
            segments["anchor_at"].to_numpy(),
        )
        pad_lengths = -np.diff(offsets[:-1] + anchor_offsets, prepend=0) % period
        digests = segments["digest"].to_pylist()
        starts = segments["start"].to_pylist()
        return pa.record_batch(
            {
                "block": [xxhash.xxh3_64_intdigest(digests[0], seed=starts[0]) >> 1],
                "n_bytes": [len(data)],
                "lengths": [
                    pack(np.column_stack([pad_lengths, np.diff(offsets)]).ravel())
                ],
                "symbols": [
                    pack(np.insert(data, np.repeat(offsets[:-1], pad_lengths), 0))
                ],
                "digests": [digests],
                "starts": [starts],
            }
        )

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_by_size(
                get_string_buffers(batch["data"])[1], sorted_bytes
            ):
                yield build_block(batch[start:end])

    clustered = candidates.hint("rebalance", "anchor").sortWithinPartitions(
        "anchor", "digest", "start"
    )
    return clustered.mapInArrow(
        iter_blocks, f"{STRING_BLOCK_SCHEMA}, digests array<binary>, starts array<long>"
    )


def _find_duplicate_spans(block: pa.Table, length: int) -> pa.Table:
    """Return the byte ranges covered by a block's duplicate windows, as offsets into their source texts."""
    segment_offsets = lengths_to_offsets(unpack(block["lengths"][0].as_py())[0])[1::2]
    window_starts = np.flatnonzero(unpack(block["symbols"][0].as_py())[0])
    _, starts, ends = _merge_intervals(window_starts, window_starts + length)
    segment_indices = np.searchsorted(segment_offsets, starts, "right") - 1
    shift = (
        to_single_array(block["starts"]).flatten().to_numpy()[segment_indices]
        - segment_offsets[segment_indices]
    )
    digests = to_single_array(block["digests"]).flatten().take(segment_indices)
    return pa.table({"digest": digests, "start": starts + shift, "end": ends + shift})


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray, beyond: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted intervals that overlap by more than ``beyond``; return each group's first index, start and end."""
    is_group_start = starts + beyond >= np.append(-1, ends)[:-1]
    return (
        np.flatnonzero(is_group_start),
        starts[is_group_start],
        ends[np.roll(is_group_start, -1)],
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted and contain no nested spans."""

    def merge(sorted_spans: Column) -> Column:
        starts = F.filter(
            sorted_spans,
            lambda span, i: span["start"]
            > F.coalesce(F.get(sorted_spans, i - 1)["end"], F.lit(-1)),
        )
        ends = F.filter(
            sorted_spans,
            lambda span, i: F.coalesce(
                span["end"] < F.get(sorted_spans, i + 1)["start"], F.lit(True)
            ),
        )
        return F.zip_with(
            starts, ends, lambda first, last: first.withField("end", last["end"])
        )

    return evaluate_once(spans, merge)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the spans.

    The segments are concatenated as strings, which Spark does in one pass without decoding.
    """
    starts = F.concat(F.array(F.lit(0)), spans["end"]).cast("array<int>")
    ends = F.concat(spans["start"], F.array(F.length(data))).cast("array<int>")
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")
