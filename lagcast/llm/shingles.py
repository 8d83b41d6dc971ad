"""Word shingle sets and prefix filtering for Jaccard similarity joins."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lagcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_single_array,
    mix64,
    concat_ranges,
)
from lagcast.llm.records import dense_ranks

# ``shared`` holds the shingles that also occur in another text, rarest first, and ``home`` is their minimum hash.
# The prefix for m matches is the first ``base`` + m of them. A set probes with m = ``matches`` and is indexed by
# ``prefix``, which is long enough for the maximum number of matches that any set may require.
SHINGLE_SET_SCHEMA = "digest binary, node long, size long, home long, shared binary, prefix array<long>, base long, matches long"
# A text's node id combines its block id with its position in the block, stored in this many low bits.
_POSITION_BITS = 28


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 63-bit hash of each text's distinct shingles, sorted by hash.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words is padded to form a
    single shingle, unless it has no words at all.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    word_counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )
    vocab = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )[words.indices.to_numpy()]

    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    text_offsets = lengths_to_offsets(padded_counts)
    padded_hashes = np.zeros(text_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(text_offsets[:-1], word_counts)] = word_hashes
    n_shingles = np.maximum(padded_counts - width + 1, 0)
    starts = concat_ranges(text_offsets[:-1], n_shingles)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        shingles = mix64(shingles + padded_hashes[starts + offset])
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    shingles = (shingles >> 1).view(np.int64)
    _, unique_indices = dense_ranks([shingles, text_indices])
    return text_indices[unique_indices], shingles[unique_indices]


@dataclass(frozen=True)
class PrefixScheme:
    """Adaptive prefix filter for a Jaccard similarity of at least ``threshold``.

    All sets use the same global shingle order, rarest first. For a set of n shingles, at most n - ceil(threshold * n),
    its slack, can be missing from a similar set. The prefixes of length slack + m of two similar sets therefore share
    at least m shingles.
    """

    threshold: Fraction
    max_matches: int

    def slack(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of each set's shingles that can be missing from a similar set."""
        return (
            sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.denominator
        )

    def similar(
        self, overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        """Check whether sets with this overlap meet the Jaccard threshold, using integer arithmetic."""
        return overlap * self.threshold.denominator >= self.threshold.numerator * (
            left_size + right_size - overlap
        )

    def choose_matches(
        self, posting_lengths: np.ndarray, offsets: np.ndarray, base: np.ndarray
    ) -> np.ndarray:
        """Choose the required match count that minimizes each set's estimated filtering and verification cost.

        Filtering scans the posting lists of the prefix shingles. With m required matches, there is at most one
        candidate per m postings, and verifying a candidate scans the whole set. ``base`` is the prefix length at m = 0.
        """
        matches = np.arange(1, self.max_matches + 1)
        sizes = np.diff(offsets)[:, None]
        lengths = base[:, None] + matches
        cumulative = lengths_to_offsets(posting_lengths)
        n_postings = (
            cumulative[offsets[:-1, None] + np.minimum(lengths, sizes)]
            - cumulative[offsets[:-1, None]]
        )
        return matches[
            np.where(
                lengths <= sizes, n_postings * (1 + sizes / matches), np.inf
            ).argmin(axis=1)
        ]

    def describe(
        self,
        texts: pa.Table,
        text_indices: np.ndarray,
        shingles: np.ndarray,
        doc_freqs: np.ndarray,
    ) -> pa.Table:
        """Build one ``SHINGLE_SET_SCHEMA`` row per text from shingle document frequencies, or upper bounds on them.

        Shingles unique to a text sort first and cannot match, so they only consume slack. A text with more unique
        shingles than its slack has no similar text, and its ``shared`` and ``prefix`` are left empty.
        """
        sizes = np.bincount(text_indices, minlength=texts.num_rows)
        base = self.slack(sizes) - np.bincount(
            text_indices[doc_freqs == 1], minlength=texts.num_rows
        )
        shared_indices = np.flatnonzero((doc_freqs > 1) & (base >= 0)[text_indices])
        shared_indices = shared_indices[
            np.lexsort((doc_freqs[shared_indices], text_indices[shared_indices]))
        ]
        shared = shingles[shared_indices]
        n_shared = np.bincount(text_indices[shared_indices], minlength=texts.num_rows)
        offsets = lengths_to_offsets(n_shared)
        prefix_lengths = np.clip(base + self.max_matches, 0, n_shared)
        prefixes = pa.ListArray.from_arrays(
            lengths_to_offsets(prefix_lengths),
            shared[concat_ranges(offsets[:-1], prefix_lengths)],
        )
        min_hashes = np.full(texts.num_rows, np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, text_indices[shared_indices], shared)
        return pa.table(
            {
                "digest": texts["digest"],
                "node": to_single_array(texts["block"]).to_numpy() << _POSITION_BITS
                | np.arange(texts.num_rows),
                "size": sizes,
                "home": pa.array(min_hashes, mask=n_shared == 0),
                "shared": to_binary_array(shared, offsets),
                "prefix": prefixes,
                "base": base,
                "matches": self.choose_matches(
                    doc_freqs[shared_indices] - 1, offsets, np.maximum(base, 0)
                ),
            }
        )


class PrefixIndex:
    """Inverted index over the prefixes of the first ``n_indexed`` input sets. Any input set can probe it.

    ``shared`` holds the sets' concatenated shared shingles, delimited by ``offsets``. ``set_stats`` holds their size,
    base and matches.
    """

    def __init__(
        self,
        scheme: PrefixScheme,
        shared: np.ndarray,
        offsets: np.ndarray,
        set_stats: np.ndarray,
        n_indexed: int,
    ):
        self._scheme = scheme
        self._bounds = offsets
        self._n_shared = np.diff(offsets)
        self._sizes, self._base, self._matches = set_stats
        distinct_shingles, self._codes = np.unique(shared, return_inverse=True)
        self._held = np.zeros(len(distinct_shingles), bool)
        prefix_lengths = np.minimum(self._base + scheme.max_matches, self._n_shared)[
            :n_indexed
        ]
        codes = self._codes[concat_ranges(offsets[:n_indexed], prefix_lengths)]
        order = np.argsort(codes)
        self._list_bounds = lengths_to_offsets(
            np.bincount(codes, minlength=len(distinct_shingles))
        )
        self._holders = np.repeat(np.arange(n_indexed), prefix_lengths)[order]
        self._levels = concat_ranges(1 - self._base[:n_indexed], prefix_lengths)[order]

    def candidates(self, probe: int) -> np.ndarray:
        """Return the indexed sets that meet the probe set's required prefix overlap and pass the size filter."""
        matches = self._matches[probe]
        start = self._bounds[probe]
        codes = self._codes[start : start + self._base[probe] + matches]
        postings = concat_ranges(
            self._list_bounds[codes],
            self._list_bounds[codes + 1] - self._list_bounds[codes],
        )
        candidates = np.flatnonzero(
            np.bincount(self._holders[postings[self._levels[postings] <= matches]])
            >= matches
        )
        max_overlaps = np.minimum(self._n_shared[candidates], self._n_shared[probe])
        return candidates[
            self._scheme.similar(
                max_overlaps, self._sizes[candidates], self._sizes[probe]
            )
        ]

    def verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose full-set Jaccard similarity to the probe set meets the threshold."""
        probe_codes = self._codes[self._bounds[probe] : self._bounds[probe + 1]]
        lengths = self._n_shared[candidates]
        self._held[probe_codes] = True
        hits = self._held[self._codes[concat_ranges(self._bounds[candidates], lengths)]]
        self._held[probe_codes] = False
        overlaps = np.add.reduceat(
            hits, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        return candidates[
            self._scheme.similar(overlaps, self._sizes[candidates], self._sizes[probe])
        ]
