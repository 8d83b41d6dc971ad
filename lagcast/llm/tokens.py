"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lagcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_string_buffers,
    chunk_by_size,
    concat_ranges,
)
from lagcast.llm.rows import text_or_empty
from lagcast.sources.schemas import extend_schema

_CHUNK_SCHEMA = "piece int, start long, length long, ids binary"

# Batch sizes, in bytes of text, for deduplicating words, expanding words into token ids, and each tokenizer call.
_SHARED_BYTES = 32 << 20
_EXPANDED_BYTES = 1 << 20
_CALL_BYTES = 16 << 10


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    max_seq_len: int = 1024,
    eos_id: int = 2,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode each text without special tokens, append ``eos_id``, and split into chunks of at most ``max_seq_len`` ids.

    Only a document's first chunk can be partial. Each chunk has its ``doc_id``, a zero-based index ``piece``, its token
    ``start`` and ``length`` within the document, and the ``ids`` as little-endian unsigned 32-bit integers.
    ``tokenizer_path`` points to a ``tokenizers`` JSON file, which only needs to be readable on the driver.

    A null or empty text produces one chunk containing only the EOS id. Rows with null ids and duplicate rows are
    processed normally. Columns listed in ``keep`` are copied to each chunk; others are dropped. Empty input produces no
    chunks.
    """
    if max_seq_len < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or WordEncoder(tokenizer_json.value)
            row_offset = 0
            for ids, offsets in encoder.encode(batch["text"]):
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                metadata = batch.drop_columns("text").slice(
                    row_offset, len(offsets) - 1
                )
                yield _build_chunk_batch(
                    metadata, ids_with_eos, np.diff(offsets) + 1, max_seq_len
                )
                row_offset += len(offsets) - 1

    texts = documents.select(
        F.col("doc_id").cast("long"), *keep, text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition, extend_schema(texts.drop("text").schema, _CHUNK_SCHEMA)
    )


class WordEncoder:
    """Tokenizer wrapper that produces the same ids while encoding each distinct word only once per large batch.

    This is valid for byte-level tokenizers, which never merge across words. Others fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_encoding(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets for each consecutive batch of texts."""
        for start, end in chunk_by_size(
            get_string_buffers(texts)[1],
            _SHARED_BYTES if self._by_word else _EXPANDED_BYTES,
        ):
            if self._by_word:
                yield from self._encode_by_word(texts[start:end])
            else:
                encodings = self._tokenizer.encode_batch_fast(
                    texts[start:end].to_pylist(), add_special_tokens=False
                )
                yield np.concatenate(
                    [np.array(encoding.ids, "<u4") for encoding in encodings]
                ), lengths_to_offsets([*map(len, encodings)])

    def _encode_by_word(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        word_batches = [
            _words(texts[start:end])
            for start, end in chunk_by_size(
                get_string_buffers(texts)[1], _EXPANDED_BYTES
            )
        ]
        dict_encoded = pa.chunked_array(
            [words for words, _ in word_batches]
        ).dictionary_encode()
        distinct_words = (
            dict_encoded.chunk(0).dictionary
            if len(dict_encoded)
            else pa.array([], pa.binary())
        )
        token_ids, token_offsets = self._encode_words(distinct_words)
        token_counts, word_offset = np.diff(token_offsets), 0
        for words, text_offsets in word_batches:
            codes = np.concatenate(
                [
                    np.empty(0, int),
                    *(
                        chunk.indices
                        for chunk in dict_encoded.slice(word_offset, len(words)).chunks
                    ),
                ]
            )
            lengths = token_counts[codes]
            yield token_ids[
                concat_ranges(token_offsets[codes], lengths)
            ], lengths_to_offsets(lengths)[text_offsets]
            word_offset += len(words)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        byte_offsets = get_string_buffers(words)[1]
        ids = [np.empty(0, "<u4")]
        for start, end in chunk_by_size(byte_offsets, _CALL_BYTES):
            strings = (
                words[start:end]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [strings], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
        ids = np.concatenate(ids)
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and return it with each text's offset into that array."""
    data, text_offsets = get_string_buffers(texts)
    is_boundary = np.append(_word_starts(data), True)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark guaranteed byte-level pre-tokenizer boundaries: a space before a word, or punctuation after a letter."""
    is_start = np.zeros(len(data), bool)
    # In UTF-8, all non-ASCII whitespace characters have a lead byte of C2 or E1 to E3.
    is_non_space = (data > 0x20) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_start[:-1] = (data[:-1] == 0x20) & is_non_space[1:]
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_start[1:] |= is_letter[:-1] & (data[1:] <= ord(";"))
    return is_start


def _supports_word_encoding(config: dict) -> bool:
    def is_one_word(token: dict) -> bool:
        is_plain = token["content"].isascii() and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return (
            is_plain
            and not _word_starts(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
        )

    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    return (
        is_byte_level
        and not config["normalizer"]
        and all(map(is_one_word, config["added_tokens"]))
    )


def _build_chunk_batch(
    metadata: pa.RecordBatch, ids: np.ndarray, doc_lengths: np.ndarray, max_seq_len: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_lengths // max_seq_len)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    end = (
        doc_lengths[doc_indices]
        - (n_chunks[doc_indices] - 1 - chunk_indices) * max_seq_len
    )
    start = np.maximum(end - max_seq_len, 0)
    return pa.record_batch(
        {
            **{
                name: metadata[name].take(doc_indices) for name in metadata.column_names
            },
            "piece": chunk_indices.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(ids, lengths_to_offsets(end - start)),
        }
    )
