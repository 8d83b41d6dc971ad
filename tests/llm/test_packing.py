"""Chunks match the tokenizer's token IDs, and packing is dense, contiguous and lossless."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lagcast.llm.numbering import storage_order_key
from lagcast.llm.packing import (
    assemble_sequences,
    reorder_packed_chunks,
    solve_subset_sum,
    minimum_slack_patterns,
    pack_chunks,
)
from lagcast.llm.queries import packed_pieces
from lagcast.llm.tokens import tokenize_and_chunk
from tests.compare import collect_column, collect_rows
from tests.llm.corpora import documents, read_input_texts, with_conflicting_columns


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts: list, path: str) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def assert_contiguous_packing(chunks: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk["sequence_id"]].append((chunk["offset"], chunk["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_is_optimal(lengths, capacity):
    sums = [
        sum(subset)
        for count in range(len(lengths) + 1)
        for subset in combinations(lengths, count)
    ]
    chosen = solve_subset_sum(Counter(lengths), capacity)
    assert chosen <= Counter(lengths) and sum(chosen.elements()) == max(
        total for total in sums if total <= capacity
    )


@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**12)))
def test_packing_patterns_use_each_chunk_exactly_once(histogram):
    used = Counter()
    for pattern, repeats in minimum_slack_patterns(histogram, 50):
        assert sum(pattern.elements()) <= 50
        used.update({length: count * repeats for length, count in pattern.items()})
    assert used == histogram


def test_minimum_slack_finds_exact_fit_missed_by_greedy_packing():
    assert list(minimum_slack_patterns({3: 2, 2: 4}, 7)) == [({3: 1, 2: 2}, 2)]


def test_packed_chunks_match_reference_on_input_corpus(spark, data_dir):
    texts = read_input_texts(data_dir)
    chunks = collect_rows(packed_pieces(spark, data_dir), "doc_id", "piece")
    expected = []
    for doc_id, ids in sorted(
        zip(texts, encode_texts(list(texts.values()), tokenizer_path()))
    ):
        for chunk_index, end in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(0, end - 1024)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(np.array(ids[start:end], "<u4").tobytes()),
                )
            )
    assert [tuple(chunk.values())[:5] for chunk in chunks] == expected
    assert (
        assert_contiguous_packing(chunks, 1024)
        <= 1.01 * sum(chunk["length"] for chunk in chunks) / 1024
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizer_on_edge_case_texts(spark, name):
    rng = random.Random(5)
    parts = [
        *" " * 4,
        *"\n\t\r\x1c\x00 \u0085 　",
        *"aZé7'.,;<_😀中",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    texts += [None, "", "so long, " * 150_000, "", "x" * 5000]
    ids_by_doc = defaultdict(list)
    for chunk in collect_rows(
        tokenize_and_chunk(documents(spark, enumerate(texts)), tokenizer_path(name)),
        "doc_id",
        "piece",
    ):
        ids_by_doc[chunk["doc_id"]] += np.frombuffer(chunk["ids"], "<u4").tolist()
    assert list(ids_by_doc.values()) == encode_texts(texts, tokenizer_path(name))


def test_assembled_sequences_preserve_duplicate_rows_and_null_ids(spark):
    rows = [(1, "one two three")] * 5 + [
        (None, "a b c d e f g h i j k"),
        (3, None),
        (3, "other"),
    ]
    packed_df = pack_chunks(
        with_conflicting_columns(
            tokenize_and_chunk(documents(spark, rows), tokenizer_path(), 8)
        ),
        8,
    )
    assert assert_contiguous_packing(collect_rows(packed_df), 8) == 5
    token_ids = np.frombuffer(
        b"".join(
            sequence["ids"] for sequence in collect_rows(assemble_sequences(packed_df))
        ),
        "<u4",
    )
    assert Counter(token_ids.tolist()) == Counter(
        sum(encode_texts([text for _, text in rows], tokenizer_path()), [])
    )


def test_reordering_preserves_sequence_count(spark):
    rng = random.Random(3)
    rows = [
        (sort_key, rng.choice([16, rng.randint(1, 15)])) for sort_key in range(6000)
    ] + [(None, 16)] * 2
    packed_df = pack_chunks(
        with_conflicting_columns(spark.createDataFrame(rows, "turn long, length int")),
        16,
    )
    chunks = collect_rows(
        reorder_packed_chunks(packed_df, ["turn"]), "sequence_id", "offset"
    )
    assert list(chunks[0]) == packed_df.columns
    assert Counter((chunk["turn"], chunk["length"]) for chunk in chunks) == Counter(
        rows
    )
    assert (
        assert_contiguous_packing(chunks, 16)
        == assert_contiguous_packing(collect_rows(packed_df), 16)
        == chunks[-1]["sequence_id"] + 1
    )
    first_chunk_keys = [chunk["turn"] for chunk in chunks if chunk["offset"] == 0]
    assert first_chunk_keys == [None, None, *sorted(first_chunk_keys[2:])]
    displacements = [
        abs(chunk["turn"] - position)
        for position, chunk in enumerate(chunks[2:])
        if chunk["offset"] > 0
    ]
    assert np.mean(displacements) < 0.05 * len(rows)


def test_storage_order_key_restores_write_order(spark, tmp_path, session_setting):
    # Later files are larger, and each is read in several splits.
    source_df = spark.range(0, 40_000, numPartitions=4).filter("id % 4 <= id div 10000")
    source_df.write.option("parquet.block.size", 4096).parquet(f"{tmp_path}/rows")
    session_setting("spark.sql.files.maxPartitionBytes", "8k")
    scanned_df = spark.read.parquet(f"{tmp_path}/rows").withColumn(
        "turn", storage_order_key()
    )
    assert (
        collect_column(scanned_df, "id")
        != collect_column(scanned_df.orderBy("turn"), "id")
        == collect_column(source_df, "id")
    )


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert (
        collect_rows(
            pack_chunks(tokenize_and_chunk(documents(spark, []), tokenizer_path()))
        )
        == []
    )
    [chunk] = collect_rows(
        tokenize_and_chunk(documents(spark, [(1, "")]), tokenizer_path())
    )
    assert chunk["ids"] == (2).to_bytes(4, "little")
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_chunks(spark.createDataFrame([(9,), (None,)], "length int"), 8)
