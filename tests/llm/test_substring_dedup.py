"""The suffix sort orders prefixes exactly, and deduplication removes all duplicate windows and nothing else."""

import hashlib
import random

import numpy as np
import pytest

from lagcast.llm.queries import substring_dedup
from lagcast.llm.records import pack, unpack
from lagcast.llm.substring_dedup import dedup_substrings
from lagcast.llm.suffix_sort import STRING_BLOCK_SCHEMA, rank_suffixes
from tests.compare import get_executed_plan, collect_rows, count_shuffled_rows
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    read_input_texts,
    random_text,
)


def test_dedup_matches_reference_on_input_corpus(spark, data_dir):
    texts = dict(sorted(read_input_texts(data_dir).items()))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(removed_spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (removed_spans, deduped) in zip(
            texts.items(), remove_duplicate_substrings(list(texts.values()), 400)
        )
    ]
    assert [
        tuple(row.values())
        for row in collect_rows(substring_dedup(spark, data_dir), "doc_id")
    ] == expected


def test_suffix_ranks_order_prefixes_across_blocks(spark):
    rng, depth = random.Random(0), 17
    blocks = [
        [bytes(rng.choices(b"\0\0\0\0\xff", k=rng.randrange(120))) for _ in range(5)]
        for _ in range(6)
    ]
    lengths_by_block = [[*map(len, strings)] for strings in blocks]
    rows = [
        (block_id, sum(lengths), pack(lengths), pack([*b"".join(blocks[block_id])]))
        for block_id, lengths in enumerate(lengths_by_block)
    ]
    ranked_prefixes = set()
    for row in rank_suffixes(
        spark.createDataFrame(rows, STRING_BLOCK_SCHEMA), depth, range_size=200
    ).collect():
        strings = blocks[row.block]
        for string, ranks in zip(
            strings,
            np.split(unpack(bytes(row.symbols))[0], np.cumsum([*map(len, strings)])),
        ):
            ranked_prefixes |= {
                (ranks[start], string[start : start + depth])
                for start in range(len(string) - depth + 1)
            }
    ranks, prefixes = zip(*sorted(ranked_prefixes))
    assert list(prefixes) == sorted(set(prefixes)) and len(set(ranks)) == len(ranks)


def test_shuffles_symbols_once_per_merge_and_never_shuffles_ranks(
    spark, session_setting, monkeypatch
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng, n_blocks, n_merges = random.Random(0), 4, 2
    rows = [
        (block_id, 200, pack([200]), pack(rng.choices(range(3), k=200)))
        for block_id in range(n_blocks)
    ]
    blocks_df = spark.createDataFrame(rows, STRING_BLOCK_SCHEMA)
    dfs_by_action = {"checkpoint": [], "collect": []}

    def make_spy(name):
        action = getattr(type(blocks_df), name)
        return lambda df: dfs_by_action[name].append(df.select("*")) or action(df)

    with monkeypatch.context() as patch:
        for name in dfs_by_action:
            patch.setattr(type(blocks_df), name, make_spy(name))
        rank_suffixes(blocks_df, depth=17, range_size=100)
    sample_dfs = [df for df in dfs_by_action["collect"] if df.columns == ["records"]]
    assert sample_dfs and not any(
        "Exchange" in get_executed_plan(df) for df in sample_dfs
    )
    assert (
        sum(count_shuffled_rows(df, "symbols:") for df in dfs_by_action["checkpoint"])
        == n_merges * n_blocks
    )
    assert (
        sum(count_shuffled_rows(df, "ranks:") for df in dfs_by_action["checkpoint"])
        == 0
    )


@pytest.mark.parametrize("length", [3, 11, 50])
def test_handles_overlaps_boundaries_and_edge_case_rows_in_small_blocks(spark, length):
    rng = random.Random(length)
    base = random_text(rng, 300)
    passage = "".join(rng.choices("0123456789", k=length))
    texts = [apply_random_edits(rng, base, 25) for _ in range(8)] + [
        f"<{passage}>",
        f"[{passage}]",
        f"({passage[1:]})",
    ]
    texts += [
        "A" * length,
        "B" * (length + 1),
        "CD" * 3000,
        "E" * (length - 1),
        "E" * (length - 1),
        None,
        "",
    ]
    texts += [
        passage[: length // 2],
        passage[length // 2 :],
        f"é{passage}{passage}è",
        f"ĩ{passage}é",
    ]
    texts += [
        random_text(rng, 30_000) + base[:200],
        "F" + "😀" * length,
        "F" + "😀" * length,
    ]
    docs_df = documents(
        spark, [(None if index % 2 else 1, text) for index, text in enumerate(texts)]
    )
    rows = collect_rows(
        dedup_substrings(docs_df, length, block_bytes=30_000, sorted_bytes=4000)
    )
    expected = dict(zip(texts, remove_duplicate_substrings(texts, length)))
    assert len(rows) == len(texts) and {row["data"] for row in rows} == {"mine"}
    for row in rows:
        assert (
            [tuple(span.values()) for span in row["removed"]],
            row["kept"],
        ) == expected[row["text"]]


@pytest.mark.parametrize("rows", [[], [(1, "nothing here occurs twice")]])
def test_empty_or_duplicate_free_input_is_unchanged(spark, rows):
    deduped = [
        row["kept"]
        for row in collect_rows(dedup_substrings(documents(spark, rows), 20))
    ]
    assert deduped == [text.encode() for _, text in rows]


def test_min_duplicate_length_is_measured_in_bytes_not_words(spark, tmp_path):
    # Both synthetic passages have 80 words; one is 399 bytes long and the other 400.
    short, long = (
        " ".join(f"{letter}{number:03d}" for number in range(80)) for letter in "ab"
    )
    texts = [f"<{short}>", f"[{short}]", f"<{long}.>", f"[{long}.]"]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_rows(substring_dedup(spark, str(tmp_path)), "doc_id")
    assert [(row["n_bytes"], row["n_removed"]) for row in rows] == [
        (401, 0),
        (401, 0),
        (402, 400),
        (402, 400),
    ]
