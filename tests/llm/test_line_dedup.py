"""Tests that line deduplication removes only repeat occurrences of three-line windows."""

import random
import re

import pytest

from lagcast.llm.line_dedup import dedup_lines
from lagcast.llm.queries import line_dedup
from tests.compare import get_executed_plan, collect_rows
from tests.llm.brute_force import remove_duplicate_lines
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, read_input_texts


def test_matches_brute_force_on_sample_corpus_without_python_udfs(spark, data_dir):
    result = line_dedup(spark, data_dir)
    assert {
        row["doc_id"]: row["text"] for row in collect_rows(result)
    } == remove_duplicate_lines(read_input_texts(data_dir))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))


def test_merges_overlapping_windows_and_handles_edge_cases(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (2, "x\n a\r\nb\nc\nd\ny\nb\nc\nd"),
        (3, "a\nb"),
        (4, "\n\n\n\n"),
        (5, ""),
        (6, None),
        (7, "q\nq\nq\nq\nq"),
        (None, "a\nb\nc"),
    ]
    result = collect_rows(dedup_lines(documents(spark, rows)), "doc_id")
    assert [
        (row["text"], row["n_lines"], row["n_removed"], row["n_spans"])
        for row in result
    ] == [
        *[("a\nb\nc\nd", 4, 0, 0)] * 2,
        ("x\ny", 9, 7, 2),
        ("a\nb", 2, 0, 0),
        ("\n\n\n\n", 5, 0, 0),
        ("", 1, 0, 0),
        (None, 0, 0, 0),
        ("q", 5, 4, 1),
        ("", 3, 3, 1),
    ]
    assert {row[name] for row in result for name in CONFLICTING_COLUMNS} == {"mine"}


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force_on_repetitive_and_long_texts(spark, window):
    rng = random.Random(window)
    texts = {
        doc_id: "\n".join(rng.choices(["a", "b", "é", "", " a"], k=rng.randrange(9)))
        for doc_id in range(60)
    }
    texts[60] = "\n".join(str(rng.randrange(40)) for _ in range(60_000))
    result = dedup_lines(documents(spark, texts.items()), window)
    assert {
        row["doc_id"]: row["text"] for row in collect_rows(result)
    } == remove_duplicate_lines(texts, window)


def test_handles_empty_input(spark):
    assert collect_rows(dedup_lines(documents(spark, []))) == []
