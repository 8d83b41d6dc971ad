"""Tests that Jaccard clustering matches an all-pairs comparison regardless of partitioning."""

import random
from fractions import Fraction

import numpy as np
import pytest

from lagcast.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from lagcast.llm.queries import jaccard_components
from lagcast.llm.shingles import PrefixScheme
from tests.compare import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    read_input_texts,
    random_text,
)


def collect_components(df) -> dict:
    return {
        row["doc_id"]: (row["n_shingles"], row["component_id"])
        for row in collect_rows(df)
    }


def test_matches_brute_force_on_sample_corpus(spark, data_dir):
    expected = brute_force.jaccard_components(read_input_texts(data_dir), 3, "0.9")
    assert collect_components(jaccard_components(spark, data_dir)) == expected


@pytest.mark.parametrize("width, threshold", [(3, "0.9"), (1, "0.6")])
def test_matches_brute_force_near_threshold_with_small_partitions(
    spark, width, threshold
):
    rng = random.Random(width)
    texts = [random_text(rng, 120)]
    texts += [
        apply_random_edits(rng, texts[0], rng.randrange(7)) for _ in range(120)
    ] + [texts[0]] * 30
    texts.append(random_text(rng, 90))
    for _ in range(60):
        texts.append(apply_random_edits(rng, texts[-1], rng.randint(1, 2)))
    texts += [
        " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(9)))
        for _ in range(200)
    ]
    texts += [" ".join(map(str, range(count))) for count in (20, 22, 25)] + [
        "A\tb",
        "a\x0bB ",
        "É",
        "é",
        "a b",
    ]
    texts_by_id = dict(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    result = cluster_similar_documents(
        documents(spark, texts_by_id.items()), width, float(threshold), 4, 20_000, 6000
    )
    assert collect_components(result) == brute_force.jaccard_components(
        texts_by_id, width, threshold
    )


def test_extends_prefix_only_while_next_posting_list_is_short():
    lengths = np.array([*[1] * 10, 1, 1, *[1000] * 8, 1, 1, 1, *[1000] * 7, 1, 1])
    bounds = np.array([0, 10, 20, 30, 32])
    base = np.array([1, 1, 1, 0])
    # For one to four required matches, the first set costs 22, 18, 17.3 and 17.5. The last set costs 3 and 4.
    assert PrefixScheme(Fraction(9, 10), 4).choose_matches(
        lengths, bounds, base
    ).tolist() == [3, 1, 2, 1]


def test_keeps_one_document_per_cluster_with_edge_cases(spark):
    long_text = random_text(random.Random(0), 100_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, long_text),
        (6, f"{long_text} more"),
        (7, "x y"),
        (7, "x y"),
    ]
    rows += [(8, "X  Y"), (8, "its own text"), (None, "x y"), (None, "no id")]
    deduped_rows = collect_rows(drop_near_duplicates(documents(spark, rows)), "doc_id")
    assert [(row["doc_id"], row["text"]) for row in deduped_rows] == [
        *rows[:5],
        *rows[6:8],
        rows[9],
        rows[11],
    ]
    assert {row[name] for row in deduped_rows for name in CONFLICTING_COLUMNS} == {
        "mine"
    }


def test_handles_empty_input(spark):
    assert collect_rows(cluster_similar_documents(documents(spark, []))) == []
