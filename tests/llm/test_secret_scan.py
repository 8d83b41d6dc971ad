"""Rules match the reference, and the Markov models distinguish keys from identifiers. All credentials are synthetic."""

import hashlib
import random
import re
import string

import pytest

from lagcast.llm.queries import read_table, secret_spans
from lagcast.llm.secret_scan import (
    RANDOM,
    samples_from_corpus,
    scan_secrets,
    train_secret_model,
)
from tests.compare import get_executed_plan, collect_rows
from tests.llm.brute_force import SECRET_RULES, find_rule_spans
from tests.llm.corpora import documents, read_input_texts


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train_secret_model(
        samples_from_corpus(read_table(spark, data_dir, "documents"))
    )


def find_secret_spans_by_rule(text: str | None) -> list[tuple]:
    return sorted(find_rule_spans(text, SECRET_RULES), key=lambda span: span[1])


def scan_secret_spans(spark, model, texts: list) -> list[list[tuple]]:
    scanned_df = scan_secrets(documents(spark, enumerate(texts)), model)
    return [
        [tuple(span.values()) for span in row["spans"]]
        for row in collect_rows(scanned_df, "doc_id")
    ]


def test_input_corpus_scan_matches_reference_without_python_udfs_or_shuffle(
    spark, data_dir
):
    result_df = secret_spans(spark, data_dir)
    texts = read_input_texts(data_dir)
    rows = collect_rows(result_df, "doc_id")
    assert [row["doc_id"] for row in rows] == sorted(texts)
    for row in rows:
        expected = find_secret_spans_by_rule(texts[row["doc_id"]])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected)
            for kind in SECRET_RULES
        )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))


def test_rules_handle_edge_case_and_very_long_texts(spark, model):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCDEF12",
        "0123456789abcdef",
        "😀",
        " ",
        "\n",
        "ſ",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=token = abcdefgh",
        "f" * 300_000,
        "é secret=abcdefgh " * 5000,
        "token" + " " * 200_000,
    ]
    actual = scan_secret_spans(spark, model, texts)
    assert [[span for span in spans if span[0] != RANDOM] for spans in actual] == [
        find_secret_spans_by_rule(text) for text in texts
    ]


def test_detects_unseen_keys_and_ignores_ordinary_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789abcdef",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=28))
        for alphabet in alphabets
        for _ in range(60)
    ]
    identifiers = [
        "internationalization",
        "getElementsByTagName",
        "DEFAULT_CONNECTION_TIMEOUT",
        "src/main/resources/templates",
        "quarterly_report_2024",
        "AbstractSingletonProxyFactory",
        "state-of-the-art-results",
        "1234567890123456789",
    ]
    actual = scan_secret_spans(
        spark, model, [f"é {token} end" for token in keys + identifiers]
    )
    assert sum(
        spans == [(RANDOM, 2, 30)] for spans in actual[: len(keys)]
    ) >= 0.95 * len(keys)
    assert actual[len(keys) :] == [[]] * len(identifiers)


def test_model_learns_from_custom_samples(spark):
    samples = [
        ("zqzqzqzq", True),
        ("abababab", False),
        (None, True),
        ("zz", None),
        ("", False),
    ] * 20
    custom_model = train_secret_model(
        spark.createDataFrame(samples, "token string, is_secret boolean")
    )
    assert scan_secret_spans(spark, custom_model, ["zq" * 10, "ab" * 10]) == [
        [(RANDOM, 0, 20)],
        [],
    ]


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    empty_df = documents(spark, [])
    untrained_model = train_secret_model(samples_from_corpus(empty_df))
    assert collect_rows(scan_secrets(empty_df, untrained_model)) == []
    scanned_df = scan_secrets(
        documents(spark, [(None, "secret=abcdefgh x9Kq2LmZ0pW7vB4nT8")] * 2),
        untrained_model,
    )
    assert [row["spans"] for row in collect_rows(scanned_df)] == [
        [{"kind": "assign", "start": 0, "end": 15}]
    ] * 2
