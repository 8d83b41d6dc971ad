"""PII rules match the reference, and bootstrapped patterns find more spans. All addresses and numbers are synthetic."""

import hashlib
import random

import pytest

from lagcast.llm.personal_data import IDENTIFIER, find_personal_data
from lagcast.llm.queries import personal_data_spans
from tests.compare import collect_column, collect_rows
from tests.llm.brute_force import PII_RULES, find_rule_spans
from tests.llm.corpora import documents, read_input_texts


def discovered(result, texts: list) -> set[str]:
    spans = [
        (row["doc_id"], span)
        for row in collect_rows(result.spans)
        for span in row["spans"]
    ]
    return {
        texts[doc_id][span["start"] : span["end"]]
        for doc_id, span in spans
        if span["kind"] == IDENTIFIER
    }


def test_pii_spans_match_reference_on_input_corpus(spark, data_dir):
    texts = read_input_texts(data_dir)
    rows = collect_rows(personal_data_spans(spark, data_dir), "doc_id")
    assert [row["doc_id"] for row in rows] == sorted(texts)
    for row in rows:
        expected = find_rule_spans(texts[row["doc_id"]], PII_RULES)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert row["spans"].startswith(serialized)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected)
            for kind in PII_RULES
        )
    assert sum(IDENTIFIER in row["spans"] for row in rows) < 0.01 * len(rows)


def test_rules_handle_edge_case_and_very_long_texts(spark):
    rng = random.Random(1)
    parts = [
        "a",
        "@",
        ".",
        "b.c",
        "+",
        "-",
        " ",
        "(",
        "1",
        "255.",
        "256",
        "007.",
        "4111 1111 1111 1111",
        "55512",
        "😀",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1 " * 50_000,
        "x@y" + ".z" * 50_000,
        "é 1.2.3.4 " * 3000,
        "0" * 30 + "1.2.3.4",
    ]
    expected = [find_rule_spans(text, PII_RULES) for text in texts] + [[], []]
    result = find_personal_data(
        documents(spark, enumerate([*texts, "a" * 300_000 + "1", "7" * 300_000])),
        iterations=1,
    )
    spans = collect_column(result.spans, "spans", "doc_id")
    assert [
        [tuple(span.values()) for span in doc_spans if span["kind"] != IDENTIFIER]
        for doc_spans in spans
    ] == expected


@pytest.mark.parametrize("iterations", [1, 2])
def test_bootstrapping_expands_one_hop_per_iteration(spark, iterations):
    handles = [f"@surfer_{n}" for n in range(9)]
    texts = [f"Reach me at user{n}@mail.example" for n in range(80)]
    texts += [f"Reach me at {value}" for value in [*handles, "(020) 555-0199"]]
    texts += [f"My handle is {handle}" for handle in [*handles, "@second_hand"]]
    texts += [f"See part number X{n}00000" for n in range(20)] + [
        f"See part number 10.0.0.{n}" for n in range(4)
    ]
    result = find_personal_data(
        documents(spark, enumerate(texts)), iterations=iterations
    )
    assert discovered(result, texts) == {
        *handles,
        "(020) 555-0199",
        *["@second_hand"][: iterations - 1],
    }
    assert "reach me at _" in collect_column(result.patterns, "pattern")


def test_custom_seeds_add_pattern_support_but_duplicates_do_not(spark):
    texts = [f"Badge no. EMP-{n}000" for n in range(6)] + [
        "Write to one@mail.example",
        "Write to room_101",
    ] * 5
    seeds_df = spark.createDataFrame(
        [(f"EMP-{n}000",) for n in range(5)] + [(None,)], "value string"
    )
    result = find_personal_data(
        documents(spark, enumerate(texts)), seeds_df, iterations=1
    )
    assert discovered(result, texts) == {f"EMP-{n}000" for n in range(6)}


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "1.2.3.4"), (1, "1.2.3.4"), (None, "1.2.3.4")]
    spans = collect_column(
        find_personal_data(documents(spark, rows), iterations=1).spans, "spans"
    )
    assert spans == [[{"kind": "ip", "start": 0, "end": 7}]] * 3
    assert collect_rows(find_personal_data(documents(spark, [])).spans) == []
