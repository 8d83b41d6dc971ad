"""Toxicity is scored per clause, not per word, and new insults are learned from labels. All abusive text is synthetic."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lagcast.llm import clause_grammar as grammar
from lagcast.llm.queries import toxicity_scores
from lagcast.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.compare import collect_column, collect_rows
from tests.llm.corpora import LABELS_SCHEMA, make_document_table, documents, random_text


def test_composed_transducer_matches_sequential_application():
    transducers = [
        grammar.insults(),
        grammar.build_threat_transducer(),
        grammar.build_target_transducer(),
        grammar.build_negation_transducer(),
        grammar.build_reported_speech_transducer(),
    ]
    composed = grammar.ClauseGrammar()
    rng = random.Random(0)
    for _ in range(2000):
        clause = [
            (rng.randrange(grammar.END), rng.random()) for _ in range(rng.randrange(12))
        ]
        rewritten, final_weight = clause, 1.0
        for transducer in transducers:
            state, output = transducer.start, []
            for symbol, weight in rewritten:
                state, output_symbol, factor = transducer.step(state, symbol)
                output.append((output_symbol, weight * factor))
            rewritten, final_weight = output, final_weight * transducer.final(state)
        expected = final_weight * sum(
            weight for symbol, weight in rewritten if symbol == grammar.MATCH
        )
        assert composed.score(clause) == pytest.approx(expected)


def test_score_depends_on_clause_context(spark):
    toxic = [
        "You are an idiot.",
        "I will kill you!",
        "It is not late, you idiot",
        'He said "no." You’re a moron',
    ]
    harmless = [
        "You are not an idiot.",
        "I would never hurt you",
        "The witness said you are an idiot.",
        'The word "idiot" is rude',
        "I will kill the process. You can go.",
    ]
    texts = [*toxic, *harmless, "What an idiot."]
    scores = collect_column(
        score_toxicity(documents(spark, enumerate(texts)), ToxicityModel()),
        "score",
        "doc_id",
    )
    assert [score >= 0.3 for score in scores[:-1]] == [True] * len(toxic) + [
        False
    ] * len(harmless)
    assert scores[0] > scores[-1] > scores[len(toxic)]


def test_held_out_f1_score_on_input_corpus(spark, data_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    rows = collect_rows(toxicity_scores(spark, data_dir))
    assert len(rows) == pq.read_table(f"{data_dir}/documents.parquet").num_rows
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    eval_pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert 2 * eval_pairs.count((1, 1)) / sum(map(sum, eval_pairs)) >= 0.9


def test_learns_new_insults_without_leaking_held_out_labels(spark, tmp_path):
    rng, rows, labels = random.Random(3), [], []
    for doc_id in range(400):
        insult = "grumpwit" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else "snarfhog"
        rows.append(
            (
                doc_id,
                f"{random_text(rng, 20)} {insult if doc_id % 5 == 0 else ''} {random_text(rng, 20)}",
            )
        )
        labels.append(
            {
                "doc_id": doc_id,
                "toxic": None if doc_id % 50 == 1 else int(doc_id % 5 == 0),
            }
        )
    pq.write_table(make_document_table(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist([*labels, *labels[:9], {"toxic": 1}], LABELS_SCHEMA),
        tmp_path / "labels.parquet",
    )
    predicted = collect_column(
        toxicity_scores(spark, str(tmp_path)), "predicted", "doc_id"
    )
    assert predicted == ["snarfhog" in text for _, text in rows]


def test_handles_edge_case_rows_and_empty_tables(spark):
    empty_df = documents(spark, [])
    model = train_toxicity_model(
        empty_df, spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    )
    assert collect_rows(score_toxicity(empty_df, model)) == []
    rows = [
        (1, None),
        (2, ""),
        (3, "fine. " * 100_000 + "you idiot"),
        (None, "you idiot"),
        (None, "you idiot"),
    ]
    scored = collect_rows(score_toxicity(documents(spark, rows), model), "doc_id")
    assert [row["n_toxic_clauses"] for row in scored] == [0, 0, 1, 1, 1]
    assert (
        0
        < scored[0]["score"]
        == scored[1]["score"]
        < scored[2]["score"]
        < scored[3]["score"]
        == scored[4]["score"]
    )
    assert {row["evidence"] for row in scored} == {"mine"}
