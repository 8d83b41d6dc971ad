"""End-to-end tests that each pipeline stage's output feeds the next. The toxic sample text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.compare import collect_column, collect_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    make_document_table,
    random_text,
)


def run(spark, data_dir, rows: list[tuple]) -> dict[str, list[dict]]:
    table = make_document_table(rows).append_column(
        "score", pa.array([1.0] * len(rows), pa.float64())
    )
    pq.write_table(table, data_dir / "documents.parquet")
    pq.write_table(LABELS_SCHEMA.empty_table(), data_dir / "labels.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return {
        name: collect_rows(spark.read.parquet(f"{data_dir}/out/{name}"), "doc_id")
        for name, _ in corpus_pipeline.STAGES
    }


def test_removes_toxic_and_duplicate_content_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (
            doc_id,
            "\n".join(random_text(rng, 30) for _ in range(4)),
            ["a", "b", None][doc_id % 3],
        )
        for doc_id in range(30)
    ]
    unique_line = random_text(rng, 40)
    dirty_rows = [
        (100, "You are a worthless idiot. I will hurt you."),
        (101, clean_rows[0][1]),
        (102, f"{clean_rows[1][1]}\n{unique_line}"),
        (103, clean_rows[2][1].replace("\n", " ") + " end"),
        (104, None),
        (105, ""),
        *[(106, random_text(rng, 3000))] * 2,
        (None, random_text(rng, 20)),
    ]
    stages = run(spark, tmp_path, clean_rows + dirty_rows)
    ids = {name: [row["doc_id"] for row in rows] for name, rows in stages.items()}

    assert all(
        list(stages[name][0]) == DOCUMENTS_SCHEMA.names for name in list(stages)[:-1]
    )
    assert ids["toxicity"] == [*range(30), 101, 102, 103, 104, 105, 106, 106, None]
    assert ids["line_dedup"] == [*range(30), 102, 103, 104, 105, 106, 106, None]
    assert ids["near_duplicates"] == [*range(30), 102, 104, 105, 106, 106, None]
    deduped_rows = stages["near_duplicates"]
    assert [row["text"] for row in deduped_rows[:31]] == [
        *(text for _, text, _ in clean_rows),
        unique_line,
    ]
    assert deduped_rows[30]["n_chars"] == len(unique_line)
    assert (
        all(row in deduped_rows for row in stages["mixing"])
        and max(Counter(ids["mixing"]).values()) > 1
    )
    assert Counter(
        row["doc_id"] for row in stages["packing"] if row["piece"] == 0
    ) == Counter(ids["mixing"])


def test_packing_preserves_curriculum_order(spark, tmp_path):
    # Each text plus its end token fills exactly one sequence.
    docs = spark.createDataFrame(
        make_document_table(
            (doc_id, " a" * 1023, "abc"[doc_id % 3]) for doc_id in range(60)
        )
    )
    mixed_df = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    mixed_df.write.parquet(f"{tmp_path}/mix")
    packed_df = corpus_pipeline.pack_sequences(
        spark, spark.read.parquet(f"{tmp_path}/mix"), str(tmp_path)
    )
    assert collect_column(packed_df, "doc_id", "sequence_id") == collect_column(
        mixed_df, "doc_id"
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert not any(run(spark, tmp_path, []).values())
