"""Tests that per-source targets respect mixture weights and caps, and that training order follows the schedules."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from lagcast.llm.mixing import (
    assign_schedules_round_robin,
    plan_mix,
    build_training_order,
)
from lagcast.llm.queries import curriculum_mix
from tests.compare import collect_column, collect_rows
from tests.llm.brute_force import WORD_PATTERN
from tests.llm.corpora import documents

SCHEDULES_SCHEMA = "source string, weights array<double>"


def compute_capped_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_mixture(rows: list[dict], texts: dict) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        assert (
            row["size"] == len(WORD_PATTERN.findall(texts[row["doc_id"]] or ""))
            and row["taken"] <= 3 * row["size"]
        )
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_capped_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


def test_sample_corpus_mix_is_valid_and_independent_of_partitioning(
    spark, data_dir, session_setting
):
    input_rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    rows = collect_rows(curriculum_mix(spark, data_dir))
    assert len(rows) == len(input_rows)
    assert_valid_mixture(rows, {row["doc_id"]: row["text"] for row in input_rows})
    session_setting("spark.sql.shuffle.partitions", "3")
    assert collect_rows(curriculum_mix(spark, data_dir)) == rows


def test_applies_caps_iteratively_and_includes_edge_case_rows(spark):
    rows = [(doc_id, "w " * 10, "big") for doc_id in range(100)] + [
        (100, "w " * 100_000, "Long")
    ]
    rows += [(101, "one\ttwo\x0bthree still", None)] * 2 + [
        (None, "w " * 9000, "é"),
        (103, "w " * 40, "😀"),
    ]
    rows += [(104, None, "￿"), (105, "", "")]
    docs = documents(spark, rows)
    plan_rows = collect_rows(plan_mix(docs, assign_schedules_round_robin(docs)))
    assert len(plan_rows) == len(rows) and {row["lane"] for row in plan_rows} == {
        "mine"
    }
    mixture_rows = [
        row | {"taken": row["size"] * len(row["positions"])} for row in plan_rows
    ]
    assert_valid_mixture(mixture_rows, {doc_id: text for doc_id, text, _ in rows})


def test_source_proportions_follow_schedules_during_training(spark):
    weights = {"rising": [0.0, 2.0], "steady": [1.0], "paused": [4.0, 0.0, 0.0, 2.0]}
    docs = documents(
        spark,
        [
            (doc_id, "w w", [*weights, "unscheduled"][doc_id % 4])
            for doc_id in range(4000)
        ],
    )
    training_rows = collect_rows(
        build_training_order(
            plan_mix(
                docs,
                spark.createDataFrame(weights.items(), SCHEDULES_SCHEMA),
                share=1.5,
            )
        )
    )
    positions = [row["position"] for row in training_rows]
    assert positions == sorted(positions) and 0 < positions[0] and positions[-1] <= 1
    assert set(Counter(row["doc_id"] for row in training_rows).values()) == {2}
    for progress in (0.1, 0.3, 0.6, 0.8, 1.0):
        source_counts = Counter(
            row["source"] for row in training_rows if row["position"] <= progress
        )
        times = np.linspace(0, progress, 2001)
        for source, knots in weights.items():
            cumulative_weight = np.trapezoid(
                np.interp(times, np.linspace(0, 1, len(knots)), knots), times
            )
            assert source_counts[source] == pytest.approx(
                2000 * cumulative_weight, abs=1
            )


def test_handles_empty_input_and_blank_documents(spark):
    for rows in ([], [(1, None), (2, " ")]):
        docs = documents(spark, rows)
        assert collect_column(
            plan_mix(docs, assign_schedules_round_robin(docs)), "positions"
        ) == [[]] * len(rows)


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="not negative"):
        plan_mix(
            documents(spark, [(1, "w")]),
            spark.createDataFrame([("web", [1.0, -1.0])], SCHEDULES_SCHEMA),
        )
