"""Tests that feature contributions equal the Shapley values of the saved trees."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from lagcast.config import ForestSettings
from lagcast.operators import explanation
from lagcast.operators.pooled_forest import fit_pooled_forest, read_tree_nodes
from lagcast.plans.forecasts import forecast_explanation_job
from lagcast.plans.training_sets_sql import MODEL_MATRIX
from lagcast.sources.store import TableStore
from tests.compare import collect_rows, run_sql


def test_contributions_match_brute_force_shapley_values(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(explanation, "ROWS_PER_GROUP", 3)
    features = ["a", "b", "c", "constant"]
    features_pdf = pd.DataFrame(
        np.random.default_rng(0).integers(5, size=(80, 4)), columns=features
    ).assign(constant=1)
    train_df = spark.createDataFrame(
        features_pdf.assign(
            day=range(80), target=features_pdf.a * features_pdf.b + features_pdf.c
        )
    )
    fit_pooled_forest(train_df, features, "target", ForestSettings(3, 5)).save(
        str(tmp_path)
    )
    nodes_df = read_tree_nodes(spark, str(tmp_path))
    nodes = {(node["tree"], node["id"]): node for node in collect_rows(nodes_df)}

    def compute_tree_expectation(
        tree: int, node_id: int, known_features: dict
    ) -> float:
        node = nodes[tree, node_id]
        if node["left"] < 0:
            return node["value"]
        if (name := features[node["feature"]]) in known_features:
            return compute_tree_expectation(
                tree,
                node["left" if known_features[name] <= node["threshold"] else "right"],
                known_features,
            )
        children = (node["left"], node["right"])
        return (
            sum(
                nodes[tree, child]["rows"]
                * compute_tree_expectation(tree, child, known_features)
                for child in children
            )
            / node["rows"]
        )

    def compute_forest_expectation(day: int, coalition: tuple) -> float:
        return np.mean(
            [
                compute_tree_expectation(
                    tree, 0, {name: features_pdf[name][day] for name in coalition}
                )
                for tree in range(3)
            ]
        )

    contributions = collect_rows(
        explanation.compute_shapley_contributions(
            nodes_df, features, train_df.where("day < 8"), "day"
        )
    )
    assert len(contributions) == 8 * len(features)
    for row in contributions:
        coalitions = [
            order[: order.index(row["feature"])] for order in permutations(features)
        ]
        marginals = [
            compute_forest_expectation(row["day"], (*coalition, row["feature"]))
            - compute_forest_expectation(row["day"], coalition)
            for coalition in coalitions
        ]
        assert (row["contribution"], row["base_value"]) == pytest.approx(
            (np.mean(marginals), compute_forest_expectation(row["day"], ()))
        )


def test_contributions_and_base_value_sum_to_prediction_and_injected_signal_ranks_high(
    spark, planted_dir, tmp_path
):
    contributions_pdf = pd.DataFrame(
        collect_rows(forecast_explanation_job(spark, planted_dir, str(tmp_path)))
    )
    assert len(contributions_pdf) == 48 * run_sql(
        MODEL_MATRIX, planted_dir
    ).num_rows and contributions_pdf.notna().all(axis=None)
    by_day = contributions_pdf.groupby("transaction_date")
    np.testing.assert_allclose(
        by_day.contribution.sum() + by_day.base_value.first(), by_day.predicted.first()
    )
    ranking_pdf = pd.DataFrame(
        collect_rows(
            TableStore(spark, tmp_path).latest("feature_importance"), "importance_rank"
        )
    )
    train_pdf = contributions_pdf[contributions_pdf.data_split == "train"]
    expected_importance = train_pdf.contribution.abs().groupby(train_pdf.feature).mean()
    np.testing.assert_allclose(
        ranking_pdf.importance, expected_importance[ranking_pdf.feature]
    )
    assert (
        ranking_pdf.importance.is_monotonic_decreasing
        and "mcc_6051_amount" in ranking_pdf.feature[:5].tolist()
    )
