"""Test mutual information estimates against a brute-force reference and analytical values."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lagcast.config import SERIES_FEATURES
from lagcast.kernels.neighbours import (
    estimate_mutual_information,
    kth_neighbour_distance,
)
from lagcast.plans.daily_sql import DAILY_MEASURES_BY_MCC
from lagcast.plans.inputs_sql import TRAINING_PERIOD
from lagcast.plans.training_sets import feature_ranking_job, mutual_information_by_mcc
from lagcast.plans.training_sets_sql import DAILY_MODEL_TABLE
from lagcast.sources.store import TableStore
from tests import brute_force
from tests.compare import collect_column, collect_rows, run_sql


def training_days(sql: str, input_dir: str) -> list[dict]:
    return run_sql(
        f"SELECT * FROM ({sql}) WHERE transaction_date {TRAINING_PERIOD}", input_dir
    ).to_pylist()


def expected_score(daily_rows: list[dict], feature: str, n_seeds: int) -> float:
    x, y = (
        [row[name] or 0 for row in daily_rows]
        for name in (feature, "fraud_amount_accepted")
    )
    return np.mean(
        [brute_force.mutual_information(x, y, 100 + seed) for seed in range(n_seeds)]
    )


def is_in_rank_order(scores: list[dict]) -> bool:
    ranks = [
        row["score_rank"]
        for row in sorted(scores, key=lambda row: (-row["mi_score"], row["feature"]))
    ]
    return ranks == list(range(1, len(scores) + 1))


@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(-1000, 1000)), min_size=4, max_size=120
    )
)
def test_kth_neighbour_distance_matches_brute_force(points):
    x, y = np.array(points).T
    pairwise_distances = np.maximum(np.abs(x[:, None] - x), np.abs(y[:, None] - y))
    assert (
        kth_neighbour_distance(x, y, 3).tolist()
        == np.sort(pairwise_distances, axis=1)[:, 3].tolist()
    )


@pytest.mark.parametrize("size", [4, 5, 60, 580])
def test_estimate_matches_brute_force_without_ties(size):
    x, noise = np.random.default_rng(size).lognormal(size=(2, size))
    assert estimate_mutual_information(x, x + noise, 3, 1) == pytest.approx(
        brute_force.mutual_information(x, x + noise)
    )


@pytest.mark.parametrize("correlation", [0.0, 0.6, 0.95])
def test_estimate_matches_analytical_value_for_bivariate_normal(correlation):
    x, y = (
        np.random.default_rng(0)
        .multivariate_normal([0, 0], [[1, correlation], [correlation, 1]], 5000)
        .T
    )
    assert estimate_mutual_information(x, y, 3, 1) == pytest.approx(
        -np.log(1 - correlation**2) / 2, abs=0.04
    )


def test_constant_and_short_series_score_zero():
    assert estimate_mutual_information(np.full(50, 0.1), np.arange(50.0), 3, 1) == 0
    assert estimate_mutual_information(np.arange(3.0), np.arange(3.0), 3, 1) == 0


def test_estimate_is_independent_of_row_order():
    rng = np.random.default_rng(1)
    x = rng.poisson(2, 200).astype(float)
    y = rng.poisson(x).astype(float)
    permutation = rng.permutation(200)
    assert (
        estimate_mutual_information(x, y, 3, 2)
        == estimate_mutual_information(x[permutation], y[permutation], 3, 2)
        > 0
    )


@pytest.mark.parametrize("tables", ["data_dir", "planted_dir"])
def test_daily_feature_ranking_matches_brute_force(spark, request, tables, tmp_path):
    input_dir = request.getfixturevalue(tables)
    ranking = collect_rows(
        feature_ranking_job(spark, input_dir, str(tmp_path)), "score_rank"
    )
    daily_rows = training_days(DAILY_MODEL_TABLE, input_dir)

    assert len(ranking) == 59 and is_in_rank_order(ranking)
    for row in ranking:
        assert row["mi_score"] == pytest.approx(
            expected_score(daily_rows, row["feature"], 12), abs=0.04
        ), row["feature"]
    assert [row["is_top"] for row in ranking] == [True] * 15 + [False] * 44
    top_features = TableStore(spark, tmp_path).latest("top_features")
    assert collect_column(top_features, "feature", "score_rank") == [
        row["feature"] for row in ranking[:15]
    ]


def test_feature_ranking_by_mcc_matches_brute_force(spark, odd_dir):
    series_by_mcc = defaultdict(list)
    scores_by_mcc = defaultdict(list)
    for daily_row in training_days(DAILY_MEASURES_BY_MCC, odd_dir):
        series_by_mcc[daily_row["mcc"]].append(daily_row)
    for row in collect_rows(mutual_information_by_mcc(spark, odd_dir)):
        scores_by_mcc[row["mcc"]].append(row)

    assert scores_by_mcc.keys() == series_by_mcc.keys()
    for mcc, daily_rows in series_by_mcc.items():
        assert {row["feature"] for row in scores_by_mcc[mcc]} == set(
            SERIES_FEATURES
        ) and is_in_rank_order(scores_by_mcc[mcc])
        for row in scores_by_mcc[mcc]:
            assert row["day_count"] == len(daily_rows)
            tolerance = 2 / len(daily_rows) ** 0.5 if len(daily_rows) > 3 else 0
            assert row["mi_score"] == pytest.approx(
                expected_score(daily_rows, row["feature"], 20), abs=tolerance
            )
