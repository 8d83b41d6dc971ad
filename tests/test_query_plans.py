"""Test the physical plan properties that the queries rely on to scale."""

import re

import pytest

from lagcast.plans import (
    baselines,
    cameras,
    daily,
    delays,
    dimensions,
    history,
    training_sets,
    transactions,
)
from tests.compare import get_executed_plan


@pytest.fixture(autouse=True)
def unabridged_plans(session_setting):
    session_setting("spark.sql.maxMetadataStringLength", "1000")


def scanned_columns(plan: str) -> list[set[str]]:
    """Return the set of columns read by each scan in the plan."""
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "query",
    [
        training_sets.daily_model_table,
        history.known_totals_full_history,
        history.known_lag_transactions,
        transactions.transaction_card_history,
        dimensions.mcc_risk_as_known_monthly,
        delays.corrected_fraud_by_mcc,
    ],
)
def test_payment_features_avoid_cross_joins_and_python_udfs(spark, odd_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow|InPandas",
        get_executed_plan(query(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "query, passes",
    [
        (daily.daily_feature_table, 3),
        (training_sets.daily_model_table, 4),
        (training_sets.repaired_model_table, 4),
    ],
)
def test_daily_tables_limit_scans_of_training_extract(
    spark, odd_dir, monkeypatch, query, passes
):
    dataframe_class, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_spy(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_spy)
    plans.append(get_executed_plan(query(spark, odd_dir)))
    assert len(re.findall("FileScan.*card_tx_train", "\n".join(plans))) == passes
    assert not re.search("CartesianProduct|NestedLoop|Python", "".join(plans))


def test_history_scans_each_extract_once_without_joins(spark, odd_dir):
    plan = get_executed_plan(history.known_history_by_merchant(spark, odd_dir))
    assert (
        len(scanned_columns(plan)),
        plan.count("Exchange hashpartitioning"),
        plan.count("Join"),
    ) == (2, 2, 0)


def test_risk_ranks_use_single_column_pruned_scan(spark, odd_dir):
    assert scanned_columns(
        get_executed_plan(dimensions.mcc_risk_ranks(spark, odd_dir))
    ) == [{"mcc", "fraud_sp"}]
    assert (
        scanned_columns(
            get_executed_plan(daily.daily_risk_exposure(spark, odd_dir))
        ).count({"mcc", "fraud_sp"})
        == 1
    )


def test_filters_are_pushed_down(spark, odd_dir):
    assert "GreaterThan(fraud_sp,0)" in get_executed_plan(
        delays.labelling_curve(spark, odd_dir)
    )
    assert "LessThan(transaction_datetime," in get_executed_plan(
        baselines.baseline_forecast_series(spark, odd_dir)
    )
    assert "In(new_card_status, [06,09])" in get_executed_plan(
        daily.daily_card_cancellations(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        transactions.transaction_risk_features,
        transactions.transaction_merchant_features,
    ],
)
def test_small_dimension_joins_do_not_shuffle_payments(spark, odd_dir, query):
    assert "Exchange hashpartitioning" not in get_executed_plan(query(spark, odd_dir))


def test_throttle_scans_frames_once(spark, odd_dir):
    assert (
        len(
            scanned_columns(get_executed_plan(cameras.throttled_frames(spark, odd_dir)))
        )
        == 1
    )
