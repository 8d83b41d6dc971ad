"""Test that task count, not task size, grows with the input. All cards and merchants are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from lagcast import session
from lagcast.operators import daily, history
from tests.compare import (
    collect_column,
    get_executed_plan,
    collect_rows,
    count_shuffled_rows,
)
from tests.tables import january, make_labelled_payments, make_payment


@pytest.fixture(params=[2, 4])
def tasks(spark, monkeypatch, request) -> int:
    monkeypatch.setattr(session, "GROUPED_ROWS_PER_TASK", 6)
    return request.param * spark.sparkContext.defaultParallelism


@pytest.fixture
def payments(spark, tasks):
    """Return one task's worth of payments for each of ``tasks`` merchants, one of which has a null name."""
    rows = [
        make_payment(
            january(day),
            "10",
            1,
            january(day),
            merchant_name=f"shop {merchant}" if merchant else None,
            pan_encrypted=card,
        )
        for merchant in range(tasks)
        for day in (1, 2)
        for card in ("card", "card", None)
    ]
    return make_labelled_payments(spark, *rows)


def shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each hash shuffle, starting from the input.

    Also assert that no aggregation runs before the first exchange.
    """
    plan = get_executed_plan(df)
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    return [
        int(n_partitions)
        for n_partitions in reversed(
            re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
        )
    ]


def test_merchant_daily_features_use_one_shuffle_that_scales_with_input(
    payments, tasks
):
    daily_features = daily.build_merchant_daily_features(payments)
    assert shuffle_partition_counts(daily_features) == [
        tasks
    ] and "Expand" not in get_executed_plan(daily_features)
    counts = collect_rows(
        daily_features.select("unique_merchants", "unique_cards", "total_tx"),
        "unique_merchants",
    )
    assert [tuple(row.values()) for row in counts] == [(0, 1, 3)] * 2 + [
        (1, 1, 3)
    ] * 2 * (tasks - 1)


def test_keyed_history_shuffle_partitions_scale_with_input(payments, tasks):
    merchant_history = history.known_history(payments, [7], [1], by=["merchant_name"])
    assert shuffle_partition_counts(merchant_history) == [tasks, tasks]
    assert (
        collect_column(merchant_history, "lag_1", "target_day")
        == [None] * tasks + [30] * tasks
    )


def test_distinct_count_shuffle_partitions_scale_with_input(payments, tasks):
    counts = daily.count_distinct_by_day(payments, *daily.distinct_keys())
    assert shuffle_partition_counts(counts)[0] == tasks
    expected = [(january(day), 1, tasks - 1, 1, 2 * tasks) for day in (1, 2)]
    assert [
        tuple(row.values()) for row in collect_rows(counts, "transaction_date")
    ] == expected


@pytest.mark.parametrize("prefix", ["card", "token_"])
def test_payments_are_shuffled_once_by_pair_and_once_by_merchant(spark, tasks, prefix):
    rows = [
        make_payment(
            january(1), pan_encrypted=f"{prefix}{n}", merchant_name=f"shop {n}"
        )
        for n in range(6 * tasks)
    ]
    payments = make_labelled_payments(spark, *rows)
    counts = daily.count_distinct_by_day(payments, *daily.distinct_keys())
    max_mcc_rows = payments.rdd.getNumPartitions()
    assert count_shuffled_rows(counts, "string") <= 2 * len(rows) + max_mcc_rows
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*(?:stem|value)#\d+, (\d+)\)",
        get_executed_plan(counts),
    )
    assert partition_counts == [str(tasks)] * 2


@pytest.mark.parametrize("card, shop", [("placeholder", "shop "), (None, "market_")])
def test_pairs_with_common_prefix_do_not_skew_partitions(
    spark, monkeypatch, card, shop
):
    n_pairs, n_tasks = 60_000, 8
    payments = spark.range(n_pairs).select(
        F.lit(january(1)).alias("transaction_date"),
        F.lit(card).cast("string").alias("pan_encrypted"),
        F.concat(F.lit(shop), "id").alias("merchant_name"),
        F.lit("5411").alias("mcc"),
    )
    original_repartition = type(payments).repartition
    shuffled_dfs = []

    def repartition_spy(df, *args):
        shuffled_dfs.append(original_repartition(df, *args))
        return shuffled_dfs[-1]

    monkeypatch.setattr(type(payments), "repartition", repartition_spy)
    monkeypatch.setattr(daily, "grouping_tasks", lambda df: n_tasks)
    counts = daily.count_distinct_by_day(payments, *daily.distinct_keys())
    assert [tuple(row) for row in counts.collect()] == [
        (january(1), int(card is not None), n_pairs, 1, n_pairs)
    ]
    partition_sizes = [
        df.withColumn("task", F.spark_partition_id()).distinct().groupBy("task").count()
        for df in shuffled_dfs
    ]
    assert (
        max(
            partition["count"]
            for sizes_df in partition_sizes
            for partition in sizes_df.collect()
        )
        < 2 * n_pairs / n_tasks
    )


def test_cards_and_pairs_are_not_aggregated_before_shuffle(payments, tasks):
    assert shuffle_partition_counts(
        daily.count_distinct_by_day(payments, "unique_cards", daily.PAIRS)
    )[:-1] == [tasks]
