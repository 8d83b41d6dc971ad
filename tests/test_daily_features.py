"""Tests for merchant size classes, risk ranks, daily aggregates and backfilling, using hand-computed cases."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from lagcast.config import FeatureSettings, WatchlistEntry
from lagcast.operators.daily import (
    PAIRS,
    aggregate_core_measures,
    count_distinct_by_day,
    distinct_measures,
    aggregate_by_day,
)
from lagcast.operators.merchants import profile_merchants, with_merchant_features
from lagcast.operators.risk import with_high_risk_flag, with_risk_rank
from lagcast.operators.series import backfill
from lagcast.plans.daily import daily_feature_table
from lagcast.plans.transactions import transaction_risk_features
from tests.compare import collect_column, collect_rows
from tests.tables import (
    january,
    make_labelled_payments,
    make_payment,
    make_status_change,
    write_tables,
)


@pytest.mark.parametrize(
    "counts, small",
    [([1, 1, 1, 9], [1, 1, 1, 0]), ([4], [1]), ([1, 2] + [3] * 19, [1, 1] + [0] * 19)],
)
def test_merchants_with_equal_counts_share_size_class(spark, counts, small):
    rows = [
        make_payment(january(1), merchant_name=f"shop {n:02d}")
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    assert (
        collect_column(
            profile_merchants(make_labelled_payments(spark, *rows), 0.05),
            "small_merchant",
            "merchant_name",
        )
        == small
    )


def test_null_merchant_has_first_seen_date_but_no_size_class(spark):
    rows = [
        make_payment(january(day), merchant_name=None, id=n)
        for n, day in enumerate((2, 2, 5))
    ]
    features = collect_rows(
        with_merchant_features(make_labelled_payments(spark, *rows), 0.05), "id"
    )
    assert [
        (row["first_seen_date"].day, row["is_new_merchant"], row["big_merchant"])
        for row in features
    ] == [
        (2, 1, None),
        (2, 1, None),
        (2, 0, None),
    ]


def test_risk_ranks_are_dense_and_threshold_is_an_observed_rate(spark):
    rates_df = spark.createDataFrame(
        [(rate,) for rate in (0.0, 0.0, 2.5, 10.0)], "fraud_rate double"
    )
    ranked_rows = collect_rows(
        with_high_risk_flag(with_risk_rank(rates_df, quantile=0.75)), "fraud_rate"
    )
    assert [tuple(row.values())[1:] for row in ranked_rows] == [
        (1, 2.5, 0),
        (1, 2.5, 0),
        (2, 2.5, 1),
        (3, 2.5, 1),
    ]


def test_threshold_position_avoids_floating_point_error(spark):
    rates_df = spark.range(1, 101).selectExpr("double(id) AS fraud_rate")
    assert 0.55 * 100 > 55
    assert set(
        collect_column(with_risk_rank(rates_df, quantile=0.55), "rate_threshold")
    ) == {55}


def test_risk_features_use_only_training_labels(spark, tmp_path):
    train = [
        make_payment(january(1), fraud=1, mcc="1111", id=1),
        make_payment(january(1), mcc="2222", id=2),
    ]
    oos = [
        make_payment("2025-01-01", fraud=1, mcc=mcc, id=3 + n)
        for n, mcc in enumerate(["2222", "3333", None])
    ]
    folder = write_tables(tmp_path, card_tx_train=train, card_tx_oos=oos)
    features = collect_rows(transaction_risk_features(spark, folder), "id")
    assert [tuple(row.values())[2:] for row in features] == [
        (2, 20, 1),
        (1, 10, 0),
        (1, 10, 0),
        *[(None, None, 0)] * 2,
    ]


def test_codes_watchlists_and_counting_rules_are_configurable(spark, tmp_path):
    payments = [
        make_payment(
            january(1),
            "5",
            1,
            authorisation_response_cde="51",
            response_status_cde="OK",
            mcc="1234",
        ),
        make_payment(january(1), "7", merchant_name="The Corner SHOP"),
        make_payment(january(1), "9", authorisation_response_cde=None),
        make_payment(january(2), "1"),
    ]
    folder = write_tables(
        tmp_path,
        card_tx_train=payments,
        card_status_train=[make_status_change(january(1), "X")] * 2,
    )
    settings = FeatureSettings(
        accepted_status="OK",
        cancellation_statuses=("X",),
        decline_codes=(("no_funds", 51),),
        counted_categories=(),
        summed_categories=("1234",),
        name_watches=(WatchlistEntry("corner", "corner shop"),),
        small_merchant_cutoff=1.0,
        count_declines="matches",
        cancellations_per="day",
    )
    daily_rows = collect_rows(
        daily_feature_table(spark, folder, settings), "transaction_date"
    )
    expected = {
        "fraud_amount_accepted": [5, 0],
        "total_cancellations": [2, 0],
        "no_funds": [1, 0],
        "mcc_1234_amount": [5, 0],
        "corner_amount": [7, 0],
        "small_merchant_amount": [21, 1],
    }
    assert {name: [row[name] for row in daily_rows] for name in expected} == expected
    assert not {"invalid_pin", "mcc_6051_count", "resale_amount"} & set(daily_rows[0])


@pytest.mark.parametrize(
    "names",
    [
        ["unique_cards", "unique_merchants", "mcc_distinct_counts", PAIRS],
        [PAIRS, "unique_cards"],
        [PAIRS],
    ],
)
def test_distinct_counts_handle_nulls_duplicates_and_composite_key_collisions(
    spark, names
):
    # Synthetic names; the last one is deliberately invalid UTF-8.
    key_values = [
        None,
        b"",
        b"_",
        b"a",
        b"A",
        b"a ",
        b"b",
        b"c",
        b"a_b",
        b"b_c",
        b"a_",
        b"_b",
        "é".encode(),
        b"a\xf0",
    ]
    pairs = list(product(key_values, key_values))
    rows = [
        (day, card, merchant, card)
        for day in (None, -1, -1)
        for card, merchant in pairs
    ]
    rows += [(day, card, merchant, None) for day, (card, merchant) in enumerate(pairs)]
    raw_df = spark.createDataFrame(
        rows, "day int, pan_encrypted binary, merchant_name binary, mcc binary"
    )
    date_col = F.date_from_unix_date("day").alias("transaction_date")
    payments_df = raw_df.select(
        date_col, *(F.col(name).cast("string") for name in raw_df.columns[1:])
    )
    actual_df = count_distinct_by_day(payments_df, *names)
    expected_df = aggregate_by_day(payments_df, distinct_measures(*names))
    assert actual_df.schema == expected_df.schema
    assert collect_rows(actual_df, "transaction_date") == collect_rows(
        expected_df, "transaction_date"
    )
    assert collect_rows(count_distinct_by_day(payments_df.limit(0), *names)) == []


@pytest.mark.parametrize("crowd", [0, 12])
def test_distinct_counts_are_independent_of_hot_key_threshold(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr("lagcast.operators.daily.PAIRS_PER_PROBE", 1)
    monkeypatch.setattr("lagcast.operators.daily.CROWDED_STEM_ROWS", crowd)
    # Synthetic names.
    key_values = [None, "", "_", "a", "b", "c", "a_b", "b_c", "a_b_c"]
    rows = [
        (day, *pair, pair[0])
        for day in (None, january(1), january(1))
        for pair in product(key_values, key_values)
    ]
    schema = (
        "transaction_date date, pan_encrypted string, merchant_name string, mcc string"
    )
    payments_df = spark.createDataFrame(rows, schema)
    names = ["unique_cards", "unique_merchants", "mcc_distinct_counts", PAIRS]
    actual_df = count_distinct_by_day(payments_df, *names)
    expected_df = aggregate_by_day(payments_df, distinct_measures(*names))
    assert collect_rows(actual_df, "transaction_date") == collect_rows(
        expected_df, "transaction_date"
    )


def test_backfill_does_not_cross_series(spark):
    values = [None, 1, None, 2, None]
    rows = [("a", day, value) for day, value in enumerate(values)] + [("b", 9, 7)]
    filled_df = backfill(
        spark.createDataFrame(rows, "series string, day int, value int"),
        ["value"],
        "day",
        ["series"],
    )
    assert collect_column(filled_df, "value", "day") == [1, 1, 2, 2, None, 7]
