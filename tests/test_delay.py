"""Tests for fitting the label delay curve and correcting recent totals for label delay."""

from datetime import timedelta

import pytest

from lagcast.operators.delay import correct_for_delay, fit_delay_curve
from tests.compare import collect_rows
from tests.tables import january, make_labelled_payments, make_payment

AS_OF = january(20)


def curve_of(spark, delays: list):
    payment_date = january(5)
    fraud_payments = [
        make_payment(
            payment_date,
            fraud=1,
            labelled=None if days is None else payment_date + timedelta(days),
        )
        for days in delays
    ]
    return fit_delay_curve(
        make_labelled_payments(
            spark,
            *fraud_payments,
            make_payment(payment_date, fraud=0, labelled=january(9))
        )
    )


def compute_corrections(spark, curve, ages: list[int], match: str) -> list[tuple]:
    rows = [(AS_OF - timedelta(age), 80.0) for age in ages]
    daily_df = spark.createDataFrame(
        rows, "transaction_date date, fraud_amount_accepted double"
    )
    corrected_rows = collect_rows(
        correct_for_delay(daily_df, curve, AS_OF, match), "transaction_date"
    )
    return [tuple(row.values())[2:] for row in reversed(corrected_rows)]


def test_null_and_negative_delays_count_as_immediately_labelled(spark):
    curve = collect_rows(curve_of(spark, [None, -1, 0, 2, 5]))
    assert {point["delay_days"]: point["pct_labelled"] for point in curve} == {
        0: 60,
        2: 80,
        5: 100,
    }


@pytest.mark.parametrize(
    "match, in_the_gap", [("exact", (3, None, None)), ("asof", (3, 0.8, 100))]
)
def test_curve_gaps_are_filled_only_with_as_of_match(spark, match, in_the_gap):
    curve = curve_of(spark, [None, -1, 0, 2, 5])
    assert compute_corrections(spark, curve, [-1, 2, 3, 9], match) == [
        (-1, None, None),
        (2, 0.8, 100),
        in_the_gap,
        (5, 1, 80),
    ]


def test_empty_curve_leaves_ages_uncapped_and_factors_null(spark):
    assert compute_corrections(spark, curve_of(spark, [None, -2]), [0, 9], "exact") == [
        (0, None, None),
        (9, None, None),
    ]
