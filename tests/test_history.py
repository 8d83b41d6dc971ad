"""Tests that history features are point-in-time correct, using only labels available as of each day."""

from datetime import date

import pytest

from lagcast.operators.history import (
    compute_known_daily_totals,
    known_history,
    with_card_history,
)
from tests.compare import collect_rows
from tests.tables import (
    to_utc_timestamp,
    january,
    make_labelled_payments,
    make_edge_case_tables,
    make_payment,
)

PAYMENTS = [
    make_payment(january(1), "10", 1, january(1)),
    make_payment(january(1), "20", 1, january(3)),
    make_payment(january(2), "99", 0, january(2)),
    make_payment(january(3), "40", 1, None),
    make_payment(january(4), "5", 1, january(4)),
    make_payment(january(8), "7", None, None),
]


def test_rolling_statistics_and_lags_match_hand_computed_values(spark):
    history = collect_rows(
        known_history(
            make_labelled_payments(spark, *PAYMENTS), [7], [1, 7], with_final=True
        ),
        "target_day",
    )
    columns = {name: [row[name] for row in history] for name in history[0]}
    assert columns == {
        "target_day": [january(day) for day in (1, 2, 3, 4, 8)],
        "fraud_amount_accepted": [30, 0, 40, 5, 0],
        "rolling_mean_7": [None, 10, 15, 15, pytest.approx(35 / 3)],
        "rolling_max_7": [None, 10, 30, 30, 30],
        "rolling_min_7": [None, 10, 0, 0, 0],
        "rolling_sum_7": [None, 10, 30, 30, 35],
        "rolling_std_7": pytest.approx(
            [None, None, 21.2132, 21.2132, 16.0728], abs=1e-4
        ),
        "lag_1": [None, 10, 0, None, None],
        "lag_7": [None, None, None, None, 30],
    }


def test_past_daily_totals_are_restated_as_labels_arrive(spark):
    totals_df = compute_known_daily_totals(
        make_labelled_payments(spark, *PAYMENTS), lookback=None
    ).filter("past_day = DATE '2024-01-01'")
    snapshots = [
        (row["target_day"].day, row["known_rows"], row["daily_fraud_sum"])
        for row in collect_rows(totals_df)
    ]
    assert sorted(snapshots) == [(2, 1, 10), (3, 2, 30), (4, 2, 30), (8, 2, 30)]


@pytest.mark.parametrize("cutoff", [date(2024, 11, 20), date(2024, 12, 15)])
def test_future_labels_do_not_leak_into_features(spark, cutoff):
    final_rows = make_edge_case_tables()["card_tx_train"]
    null_labels = {"fraud_sp": None, "fraud_classification_datetime": None}
    as_of_rows = [
        (
            row
            if (
                row["fraud_classification_datetime"] or to_utc_timestamp(date.max)
            ).date()
            <= cutoff
            else row | null_labels
        )
        for row in final_rows
    ]

    def compute_features(rows: list[dict]) -> tuple:
        payments_df = make_labelled_payments(spark, *rows)
        daily_history_df = known_history(
            payments_df, [7, 14], [1, 7, 14], by=["mcc"]
        ).filter(f"target_day <= DATE '{cutoff}'")
        card_history_df = with_card_history(payments_df).filter(
            f"transaction_date <= DATE '{cutoff}'"
        )
        card_features_df = card_history_df.select(
            "pan_encrypted",
            "transaction_date",
            "known_rows",
            "known_fraud_rows",
            "known_loss",
        )
        return collect_rows(daily_history_df, "mcc", "target_day"), collect_rows(
            card_features_df, *card_features_df.columns
        )

    assert as_of_rows != final_rows
    assert compute_features(as_of_rows) == compute_features(final_rows)
