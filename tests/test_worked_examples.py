"""Test queries against hand-computed results on small tables with nulls, ties and boundary dates."""

from datetime import date, timedelta

import pytest

from lagcast.plans import (
    baselines,
    delays,
    dimensions,
    extracts,
    history,
    training_sets,
)
from tests.compare import collect_rows
from tests.tables import january, make_payment, make_status_change, write_tables


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(query, train: list[dict], oos: list[dict] = ()) -> list[tuple]:
        result_df = query(
            spark, write_tables(tmp_path, card_tx_train=train, card_tx_oos=list(oos))
        )
        return [
            tuple(row.values())
            for row in collect_rows(result_df, *result_df.columns[:3])
        ]

    return run_query


def test_monthly_risk_counts_only_labels_known_on_first_of_month(result_of):
    train = [
        make_payment(january(5), fraud=1, labelled="2024-02-01T23:59:59", mcc="a"),
        make_payment("2024-01-31T23:59:59", fraud=1, labelled="2024-02-02", mcc="a"),
        make_payment(january(9), fraud=1, mcc="a"),
        make_payment(january(9), fraud=0, labelled=january(9), mcc=None),
        make_payment("2024-02-01", mcc="b"),
    ]
    february = date(2024, 2, 1)
    april = date(2024, 4, 1)
    assert result_of(
        dimensions.mcc_risk_as_known_monthly,
        train,
        [make_payment("2024-04-30", mcc="c")],
    ) == [
        (february, "a", 3, 1, 33.3333, 2),
        (february, None, 1, 0, 0.0, 1),
        (april, "a", 3, 2, 66.6667, 2),
        (april, "b", 1, 0, 0.0, 1),
        (april, None, 1, 0, 0.0, 1),
    ]


def test_only_exact_duplicates_are_reported_as_double_counted(result_of):
    fraud = make_payment(january(1), "7", 1)
    with_nulls = make_payment("2024-01-02T23:59:59.999999", None, 1, merchant_name=None)
    rejected = make_payment(january(1), "2", 1, response_status_cde="RJCT")
    train = [
        fraud,
        fraud,
        rejected,
        rejected,
        with_nulls,
        with_nulls,
        make_payment(january(3)),
        make_payment(january(3), mcc="5411 "),
    ]
    assert result_of(extracts.double_counted_transactions, train, [fraud]) == [
        (january(1), 3, 16, 14, 1),
        (january(2), 1, 0, 0, 0),
    ]


def test_quality_report_counts_failures_per_extract(result_of):
    train = [
        make_payment("2023-06-01", None, 0, pan_encrypted="", mcc=None),
        make_payment(
            "2024-12-31T23:59:59.999999",
            labelled="2024-12-31T23:59:59",
            response_status_cde="accp",
        ),
        make_payment(
            "2025-01-01", fraud=1, labelled="2025-01-01", response_status_cde=None
        ),
    ]
    oos = [make_payment("2025-05-01", pan_encrypted=None, merchant_name=None)] * 2
    report = result_of(extracts.extract_quality_report, train, oos)
    assert len(report) == 18 and {
        (extract, total) for extract, _, _, total in report
    } == {("train", 3), ("oos", 2)}
    single_failure_checks = (
        "null_amount",
        "null_mcc",
        "label_without_time",
        "time_without_label",
        "label_too_early",
        "outside_period",
    )
    assert {
        (extract, check): failed for extract, check, failed, _ in report if failed
    } == {
        **{("train", check): 1 for check in single_failure_checks},
        ("train", "other_status"): 2,
        **{
            ("oos", check): 2
            for check in ("null_card", "null_merchant", "outside_period")
        },
    }


def test_delay_correction_uses_as_of_lookup_on_each_mcc_curve(result_of):
    train = [
        make_payment(january(1), "1", 1, label_time, mcc=None)
        for label_time in (None, january(3), january(11), january(11))
    ]
    oos = [
        make_payment(f"2025-06-0{day}", "6", 1, mcc=mcc)
        for day, mcc in ((1, None), (5, None), (1, "new"))
    ]
    assert result_of(
        delays.corrected_fraud_by_mcc,
        train,
        [*oos, make_payment("2025-06-04", None, 1, mcc=None)],
    ) == [
        ("new", date(2025, 6, 1), 6, 5, None, None),
        (None, january(1), 4, 522, 1.0, 4.0),
        (None, date(2025, 6, 1), 6, 5, 0.5, 12.0),
        (None, date(2025, 6, 4), None, 2, 0.5, None),
        (None, date(2025, 6, 5), 6, 1, None, None),
    ]


def test_backtest_excludes_labels_after_cutoff(result_of):
    label_times = ("2024-01-02T23:59:59", january(3), january(9), january(9))
    train = [make_payment(january(1), "1", 1, label_time) for label_time in label_times]
    label_time_by_amount = {"1": "2025-04-30T23:59:59", "2": None, "4": "2025-05-01"}
    oos = [
        make_payment("2025-04-29", amount, 1, label_time)
        for amount, label_time in label_time_by_amount.items()
    ]
    oos += [
        make_payment("2025-01-01", None, 1),
        make_payment("2025-04-30", "5", 1),
        make_payment("2025-05-01", "9", 1),
    ]
    assert result_of(delays.delay_correction_backtest, train, oos) == [
        (date(2025, 1, 1), 0, 0, 119, 1.0, 0.0),
        (date(2025, 4, 29), 7, 3, 1, 0.25, 12.0),
        (date(2025, 4, 30), 5, 5, 0, None, None),
    ]


def test_lag_includes_payment_only_once_label_is_known(result_of):
    train = [
        make_payment(january(1), "3", 1, "2024-01-08T23:59:59", id=1),
        *[make_payment(january(1), "4", 0, january(1), id=2)] * 2,
        make_payment(january(1), "5", 1, None, id=3),
        make_payment(january(1), "6", 1, january(9), id=4),
    ]
    assert result_of(
        history.known_lag_transactions,
        train,
        [make_payment(january(2)), make_payment(january(8))],
    ) == [
        *[(january(2), 1, 2, january(1), 0)] * 2,
        (january(8), 7, 1, january(8), 3),
        *[(january(8), 7, 2, january(1), 0)] * 2,
    ]


def test_merchants_with_equal_rates_share_a_rank(result_of):
    labels_by_merchant = {
        "a": [1, 0, None],
        "A": [1, 1, 0, 0, 0, 0],
        "safe": [-1],
        None: [2],
    }
    train = [
        make_payment(january(1), fraud=label, merchant_name=name)
        for name, labels in labels_by_merchant.items()
        for label in labels
    ]
    turnover = [("a", "5"), ("a", None), (None, "9"), ("new", "9")]
    oos = [
        make_payment("2025-01-01", amount, merchant_name=name)
        for name, amount in turnover
    ]
    assert result_of(dimensions.merchant_risk_ranks, train, oos) == [
        ("A", 6, 2, 33.3333, 2, 0, 0),
        ("a", 3, 1, 33.3333, 2, 2, 10),
        ("safe", 1, 0, 0.0, 1, 0, 0),
        (None, 1, 1, 100.0, 3, 0, 0),
    ]


def test_horizon_report_uses_per_merchant_training_mean_as_baseline(result_of):
    train = [
        make_payment("2023-05-31", "99", 1),
        make_payment("2023-06-01", "8", 1),
        make_payment("2024-12-31", None, 1),
    ]
    oos = [
        make_payment(date(2025, 1, 1) + timedelta(2 * day), amount, 1)
        for day, amount in enumerate("80244449")
    ]
    oos += [
        make_payment(day, merchant_name=None) for day in ("2025-04-30", "2025-05-01")
    ]
    assert result_of(baselines.horizon_report_by_merchant, train, oos) == [
        ("shop", 1, 8, 4.0, 0, 4.0, 50.0, 5.0),
        (
            "shop",
            7,
            8,
            4.0,
            1,
            pytest.approx(10 / 7),
            pytest.approx(25.0),
            pytest.approx(11 / 7),
        ),
        (None, 1, 1, 0.0, 1, 0.0, None, 0.0),
    ]


def test_repaired_model_table_has_correct_counts_and_no_lookahead(spark, tmp_path):
    train = [
        make_payment(january(1), "3", 1, january(1), authorisation_response_cde="055"),
        make_payment(january(1), "5", 1, january(11), authorisation_response_cde=None),
        *[make_payment(january(2))] * 3,
    ]
    status_changes = [
        make_status_change(january(2), status) for status in ("06", "09", "6", None)
    ]
    oos = [make_payment("2025-06-01", "6", 1)]
    data_dir = write_tables(
        tmp_path, card_tx_train=train, card_tx_oos=oos, card_status_train=status_changes
    )
    daily_rows = collect_rows(
        training_sets.repaired_model_table(spark, data_dir), "transaction_date"
    )
    expected = {
        "invalid_pin": [1, 0, 0],
        "total_cancellations": [0, 2, 0],
        "lag_1": [0, 3, 0],
        "rolling_std_7": [0, 0, 0],
        "days_since_transaction": [10, 10, 5],
        "corrected_accepted_fraud_amount": [8, 0, 12],
    }
    assert {
        column: [row[column] for row in daily_rows] for column in expected
    } == expected
