"""Test model matrices, oversampling, fold assignment and error reports against hand-computed values."""

from datetime import date

from lagcast.config import ForecastSettings, ReportSettings
from lagcast.operators.evaluation import compute_horizon_metrics
from lagcast.operators.model_table import build_model_matrix
from lagcast.operators.sampling import fold_then_oversample, oversample_then_fold
from lagcast.plans.baselines import baseline_horizon_report
from lagcast.sources.store import TableStore
from tests.compare import collect_column, collect_rows
from tests.tables import january


def make_daily_targets(spark, targets: list):
    rows = [(january(1 + i), target) for i, target in enumerate(targets)]
    return spark.createDataFrame(rows, "transaction_date date, target double")


def test_null_imputation_differs_between_train_and_test(spark):
    dates = map(
        date.fromisoformat,
        [
            "2024-12-30",
            "2024-12-31",
            "2025-01-01",
            "2025-01-02",
            "2025-04-30",
            "2025-05-01",
        ],
    )
    values = [None, 1.0, None, 2.0, None, 3.0]
    schema = (
        "transaction_date date, feature double, corrected_accepted_fraud_amount double"
    )
    df = spark.createDataFrame(zip(dates, values, values), schema)
    matrix = collect_rows(
        build_model_matrix(df, ForecastSettings(model_features=("feature",))),
        "transaction_date",
    )
    assert [tuple(row.values())[1:] for row in matrix] == [
        ("train", 0, None),
        ("train", 1, 1),
        ("test", 2, 2),
        ("test", 2, 2),
        ("test", 0, 0),
    ]


def test_oversample_then_fold_spreads_peak_across_folds(spark):
    rows = collect_rows(
        oversample_then_fold(
            make_daily_targets(spark, [100000.01, 100000.0, None, 5.0]), "target"
        ),
        "row_position",
    )
    assert [row["transaction_date"].day for row in rows] == [2, 4, 1, 1, 1, 1, 1]
    assert [row["copy_number"] for row in rows] == [1, 1, 1, 2, 3, 4, 5]
    assert [row["fold"] for row in rows] == [0, 0, 0, 1, 1, 2, 2]


def test_fold_then_oversample_keeps_peak_in_one_fold(spark):
    rows = collect_rows(
        fold_then_oversample(
            make_daily_targets(spark, [100000.01, 100000.0, None, 5.0]), "target"
        )
    )
    assert sorted((row["transaction_date"].day, row["fold"]) for row in rows) == [
        (1, 0)
    ] * 5 + [(2, 1), (4, 2)]


def test_horizons_are_row_based_and_skipped_if_longer_than_series(spark):
    rows = [(january(3 * i + 1), float(i), 2.0) for i in range(10)]
    series = spark.createDataFrame(
        rows[::-1], "transaction_date date, actual double, predicted double"
    )
    report = collect_rows(
        compute_horizon_metrics(series, ReportSettings((1, 5, 30), under_weight=2.0)),
        "horizon",
    )
    assert [
        (row["horizon"], row["test_days"], row["mae"], row["penalized_mae"])
        for row in report
    ] == [
        (1, 10, 2.0, 2.0),
        (5, 10, 1.2, 1.8),
    ]
    assert (report[0]["zero_actuals"], report[0]["mape"]) == (1, None)


def test_published_report_is_rounded_to_two_decimals(spark, odd_dir, tmp_path):
    unrounded = collect_column(
        baseline_horizon_report(spark, odd_dir, str(tmp_path)), "mae", "horizon"
    )
    published = collect_column(
        TableStore(spark, tmp_path).latest("error_report"), "mae", "horizon"
    )
    assert (
        list(map(str, published))
        == [f"{mae:.2f}" for mae in unrounded]
        != list(map(str, unrounded))
    )
