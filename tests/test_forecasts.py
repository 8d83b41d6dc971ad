"""Tests that forecasts cover the expected days, stay in the training target range and beat a mean baseline on held-out days."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from lagcast.config import ForecastSettings, build_forest_grid
from lagcast.jobs.forecast import run_forecast, tune_forest
from lagcast.operators.forest import FittedForests
from lagcast.plans import forecasts
from lagcast.plans.inputs_sql import DATA_SPLIT, PAYMENTS
from lagcast.plans.training_sets_sql import (
    DAILY_MODEL_TABLE,
    MODEL_MATRIX,
    OVERSAMPLED_FOLDS,
)
from lagcast.sources.extracts import Extracts
from lagcast.sources.store import TableStore
from tests.compare import assert_matches_sql, collect_column, collect_rows, run_sql
from tests.tables import make_payment, write_tables

DAY = "transaction_date"
TARGET = "corrected_accepted_fraud_amount"


@pytest.fixture(params=["data_dir", "planted_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def matrix(folder) -> pd.DataFrame:
    return run_sql(f"SELECT * FROM ({MODEL_MATRIX}) ORDER BY {DAY}", folder).to_pandas()


def collect_as_pandas(df, *sort_cols: str) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df, *sort_cols))


def load_daily_losses(folder: str, key: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the train and test splits of daily losses per key, sorted by key and date."""
    sql = f"""
        WITH {PAYMENTS}
        SELECT {key}, {DAY}, {DATA_SPLIT} AS data_split, CAST(coalesce(sum(loss), 0) AS DOUBLE) AS actual
        FROM payments GROUP BY ALL ORDER BY {key}, {DAY}"""
    daily_pdf = run_sql(sql, folder).to_pandas()
    return daily_pdf[daily_pdf.data_split == "train"], daily_pdf[
        daily_pdf.data_split == "test"
    ].reset_index(drop=True)


def assert_same_days(
    scored_pdf: pd.DataFrame, expected_pdf: pd.DataFrame, target_col: str, *keys: str
) -> None:
    assert (
        scored_pdf[[*keys, DAY]].values.tolist()
        == expected_pdf[[*keys, DAY]].values.tolist()
    )
    np.testing.assert_allclose(scored_pdf.actual, expected_pdf[target_col], rtol=1e-12)


def assert_beats_mean_baseline(
    scored_pdf: pd.DataFrame, training_targets: pd.Series
) -> None:
    assert scored_pdf.predicted.between(
        training_targets.min(), training_targets.max()
    ).all()
    assert (scored_pdf.actual - scored_pdf.predicted).abs().mean() < (
        scored_pdf.actual - training_targets.mean()
    ).abs().mean()


def test_forecast_job_end_to_end(spark, folder, matrix, tmp_path):
    scored_pdf = collect_as_pandas(
        forecasts.fraud_forecast_job(spark, folder, str(tmp_path)), DAY
    )
    assert_same_days(scored_pdf, matrix[matrix.data_split == "test"], TARGET)
    assert_beats_mean_baseline(scored_pdf, matrix[matrix.data_split == "train"][TARGET])

    store = TableStore(spark, tmp_path)
    assert_matches_sql(store.latest("daily_table"), DAILY_MODEL_TABLE, folder)
    expected_counts = {
        "feature_ranking": 59,
        "top_features": 15,
        "grid_scores": 32,
        "forecast_series": 2 * len(scored_pdf),
    }
    assert {
        table: store.latest(table).count() for table in expected_counts
    } == expected_counts
    errors = (scored_pdf.actual - scored_pdf.predicted).abs()
    reported_maes = collect_column(store.latest("error_report"), "mae", "horizon")
    assert list(map(str, reported_maes)) == [
        f"{errors[:horizon].mean():.2f}" for horizon in (1, 7, 30)
    ]

    test_df = spark.createDataFrame(matrix[matrix.data_split == "test"])
    rescored_df = FittedForests.load(spark, str(tmp_path)).predict(test_df, [DAY])
    assert collect_column(rescored_df, "predicted", DAY) == pytest.approx(
        scored_pdf.predicted.tolist(), rel=0.01
    )


def test_tuning_ignores_test_split(spark, odd_dir):
    matrix_df = spark.createDataFrame(run_sql(MODEL_MATRIX, odd_dir))
    settings = ForecastSettings(
        grid=build_forest_grid(tree_count=(5,), max_depth=(2, 8)), leak_free_folds=True
    )
    with_test, train_only = (
        tune_forest(df, settings)
        for df in (matrix_df, matrix_df.where("data_split = 'train'"))
    )
    assert collect_rows(with_test.scores, "max_depth") == collect_rows(
        train_only.scores, "max_depth"
    )
    assert collect_rows(with_test.model.trees) == collect_rows(train_only.model.trees)


def test_returns_no_predictions_without_training_targets(spark, tmp_path):
    folder = write_tables(
        tmp_path / "data",
        card_tx_train=[make_payment("2023-01-01")],
        card_tx_oos=[make_payment("2025-01-01")],
    )
    forecast = run_forecast(spark, Extracts.in_folder(folder), str(tmp_path / "out"))
    assert (
        forecast.daily_table.count(),
        forecast.predictions.count(),
        forecast.error_report.count(),
    ) == (2, 0, 0)
    assert collect_column(forecast.feature_ranking, "mi_score") == [0] * 59


def test_grid_search_scores_all_settings_and_saves_best_model(spark, odd_dir, tmp_path):
    scores_pdf = collect_as_pandas(
        forecasts.forest_grid_search(spark, odd_dir, str(tmp_path))
    )
    targets = run_sql(OVERSAMPLED_FOLDS, odd_dir)["target"].to_numpy()
    fold_maes = scores_pdf[["mae_fold_0", "mae_fold_1", "mae_fold_2"]]

    assert len(scores_pdf.iloc[:, :5].drop_duplicates()) == 32 and set(
        scores_pdf.training_rows
    ) == {len(targets)}
    assert ((fold_maes > 0) & (fold_maes < np.ptp(targets))).all(axis=None)
    np.testing.assert_allclose(scores_pdf.mean_mae, fold_maes.mean(axis=1))
    [best_row] = scores_pdf[scores_pdf.is_best].to_dict("records")
    [saved_settings] = FittedForests.load(spark, str(tmp_path)).grid
    assert best_row["mean_mae"] == scores_pdf.mean_mae.min()
    assert all(
        getattr(saved_settings, name) == best_row[name]
        for name in scores_pdf.columns[:5]
    )


def test_saved_forest_scores_all_days_and_matches_horizon_report(
    spark, folder, matrix, tmp_path
):
    scored_pdf = collect_as_pandas(forecasts.forest_fit_and_score(spark, folder), DAY)
    assert_same_days(scored_pdf, matrix, TARGET, "data_split")
    for _, split_pdf in scored_pdf.groupby("data_split"):
        assert_beats_mean_baseline(
            split_pdf, matrix[matrix.data_split == "train"][TARGET]
        )

    test_pdf = scored_pdf[scored_pdf.data_split == "test"]
    report = collect_rows(
        forecasts.forest_horizon_report(spark, folder, str(tmp_path)), "horizon"
    )
    assert [(row["horizon"], row["test_days"]) for row in report] == [
        (h, len(test_pdf)) for h in (1, 7, 30)
    ]
    for row in report:
        actual = test_pdf.actual[: row["horizon"]]
        predicted = test_pdf.predicted[: row["horizon"]]
        assert (row["actuals"], row["predictions"]) == (
            actual.tolist(),
            predicted.tolist(),
        )
        assert (
            row["mae"]
            == row["penalized_mae"]
            == pytest.approx((actual - predicted).abs().mean())
        )
        pct_errors = 100 * ((actual - predicted) / actual)[actual != 0].abs()
        assert row["mape"] == (
            pytest.approx(pct_errors.mean()) if len(pct_errors) else None
        )
        assert row["zero_actuals"] == len(actual) - len(pct_errors)
    published_df = TableStore(spark, tmp_path).latest("error_report")
    assert list(map(str, collect_column(published_df, "mae", "horizon"))) == [
        f"{row['mae']:.2f}" for row in report
    ]


def test_monthly_backtest_trains_only_on_days_before_refit_date(spark, folder):
    daily_pdf = run_sql(
        f"SELECT * FROM ({DAILY_MODEL_TABLE}) ORDER BY {DAY}", folder
    ).to_pandas()
    scored_pdf = collect_as_pandas(
        forecasts.forest_monthly_backtest(spark, folder), DAY
    )
    assert_same_days(
        scored_pdf,
        daily_pdf[daily_pdf[DAY].between(date(2025, 1, 1), date(2025, 4, 30))],
        TARGET,
    )
    assert scored_pdf.refit_date.tolist() == [
        day.replace(day=1) for day in scored_pdf[DAY]
    ]

    baseline_errors = []
    for refit_date, month_pdf in scored_pdf.groupby("refit_date"):
        training_targets = daily_pdf[
            daily_pdf[DAY].between(date(2023, 6, 1), refit_date, inclusive="left")
        ][TARGET].dropna()
        assert set(month_pdf.training_days) == {len(training_targets)}
        assert month_pdf.predicted.between(
            training_targets.min(), training_targets.max()
        ).all()
        baseline_errors.append((month_pdf.actual - training_targets.mean()).abs())
    assert (scored_pdf.actual - scored_pdf.predicted).abs().mean() < pd.concat(
        baseline_errors
    ).mean()


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"], indirect=True)
def test_fits_one_forest_per_mcc(spark, folder):
    train_pdf, test_pdf = load_daily_losses(folder, "mcc")
    scored_pdf = collect_as_pandas(
        forecasts.forest_forecast_by_mcc(spark, folder), "mcc", DAY
    )
    assert_same_days(scored_pdf, test_pdf, "actual", "mcc")

    train_stats_pdf = (
        train_pdf.groupby("mcc", dropna=False)
        .actual.agg(["size", "min", "max", "mean"])
        .reset_index()
    )
    scored_pdf = scored_pdf.merge(train_stats_pdf, on="mcc", how="left")
    assert scored_pdf.training_days.tolist() == scored_pdf["size"].fillna(0).tolist()
    assert (
        scored_pdf.predicted.isna().tolist() == (scored_pdf.training_days == 0).tolist()
    )
    fitted_pdf = scored_pdf[scored_pdf.training_days > 0]
    assert fitted_pdf.predicted.between(fitted_pdf["min"], fitted_pdf["max"]).all()
    assert (fitted_pdf.actual - fitted_pdf.predicted).abs().mean() < (
        fitted_pdf.actual - fitted_pdf["mean"]
    ).abs().mean()


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"], indirect=True)
def test_pooled_forest_scores_all_merchants(spark, folder):
    train_pdf, test_pdf = load_daily_losses(folder, "merchant_name")
    scored_pdf = collect_as_pandas(
        forecasts.forest_forecast_merchant_days(spark, folder), "merchant_name", DAY
    )
    assert_same_days(scored_pdf, test_pdf, "actual", "merchant_name")
    assert_beats_mean_baseline(scored_pdf, train_pdf.actual)
