"""Random-forest forecasts of the daily loss: overall, by category and by merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagcast.columns import CORRECTED_LOSS, DAY, LOSS, MCC, MERCHANT, SPLIT
from lagcast.config import (
    MERCHANT_DAY_FEATURES,
    MERCHANT_DAY_FOREST,
    MODEL_FEATURES,
    SERIES_FEATURES,
    ForestSettings,
)
from lagcast.jobs.explain import EXPLANATION_SCHEMA, explain_days
from lagcast.jobs.forecast import run_forecast, tune_forest
from lagcast.operators import evaluation, forecasting
from lagcast.operators.daily import (
    aggregate_core_measures,
    build_merchant_daily_features,
)
from lagcast.operators.model_table import in_split
from lagcast.operators.pooled_forest import PooledForest, fit_pooled_forest
from lagcast.operators.sampling import oversample_peaks
from lagcast.plans import inputs
from lagcast.plans.training_sets import daily_model_table, model_matrix
from lagcast.session import new_output_path, materialize, empty_dataframe
from lagcast.sources.extracts import Extracts
from lagcast.sources.store import TableStore, export_table

DAILY_FOREST = ForestSettings(tree_count=100, max_depth=10, max_features="sqrt")
CATEGORY_FOREST = ForestSettings(tree_count=100, max_depth=10, max_features="all")


def fraud_forecast_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the forecast pipeline with default settings and return each test day's actual and predicted loss."""
    return run_forecast(
        spark,
        Extracts.in_folder(data_dir),
        output or new_output_path(spark, "forecast"),
    ).predictions


def forest_grid_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score 32 hyperparameter sets by three-fold cross-validation and save the scores and refitted best model."""
    search = tune_forest(model_matrix(spark, data_dir))
    with TableStore(
        spark, output or new_output_path(spark, "grid-search")
    ).commit() as commit:
        search.model.write(commit)
        return commit.write("grid_scores", search.scores)


def forest_fit_and_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload a random forest, then score every training and test day."""
    feature_matrix = materialize(model_matrix(spark, data_dir))
    model = _fit_daily_forest(feature_matrix)
    output = output or new_output_path(spark, "forest")
    if model:
        model.save(output)
        model = PooledForest.load(spark, output)
    return _score_days(model, feature_matrix)


def forecast_explanation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the Shapley values of the 48 features for each daily prediction and rank features by contribution."""
    feature_matrix = materialize(model_matrix(spark, data_dir))
    if model := _fit_daily_forest(feature_matrix):
        return explain_days(
            model, feature_matrix, output or new_output_path(spark, "explanation")
        )
    return empty_dataframe(spark, StructType.fromDDL(EXPLANATION_SCHEMA))


def forest_horizon_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute model errors over the first 1, 7 and 30 test days and export a copy rounded to two decimals."""
    feature_matrix = materialize(model_matrix(spark, data_dir))
    predictions = _score_days(
        _fit_daily_forest(feature_matrix), feature_matrix.filter(in_split("test"))
    )
    array_columns = {
        "actuals": evaluation.collect_in_date_order("actual"),
        "predictions": evaluation.collect_in_date_order("predicted"),
    }
    report = materialize(
        evaluation.compute_horizon_metrics(predictions, extra=array_columns)
    )
    export_table(
        evaluation.round_metrics(report.drop(*array_columns)),
        output or new_output_path(spark, "errors"),
        "error_report",
    )
    return report


def forest_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest, refitting the model on all prior days for each test month."""
    daily_features = daily_model_table(spark, data_dir)
    return forecasting.predict_with_monthly_refits(
        daily_features, MODEL_FEATURES, CORRECTED_LOSS, DAILY_FOREST
    )


def forest_forecast_by_mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test-day losses with one model per category. Categories without training data get null predictions."""
    daily_features = aggregate_core_measures(inputs.payments(spark, data_dir), MCC)
    return forecasting.predict_by_series(
        daily_features, [MCC], SERIES_FEATURES, LOSS, CATEGORY_FOREST
    )


def forest_forecast_merchant_days(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict each merchant's test-day losses with one pooled model, saving it to ``model_path`` if given."""
    daily_features = build_merchant_daily_features(inputs.payments(spark, data_dir))
    model, predictions = forecasting.predict_pooled(
        daily_features, [MERCHANT], MERCHANT_DAY_FEATURES, LOSS, MERCHANT_DAY_FOREST
    )
    if model and model_path:
        model.save(model_path)
    return predictions


def _fit_daily_forest(feature_matrix: DataFrame) -> PooledForest | None:
    training_set = oversample_peaks(
        feature_matrix.filter(in_split("train")), CORRECTED_LOSS
    )
    return fit_pooled_forest(training_set, MODEL_FEATURES, CORRECTED_LOSS, DAILY_FOREST)


def _score_days(model: PooledForest | None, feature_matrix: DataFrame) -> DataFrame:
    predictions = (
        model.predict(feature_matrix)
        if model
        else feature_matrix.filter(F.lit(False)).withColumn("predicted", F.lit(0.0))
    )
    return predictions.select(
        DAY, SPLIT, F.col(CORRECTED_LOSS).alias("actual"), "predicted"
    )
