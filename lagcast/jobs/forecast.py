"""Daily fraud-loss forecast job: turns raw extracts into a tuned model, predictions and error metrics.

Each day is scored from its own features and from the history available as of that day. The forecast is therefore
a nowcast of a loss that labels will only confirm over the following months; it does not predict future days.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.columns import CORRECTED_LOSS, DAY, LOSS, SPLIT
from lagcast.config import ForecastSettings
from lagcast.functions.calendar import in_period
from lagcast.operators import evaluation, sampling, selection
from lagcast.operators.forest import FittedForests
from lagcast.operators.model_table import (
    build_model_matrix,
    build_model_table,
    feature_columns,
    in_split,
)
from lagcast.operators.payments import label_payments
from lagcast.operators.tuning import GridSearchResult, grid_search
from lagcast.session import run_concurrently, materialize
from lagcast.sources.extracts import Extracts
from lagcast.sources.store import Commit, TableStore, export_table

# Many days have zero loss, so a single random tie-break would make the ranking noisy.
RANKING_TIE_BREAKS = 8


@dataclass(frozen=True)
class ForecastResult:
    """Published outputs of a forecast run, read back from its output directory."""

    model: FittedForests
    predictions: DataFrame
    daily_table: DataFrame
    feature_ranking: DataFrame
    grid_scores: DataFrame
    error_report: DataFrame


def run_forecast(
    spark: SparkSession,
    extracts: Extracts,
    output: str,
    settings: ForecastSettings = ForecastSettings(),
) -> ForecastResult:
    """Run the forecast end to end and publish its tables and model to the ``output`` directory in one commit.

    Payments are read only to build the daily table. Test days are never used for training or hyperparameter tuning.
    """
    daily_df = read_model_table(spark, extracts, settings)
    with TableStore(spark, output).commit() as commit:
        daily_df = commit.write("daily_table", daily_df)
        matrix_df = build_model_matrix(daily_df, settings)
        ranking_df, search_result = run_concurrently(
            spark,
            lambda: publish_ranking(commit, daily_df, settings),
            lambda: tune_forest(matrix_df, settings),
        )
        model = search_result.model.write(commit)
        scored_df = score_days(model, matrix_df.filter(in_split("test")))
        predictions_df = commit.write("predictions", scored_df.drop(SPLIT))
        scores_df, report_df, _ = commit.write_all(
            grid_scores=search_result.scores,
            error_report=evaluation.round_metrics(
                evaluation.compute_horizon_metrics(predictions_df, settings.report)
            ),
            forecast_series=evaluation.forecast_series(predictions_df),
        )
    return ForecastResult(
        model, predictions_df, daily_df, ranking_df, scores_df, report_df
    )


def run_ranking(
    spark: SparkSession,
    extracts: Extracts,
    output: str,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Publish only the feature ranking and top features to the ``output`` directory, and return the ranking."""
    daily_df = materialize(read_model_table(spark, extracts, settings))
    with TableStore(spark, output).commit() as commit:
        return publish_ranking(commit, daily_df, settings)


def run_scoring(
    spark: SparkSession,
    extracts: Extracts,
    model_path: str,
    output: str,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Score the train and test periods with the model saved at ``model_path``, and publish ``predictions``."""
    model = FittedForests.load(spark, model_path)
    settings = replace(settings, model_features=model.features)
    matrix_df = build_model_matrix(
        read_model_table(spark, extracts, settings), settings
    )
    return export_table(score_days(model, matrix_df), output, "predictions")


def read_model_table(
    spark: SparkSession,
    extracts: Extracts,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Build the daily table from the four extracts, validating their columns before any processing starts."""
    payments_df = label_payments(extracts.payments(spark), settings.features)
    return build_model_table(payments_df, extracts.card_status(spark), settings)


def publish_ranking(
    commit: Commit, daily_df: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Rank all features by mutual information with the uncorrected loss on training days, and write the result."""
    train_df = daily_df.filter(in_period(DAY, settings.periods.train))
    scores_df = selection.compute_mutual_information(
        train_df, feature_columns(daily_df), LOSS, tie_breaks=RANKING_TIE_BREAKS
    )
    ranked_df = selection.rank_features(scores_df.drop("day_count"))
    ranking_df = commit.write(
        "feature_ranking",
        ranked_df.withColumn("is_top", F.col("score_rank") <= settings.top_features),
    )
    commit.write(
        "top_features",
        selection.top_features(ranking_df, settings.top_features).drop("is_top"),
    )
    return ranking_df


def build_training_folds(
    daily_df: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return the training days that have a target, with peaks oversampled and a ``fold`` assigned to each row."""
    assign_folds = (
        sampling.fold_then_oversample
        if settings.leak_free_folds
        else sampling.oversample_then_fold
    )
    train_df = daily_df.filter(in_period(DAY, settings.periods.train))
    return assign_folds(train_df, CORRECTED_LOSS, settings.oversampling, settings.folds)


def tune_forest(
    matrix_df: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> GridSearchResult:
    """Run a cross-validated grid search on the model matrix's training days, and refit with the best parameters."""
    folds_df = build_training_folds(matrix_df, settings)
    row_keys = [DAY, "copy_number"]
    return grid_search(
        folds_df,
        row_keys,
        settings.model_features,
        CORRECTED_LOSS,
        settings.grid,
        settings.folds,
    )


def score_days(model: FittedForests, matrix_df: DataFrame) -> DataFrame:
    """Return each day's split and its ``actual`` and ``predicted`` loss; empty if the model had no training data."""
    daily_df = matrix_df.withColumnRenamed(CORRECTED_LOSS, "actual")
    return model.predict(daily_df, [DAY, SPLIT, "actual"]).filter(
        F.col("predicted").isNotNull()
    )
