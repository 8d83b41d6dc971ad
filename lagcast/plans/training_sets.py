"""Model training datasets and feature ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.columns import CORRECTED_LOSS, DAY, LOSS, MCC
from lagcast.config import SERIES_FEATURES, FeatureSettings, ForecastSettings, Periods
from lagcast.jobs.forecast import read_model_table, run_ranking, build_training_folds
from lagcast.operators.daily import aggregate_core_measures, volume
from lagcast.operators.model_table import build_model_matrix, build_target
from lagcast.operators.payments import filter_by_period
from lagcast.operators.sampling import FOLD, fold_then_oversample
from lagcast.operators.selection import compute_mutual_information, rank_features
from lagcast.plans import inputs
from lagcast.session import new_output_path
from lagcast.sources.extracts import Extracts

REPAIRED_FEATURES = FeatureSettings(
    count_declines="matches", cancellations_per="day", fill="zero", curve_match="asof"
)


def daily_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 64-column forecast input table: daily measures, point-in-time history and corrected loss."""
    return read_model_table(spark, Extracts.in_folder(data_dir))


def repaired_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 64-column table with actual decline and cancellation counts, no backfill and no missing targets."""
    return read_model_table(
        spark,
        Extracts.in_folder(data_dir),
        ForecastSettings(features=REPAIRED_FEATURES),
    )


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 48 model features and the corrected target for the training and test days."""
    return build_model_matrix(daily_model_table(spark, data_dir))


def oversampled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample peak days 5x, then split the training set into the three folds used for tuning."""
    folds = build_training_folds(build_target(inputs.payments(spark, data_dir)))
    return folds.select(
        DAY,
        "copy_number",
        F.col(CORRECTED_LOSS).alias("target"),
        "is_peak",
        "row_position",
        FOLD,
    )


def leak_free_folds_by_mcc(
    spark: SparkSession, data_dir: str, periods: Periods = Periods()
) -> DataFrame:
    """Split each MCC's training days into folds before oversampling peaks, to avoid leakage across folds."""
    train_df = filter_by_period(inputs.payments(spark, data_dir), periods.train)
    daily_df = volume(train_df, [MCC]).withColumnRenamed(LOSS, "target")
    return fold_then_oversample(daily_df, "target", by=[MCC]).select(
        MCC, DAY, "copy_number", "target", FOLD
    )


def feature_ranking_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all 59 daily features by mutual information with the loss and flag the top 15."""
    return run_ranking(
        spark,
        Extracts.in_folder(data_dir),
        output or new_output_path(spark, "feature-ranking"),
    )


def mutual_information_by_mcc(
    spark: SparkSession, data_dir: str, periods: Periods = Periods()
) -> DataFrame:
    """Rank the daily measures by mutual information with the loss within each MCC."""
    daily_df = aggregate_core_measures(
        filter_by_period(inputs.payments(spark, data_dir), periods.train), MCC
    )
    return rank_features(
        compute_mutual_information(daily_df, SERIES_FEATURES, LOSS, by=[MCC]), by=[MCC]
    )
