"""Naive baseline forecasts and their error metrics, used to benchmark models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.columns import LOSS, MERCHANT
from lagcast.config import ReportSettings
from lagcast.operators import evaluation
from lagcast.operators.daily import volume
from lagcast.operators.forecasting import predict_recent_mean, predict_training_mean
from lagcast.plans import inputs
from lagcast.session import new_output_path, materialize
from lagcast.sources.store import export_table

# Under-reserving for fraud is assumed to cost 25% more than over-reserving.
CAUTIOUS_REPORT = ReportSettings(under_weight=1.25)


def baseline_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test day's actual loss and the prior week's mean known loss, in long format for plotting."""
    return evaluation.forecast_series(
        predict_recent_mean(inputs.payments(spark, data_dir))
    )


def baseline_horizon_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ReportSettings = CAUTIOUS_REPORT,
) -> DataFrame:
    """Compute baseline errors over the first 1, 7 and 30 test days and export a copy rounded to two decimals."""
    report = materialize(
        evaluation.compute_horizon_metrics(
            predict_recent_mean(inputs.payments(spark, data_dir)), settings
        )
    )
    export_table(
        evaluation.round_metrics(report),
        output or new_output_path(spark, "baseline-errors"),
        "error_report",
    )
    return report


def horizon_report_by_merchant(
    spark: SparkSession, data_dir: str, settings: ReportSettings = CAUTIOUS_REPORT
) -> DataFrame:
    """Compute the errors of each merchant's training-mean baseline over its first 1, 7 and 30 test days."""
    predictions = predict_training_mean(
        volume(inputs.payments(spark, data_dir), [MERCHANT]), [MERCHANT], LOSS
    )
    return evaluation.compute_horizon_metrics(
        predictions, settings, by=[MERCHANT], extra={"predicted": F.max("predicted")}
    )
