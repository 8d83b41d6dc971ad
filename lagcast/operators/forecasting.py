"""Forecasting methods for daily series, from mean baselines to random forests.

Each takes one row per series and date and returns the test days with their ``actual`` and ``predicted`` values.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagcast.columns import DAY, LOSS, SPLIT, TARGET_DAY
from lagcast.config import ForestSettings, Oversampling, Period, Periods
from lagcast.functions.calendar import in_period, month_starts
from lagcast.operators.forest import fit_forest
from lagcast.operators.history import known_history
from lagcast.operators.model_table import in_split, select_features, split_by_date
from lagcast.operators.payments import filter_by_period
from lagcast.operators.pooled_forest import PooledForest, fit_pooled_forest
from lagcast.operators.sampling import oversample_peaks
from lagcast.operators.series import fill_nulls
from lagcast.session import materialize


def predict_recent_mean(
    payments: DataFrame, window: int = 7, periods: Periods = Periods()
) -> DataFrame:
    """Predict each day's loss as the mean of the known totals for the previous ``window`` days, defaulting to 0.

    Unlike the other methods, this takes labelled payments because it needs their label dates.
    """
    input_period = Period(
        periods.test.first - timedelta(days=window), periods.test.last
    )
    history = known_history(
        filter_by_period(payments, input_period), windows=[window], with_final=True
    )
    daily_df = history.withColumnsRenamed(
        {TARGET_DAY: DAY, LOSS: "actual", f"rolling_mean_{window}": "predicted"}
    )
    return _cast_and_fill_nulls(
        daily_df.filter(in_period(DAY, periods.test)), [DAY], ["actual", "predicted"]
    )


def predict_training_mean(
    daily_df: DataFrame, by: Sequence[str], label: str, periods: Periods = Periods()
) -> DataFrame:
    """Predict each series using its training mean, or 0 if it has no training days."""
    training_value = F.when(in_split("train"), F.zeroifnull(label))
    series_window = Window.partitionBy(*by)
    mean = F.try_divide(
        F.sum(training_value).over(series_window).cast("double"),
        F.count(training_value).over(series_window),
    )
    predictions = split_by_date(daily_df, periods).withColumns(
        {"actual": F.col(label), "predicted": mean}
    )
    return _cast_and_fill_nulls(
        predictions.filter(in_split("test")), [*by, DAY], ["actual", "predicted"]
    )


def predict_by_series(
    daily_df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    label: str,
    settings: ForestSettings,
    periods: Periods = Periods(),
) -> DataFrame:
    """Fit one forest per series on its ``training_days`` and predict its test days.

    Predictions are null for a series with no training data. Null inputs are treated as 0.
    """
    training_days = (
        F.count_if(in_split("train")).over(Window.partitionBy(*by)).cast("int")
    )
    model_df = materialize(
        _prepare_model_input(daily_df, by, features, label, periods).withColumn(
            "training_days", training_days
        )
    )
    forests = fit_forest(
        model_df.filter(in_split("train")), features, "actual", settings, by=by
    )
    return forests.predict(
        model_df.filter(in_split("test")), [DAY, "training_days", "actual"]
    )


def predict_pooled(
    daily_df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    label: str,
    settings: ForestSettings,
    periods: Periods = Periods(),
) -> tuple[PooledForest | None, DataFrame]:
    """Fit a single forest on the training days of all series and return it with its predictions.

    Series not seen in training are also scored. Null inputs are treated as 0.
    """
    model_df = materialize(_prepare_model_input(daily_df, by, features, label, periods))
    model = fit_pooled_forest(
        model_df.filter(in_split("train")), features, "actual", settings
    )
    if model is None:
        return None, model_df.filter(F.lit(False)).select(
            *by, DAY, "actual", F.col("actual").alias("predicted")
        )
    return model, model.predict(model_df.filter(in_split("test"))).select(
        *by, DAY, "actual", "predicted"
    )


def predict_with_monthly_refits(
    daily_df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: ForestSettings,
    periods: Periods = Periods(),
    oversampling: Oversampling = Oversampling(),
) -> DataFrame:
    """Predict each test month of one series with a forest fitted on the ``training_days`` before its ``refit_date``.

    All months are fitted in the same job. Unlabelled days are scored but excluded from training, and months
    with no training data are skipped.
    """
    period_df = daily_df.filter(
        in_period(DAY, Period(periods.train.first, periods.test.last))
    )
    month = F.trunc(DAY, "month").alias("refit_date")
    prior_months = Window.orderBy(F.unix_date("refit_date")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    model_df = select_features(
        period_df.withColumnRenamed(label, "actual"),
        [DAY, month],
        [*features, "actual"],
    )
    model_df = materialize(
        model_df.withColumn(
            "training_days", F.count("actual").over(prior_months).cast("int")
        )
    )

    refit_dates = month_starts(F.lit(periods.test.first), F.lit(periods.test.last))
    train_df = model_df.withColumn("refit_date", F.explode(refit_dates)).filter(
        F.col(DAY) < F.col("refit_date")
    )
    oversampled_df = oversample_peaks(train_df, "actual", oversampling)
    forests = fit_forest(
        oversampled_df, features, "actual", settings, by=["refit_date"]
    )
    test_df = model_df.filter(
        in_period(DAY, periods.test) & (F.col("training_days") > 0)
    )
    predictions = forests.predict(test_df, [DAY, "training_days", "actual"])
    return predictions.select(DAY, "refit_date", "training_days", "actual", "predicted")


def _prepare_model_input(
    daily_df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    label: str,
    periods: Periods,
) -> DataFrame:
    split_df = split_by_date(daily_df, periods).withColumnRenamed(label, "actual")
    return _cast_and_fill_nulls(split_df, [*by, DAY, SPLIT], [*features, "actual"])


def _cast_and_fill_nulls(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    return fill_nulls(select_features(df, key_cols, value_cols), value_cols)
