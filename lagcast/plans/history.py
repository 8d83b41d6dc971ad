"""Point-in-time fraud loss history, using only the labels available on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.columns import DAY, KNOWN_DAY, LOSS, MCC, MERCHANT, TARGET_DAY
from lagcast.config import FeatureSettings
from lagcast.operators import history
from lagcast.operators.series import backfill, fill_nulls, with_row_index
from lagcast.plans import inputs

_DEFAULTS = FeatureSettings()


def known_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily loss totals for the preceding 14 days, as of each target day."""
    return history.compute_known_daily_totals(
        inputs.payments(spark, data_dir), lookback=max(_DEFAULTS.rolling_windows)
    )


def known_totals_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily loss totals for all preceding days, as of each target day."""
    return history.compute_known_daily_totals(
        inputs.payments(spark, data_dir), lookback=None
    )


def known_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 7- and 14-day rolling statistics of the daily loss, as of each target day."""
    return history.known_history(
        inputs.payments(spark, data_dir), windows=_DEFAULTS.rolling_windows
    )


def known_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1-, 7- and 14-day lags of the daily loss, as of each target day."""
    return history.known_history(inputs.payments(spark, data_dir), lags=_DEFAULTS.lags)


def known_lag_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that contribute to each day's lag features, for auditing label leakage."""
    lagged_df = history.join_lagged_days(
        inputs.payments(spark, data_dir), _DEFAULTS.lags
    )
    return lagged_df.select(
        TARGET_DAY, "lag_days", "id", KNOWN_DAY, F.col(LOSS).alias("loss")
    )


def known_history_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time rolling loss statistics and lags for each merchant and day with payments."""
    payments = inputs.payments(spark, data_dir)
    return history.known_history(
        payments, _DEFAULTS.rolling_windows, _DEFAULTS.lags, by=[MERCHANT]
    )


def filled_fraud_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's final loss and 13 point-in-time features, with nulls counted and imputed."""
    payments = inputs.payments(spark, data_dir)
    history_df = history.known_history(
        payments, _DEFAULTS.rolling_windows, _DEFAULTS.lags, with_final=True
    )
    daily_df = history_df.withColumnRenamed(TARGET_DAY, DAY)
    value_cols = [name for name in daily_df.columns if name != DAY]
    counted_df = daily_df.withColumn(
        "filled_values", sum(F.isnull(name).cast("int") for name in value_cols)
    )
    return fill_nulls(backfill(counted_df, value_cols, DAY), value_cols)


def filled_lags_by_mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time loss lags per MCC, with nulls backfilled within each series."""
    lags_df = history.known_history(
        inputs.payments(spark, data_dir), lags=_DEFAULTS.lags, by=[MCC]
    )
    value_cols = [name for name in lags_df.columns if name not in (MCC, TARGET_DAY)]
    filled_df = with_row_index(
        backfill(lags_df, value_cols, TARGET_DAY, [MCC]),
        [TARGET_DAY],
        "series_position",
        [MCC],
    )
    return filled_df.select(MCC, TARGET_DAY, "series_position", *value_cols)
