"""Build model inputs from labelled payments: imputed daily rows, a delay-corrected target and a train/test split."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagcast.columns import CORRECTED_LOSS, DAY, EXTRACT, LOSS, SPLIT
from lagcast.config import ForecastSettings, Periods
from lagcast.functions.calendar import data_split
from lagcast.operators.daily import build_daily_features, volume
from lagcast.operators.delay import FACTOR, correct_for_delay, fit_delay_curve
from lagcast.operators.series import backfill, fill_nulls
from lagcast.session import run_concurrently, materialize

# The date, the target and columns derived from the target. All other model table columns are features.
NON_FEATURE_COLUMNS = (DAY, LOSS, "days_since_transaction", FACTOR, CORRECTED_LOSS)


def filter_training_extract(payments: DataFrame) -> DataFrame:
    """Filter payments to the training extract. Spark prunes the other extract's scan from the plan."""
    return payments.filter(F.col(EXTRACT) == "train")


def build_model_table(
    payments: DataFrame,
    card_status: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Build one row per date with its metrics, point-in-time history and corrected loss (64 columns by default).

    Category risk and the label delay curve are fitted on the training extract only.
    """
    daily_df, delay_curve = run_concurrently(
        payments.sparkSession,
        lambda: build_daily_features(
            payments, card_status, settings.features, with_history=True
        ),
        lambda: materialize(fit_delay_curve(filter_training_extract(payments))),
    )
    return _fill_and_correct(daily_df, delay_curve, settings)


def build_target(
    payments: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Build the loss and correction columns of :func:`build_model_table` without computing its features."""
    return _fill_and_correct(
        volume(payments).select(DAY, LOSS),
        fit_delay_curve(filter_training_extract(payments)),
        settings,
    )


def feature_columns(model_table: DataFrame) -> list[str]:
    """Return the names of the candidate feature columns (59 by default)."""
    return [name for name in model_table.columns if name not in NON_FEATURE_COLUMNS]


def split_by_date(daily_df: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Assign each row to the training or test period in ``data_split``, dropping rows outside both."""
    return daily_df.withColumn(SPLIT, data_split(DAY, periods)).filter(
        F.col(SPLIT).isNotNull()
    )


def in_split(split: Literal["train", "test"]) -> Column:
    """Return a predicate matching the rows of :func:`split_by_date` that belong to ``split``."""
    return F.col(SPLIT) == split


def select_features(
    df: DataFrame, keys: Sequence[Column | str], value_columns: Sequence[str]
) -> DataFrame:
    """Select ``keys`` unchanged and cast the features and label in ``value_columns`` to double."""
    return df.select(*keys, *[F.col(name).cast("double") for name in value_columns])


def build_model_matrix(
    model_table: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return the training and test days, with the model's features and the corrected loss as doubles.

    Every test day must be scored and evaluated, so its nulls are backfilled from later test days or set to 0. On
    training days, null features become 0 and a null target stays null, which excludes the row from training.
    """
    value_columns = [*settings.model_features, CORRECTED_LOSS]
    daily_df = select_features(
        split_by_date(model_table, settings.periods), [DAY, SPLIT], value_columns
    )
    is_test = in_split("test")
    if settings.features.fill == "backfill":
        # Test days share one window partition. Each training day gets its own, so it is never backfilled.
        daily_df = backfill(
            daily_df.withColumn("series", F.when(~is_test, F.col(DAY))),
            value_columns,
            DAY,
            by=["series"],
        )
    target = F.coalesce(CORRECTED_LOSS, F.when(is_test, 0.0))
    return (
        fill_nulls(daily_df, settings.model_features)
        .withColumn(CORRECTED_LOSS, target)
        .drop("series")
    )


def _fill_and_correct(
    daily_df: DataFrame, delay_curve: DataFrame, settings: ForecastSettings
) -> DataFrame:
    metrics = [
        field.name for field in daily_df.schema if field.nullable and field.name != DAY
    ]
    filled = (
        backfill(daily_df, metrics, DAY)
        if settings.features.fill == "backfill"
        else fill_nulls(daily_df, metrics)
    )
    return correct_for_delay(
        filled,
        delay_curve,
        settings.periods.extracted_on,
        settings.features.curve_match,
    )
