"""Peak-day oversampling and cross-validation fold assignment for daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagcast.columns import DAY
from lagcast.config import Oversampling
from lagcast.functions.numeric import flag
from lagcast.operators.series import with_row_index

FOLD = "fold"


def oversample_peaks(
    days: DataFrame, label: str, oversampling: Oversampling = Oversampling()
) -> DataFrame:
    """Oversample rare high-loss days, adding ``is_peak`` and ``copy_number``. Days with a null label are dropped."""
    is_peak = F.col(label) > oversampling.threshold
    copy_numbers = F.sequence(
        F.lit(1), F.when(is_peak, oversampling.copies).otherwise(1)
    )
    labelled = days.filter(F.col(label).isNotNull())
    return labelled.select(
        "*",
        flag(is_peak).alias("is_peak"),
        F.explode(copy_numbers).alias("copy_number"),
    )


def assign_folds(
    df: DataFrame, order_by: Sequence[str], folds: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Split each series into contiguous folds, numbered from 0 in ``fold``, with the larger folds first."""
    return df.withColumn(
        FOLD, F.ntile(folds).over(Window.partitionBy(*by).orderBy(*order_by)) - 1
    )


def oversample_then_fold(
    days: DataFrame,
    label: str,
    oversampling: Oversampling = Oversampling(),
    folds: int = 3,
) -> DataFrame:
    """Oversample, then assign folds in ``row_position`` order: non-peak days first, then each copy of the peak days.

    Copies of the same day can land in different folds, and this leakage makes the validation error optimistic.
    """
    order_by = ["is_peak", "copy_number", DAY]
    indexed_df = with_row_index(
        oversample_peaks(days, label, oversampling), order_by, "row_position"
    )
    return assign_folds(indexed_df, order_by, folds).withColumn(
        "row_position", F.col("row_position").cast("long")
    )


def fold_then_oversample(
    days: DataFrame,
    label: str,
    oversampling: Oversampling = Oversampling(),
    folds: int = 3,
    by: Sequence[str] = (),
) -> DataFrame:
    """Split each series' labelled days into folds by date, then oversample peaks so that copies share a fold."""
    folds_df = assign_folds(days.filter(F.col(label).isNotNull()), [DAY], folds, by)
    return oversample_peaks(folds_df, label, oversampling)
