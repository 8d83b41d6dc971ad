"""Measure label delay (the time taken to confirm fraud) and correct recent totals for it.

Losses on recent days are understated because their late-arriving labels are still missing. The delay curve gives
the cumulative share of fraud labelled after each number of days, and a day's loss is divided by the share for its age.
A curve has one point per whole day of delay, so its size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagcast.columns import CORRECTED_LOSS, DAY, LABEL_TIME, LOSS, TIME
from lagcast.functions.calendar import clipped_age, label_delay
from lagcast.functions.numeric import named
from lagcast.operators.joins import as_of_join
from lagcast.operators.payments import filter_confirmed_fraud

AGE = "age_days"
DELAY = "delay_days"
FACTOR = "correction_factor"


def compute_label_delays(payments: DataFrame) -> DataFrame:
    """Return confirmed fraud with ``label_delay_days`` and its floor, ``delay_days``; both null without a label time."""
    delay = label_delay(TIME, LABEL_TIME)
    return filter_confirmed_fraud(payments).withColumns(
        {"label_delay_days": delay, DELAY: F.floor(delay).cast("int")}
    )


def build_delay_histogram(train_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``labelled_count`` per observed delay, including null and negative delays, along with ``total_fraud``."""
    counts_df = (
        compute_label_delays(train_df)
        .groupBy(*by, DELAY)
        .agg(F.count("*").alias("labelled_count"))
    )
    return counts_df.withColumn(
        "total_fraud", F.sum("labelled_count").over(Window.partitionBy(*by))
    )


def fit_delay_curve(train_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the cumulative share of fraud labelled within each delay, as ``correction_factor`` and ``pct_labelled``.

    The curve has one point per observed non-negative delay. Fraud whose label time is null or earlier than
    the payment is treated as labelled immediately, so every curve ends at 100%.
    """
    cumulative_window = Window.partitionBy(*by).orderBy(F.col(DELAY).asc_nulls_first())
    cumulative_count = F.sum("labelled_count").over(cumulative_window)
    total = F.col("total_fraud")
    return (
        build_delay_histogram(train_df, by)
        .withColumns(
            {
                FACTOR: cumulative_count / total,
                "pct_labelled": 100 * cumulative_count / total,
            }
        )
        .filter(F.col(DELAY) >= 0)
    )


def join_delay_curve(
    daily_df: DataFrame, curve: DataFrame, as_of: date, by: Sequence[str] = ()
) -> DataFrame:
    """Add each day's ``age_days`` on ``as_of``, and as-of join the nearest curve point at or before that age.

    The join adds ``delay_days`` and ``correction_factor``, which are null if no point matches.
    """
    points = curve.select(*by, F.col(DELAY).alias(AGE), DELAY, FACTOR)
    return as_of_join(
        daily_df.withColumn(AGE, F.datediff(F.lit(as_of), DAY)), points, by, AGE
    )


def correct_for_delay(
    daily_df: DataFrame, curve: DataFrame, as_of: date, match: str = "exact"
) -> DataFrame:
    """Scale up a single daily loss series to account for the labels still missing on ``as_of``.

    Adds ``days_since_transaction`` (capped at the curve's maximum delay), the correction factor and the corrected loss.
    ``match="exact"`` requires a curve point at exactly that age, while ``"asof"`` forward-fills gaps in the curve.
    """
    if match not in ("exact", "asof"):
        raise ValueError(f"match must be exact or asof; got {match!r}")
    # Only a curve's last point has a factor of 1.
    age = clipped_age(F.col(AGE), cap=F.when(F.col(FACTOR) == 1, F.col(DELAY)))
    factor = (
        F.when(age == F.col(DELAY), F.col(FACTOR))
        if match == "exact"
        else F.col(FACTOR)
    )
    correction_cols = {
        "days_since_transaction": age,
        FACTOR: factor,
        CORRECTED_LOSS: F.col(LOSS) / factor,
    }
    return join_delay_curve(daily_df, curve, as_of).select(
        *daily_df.columns, *named(correction_cols)
    )


def estimate_final_totals(
    daily_df: DataFrame,
    curve: DataFrame,
    as_of: date,
    observed_col: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate final totals from ``observed_col``, the totals known on ``as_of``, using one curve per ``by`` key.

    Adds the uncapped ``age_days``, the factor of the nearest point at or before it, and the estimate in ``output_col``.
    """
    return (
        join_delay_curve(daily_df, curve, as_of, by)
        .drop(DELAY)
        .withColumn(output_col, F.col(observed_col) / F.col(FACTOR))
    )
