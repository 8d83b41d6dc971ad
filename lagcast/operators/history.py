"""Point-in-time features: the losses of earlier days as known on each target day.

A past day's loss keeps changing as its labels arrive, so a window over the final daily series would leak future
labels. A payment is known from its label date onward, regardless of the label's value, and is never known if that
date is null. A past day whose known payments are all genuine has a total of 0, while a day with no known
payments has no total.

Payments are never cross-joined with dates. They are pre-aggregated by day and label delay, which leaves a few
rows per day. Only those rows are exploded over the later days they apply to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagcast.columns import CARD, DAY, KNOWN_DAY, LOSS, MONEY_TYPE, TARGET_DAY
from lagcast.functions.calendar import first_known_offset, within_lookback
from lagcast.functions.numeric import money_sum, named
from lagcast.operators.joins import as_of_join
from lagcast.session import grouping_tasks, materialize


def build_date_spine(payments: DataFrame) -> DataFrame:
    """Return the distinct payment dates as ``target_day``. With one row per date, the result is safe to broadcast."""
    return payments.select(F.col(DAY).alias(TARGET_DAY)).distinct()


def compute_known_daily_totals(
    payments: DataFrame, lookback: int | None = 14, value_col: str = LOSS
) -> DataFrame:
    """Compute ``known_rows`` and ``daily_fraud_sum`` for each ``past_day`` as of each ``target_day``.

    ``lookback`` limits the history in calendar days; ``None`` means unbounded.
    """
    arrivals = materialize(_aggregate_label_arrivals(payments, [], value_col, lookback))
    spine = build_date_spine(arrivals)
    last_offset = (
        F.datediff(spine.agg(F.max(TARGET_DAY)).scalar(), DAY)
        if lookback is None
        else F.lit(lookback)
    )
    return (
        compute_point_in_time_totals(
            arrivals.withColumn("last_offset", last_offset), []
        )
        .filter(F.col("offset") > 0)
        .join(F.broadcast(spine), TARGET_DAY, "left_semi")
        .select(
            TARGET_DAY,
            F.col(DAY).alias("past_day"),
            "known_rows",
            F.col("total").alias("daily_fraud_sum"),
        )
    )


def known_history(
    payments: DataFrame,
    windows: Sequence[int] = (),
    lags: Sequence[int] = (),
    by: Sequence[str] = (),
    value_col: str = LOSS,
    with_final: bool = False,
) -> DataFrame:
    """Compute rolling statistics and lags of the known daily totals for each ``by`` key and payment date.

    Windows and lags are in calendar days, and missing days are not forward-filled. ``with_final`` adds the day's
    final total of ``value_col``, regardless of label date. The payments are scanned once and never joined.
    """
    tasks = grouping_tasks(payments) if by else None
    if by:
        # Repartition first: map-side aggregation could create a group for nearly every payment a task reads.
        payments = payments.repartition(tasks, *by, DAY)
    arrivals = _aggregate_label_arrivals(
        payments, by, value_col, max([*windows, *lags, 1])
    )
    return history_from_arrivals(
        arrivals,
        windows,
        lags,
        by,
        final=value_col if with_final else None,
        tasks=tasks,
    )


def history_from_arrivals(
    arrivals: DataFrame,
    windows: Sequence[int],
    lags: Sequence[int],
    by: Sequence[str] = (),
    final: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Compute :func:`known_history` from ``rows`` and ``total`` pre-aggregated by day and :func:`arrival_offset`.

    ``final`` names an output column for the day's final total. ``tasks`` is the number of partitions for the ``by``
    series; by default it is derived from the row count of ``arrivals``.
    """
    arrivals = arrivals.withColumn("last_offset", F.lit(max([*windows, *lags, 1])))
    if by:
        # A series now has at most lookback + 1 rows per day, so it can stay in one partition for the remaining steps.
        totals = compute_point_in_time_totals(
            arrivals.repartition(tasks or grouping_tasks(arrivals), *by), by
        )
    else:
        # Sort for determinism: row order affects the last bit of a standard deviation, which can change a forest.
        totals = (
            compute_point_in_time_totals(arrivals, by)
            .repartition(TARGET_DAY)
            .sortWithinPartitions("offset")
        )
    features = {final: lagged_total(0)} if final else {}
    for window in windows:
        features |= rolling_stats(window)
    for lag in lags:
        features[f"lag_{lag}"] = lagged_total(lag)
    return (
        totals.groupBy(*by, TARGET_DAY)
        .agg(F.min("offset").alias("nearest_offset"), *named(features))
        .filter(F.col("nearest_offset") == 0)
        .drop("nearest_offset")
    )


def arrival_offset(lookback: int | None) -> Column:
    """Return the days until a payment is known as ``first_offset``; null if never known or beyond ``lookback``."""
    first_offset = first_known_offset(DAY, KNOWN_DAY)
    return (
        first_offset
        if lookback is None
        else F.when(first_offset <= lookback, first_offset)
    ).alias("first_offset")


def lagged_total(lag: int) -> Column:
    """Return an aggregate expression for the total exactly ``lag`` days earlier."""
    return F.max(F.when(F.col("offset") == lag, F.col("total")))


def rolling_stats(window: int) -> dict[str, Column]:
    """Return the mean, max, min, sum and sample standard deviation of the previous ``window`` days' totals."""
    total = F.when(within_lookback(F.col("offset"), window), F.col("total"))
    return {
        f"rolling_mean_{window}": F.try_divide(
            F.sum(total).cast("double"), F.count(total)
        ),
        f"rolling_max_{window}": F.max(total),
        f"rolling_min_{window}": F.min(total),
        f"rolling_sum_{window}": money_sum(total),
        f"rolling_std_{window}": F.stddev_samp(total),
    }


def compute_point_in_time_totals(arrivals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each day's ``known_rows`` and ``total`` as of every ``target_day`` up to ``last_offset`` days later.

    ``arrivals`` holds the ``rows`` and ``total`` of a day that become known ``first_offset`` days after it.
    Each day also gets one row at ``offset`` 0 with its final totals, including rows that are not yet known.
    """
    arrival_window = Window.partitionBy(*by, DAY).orderBy(
        F.col("first_offset").asc_nulls_last()
    )
    running_totals = arrivals.select(
        *by,
        DAY,
        "first_offset",
        F.least(F.lead("first_offset").over(arrival_window) - 1, "last_offset").alias(
            "last_offset"
        ),
        F.lead("rows").over(arrival_window).isNull().alias("is_final"),
        F.sum("rows").over(arrival_window).alias("known_rows"),
        F.sum("total").over(arrival_window).cast(MONEY_TYPE).alias("total"),
    )
    first = F.col("first_offset")
    last = F.col("last_offset")
    empty_array = F.array().cast("array<int>")
    offsets = F.concat(
        F.when(F.col("is_final"), F.array(F.lit(0))).otherwise(empty_array),
        F.when(first <= last, F.sequence(first, last)).otherwise(empty_array),
    )
    exploded = running_totals.select(
        *by, DAY, "known_rows", "total", F.explode(offsets).alias("offset")
    )
    return exploded.withColumn(TARGET_DAY, F.date_add(DAY, "offset"))


def join_lagged_days(payments: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Repeat each payment per lag, with a ``target_day`` that is ``lag_days`` later.

    A row is kept only if the target day has payments and the payment is known by then.
    """
    first_offset = first_known_offset(DAY, KNOWN_DAY)
    return (
        payments.filter(first_offset <= max(lags))
        .withColumn("lag_days", F.explode(F.lit(list(lags))))
        .filter(first_offset <= F.col("lag_days"))
        .withColumn(TARGET_DAY, F.date_add(DAY, "lag_days"))
        .join(F.broadcast(build_date_spine(payments)), TARGET_DAY, "left_semi")
    )


def with_card_history(payments: DataFrame) -> DataFrame:
    """Add the cumulative ``known_rows``, ``known_fraud_rows`` and ``known_loss`` of the card's earlier days.

    Values are as of the payment date. They are 0 if the card has no known history and null if the card is null.
    """
    has_card = F.col(CARD).isNotNull()
    known_from = F.date_add(DAY, first_known_offset(DAY, KNOWN_DAY))
    aggregates = {
        "known_rows": F.count("*"),
        "known_fraud_rows": F.count_if("is_fraud"),
        "known_loss": F.sum(LOSS),
    }
    cumulative_window = (
        Window.partitionBy(CARD).orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    )
    card_history = (
        payments.filter(has_card & F.col(KNOWN_DAY).isNotNull())
        .groupBy(CARD, known_from.alias(DAY))
        .agg(*named(aggregates))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in aggregates})
    )
    joined = as_of_join(payments, card_history, [CARD], DAY, skewed=True)
    return joined.withColumns(
        {name: F.when(has_card, F.zeroifnull(name)) for name in aggregates}
    )


def _aggregate_label_arrivals(
    payments: DataFrame, by: Sequence[str], value_col: str, lookback: int | None
) -> DataFrame:
    """Aggregate payments by day and label arrival offset, which is null if not known within ``lookback``."""
    return payments.groupBy(*by, DAY, arrival_offset(lookback)).agg(
        F.count("*").alias("rows"), F.sum(value_col).alias("total")
    )
