"""Fraud rates, risk ranks and high-risk thresholds for categories or merchants.

Rates are percentages rounded to four decimals, so there are at most 1,000,001 distinct values. Ranks and exact
quantiles are computed on this bounded histogram of rates rather than by sorting the groups themselves. The same
operators therefore scale from 300 categories to a billion merchants.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lagcast.columns import AMOUNT, DAY, KNOWN_DAY, MCC
from lagcast.functions.calendar import month_starts
from lagcast.functions.labels import risk_weighted_amount
from lagcast.functions.numeric import approximate_quantiles, flag, named, rounded_ratio
from lagcast.operators.joins import join_dimension, union_by_name
from lagcast.session import materialize

RATE = "fraud_rate"
RANK = "fraud_risk_rank"
THRESHOLD = "rate_threshold"


def fraud_rate(fraud_count: Column, tx_count: Column) -> Column:
    """Return the percentage of payments that are fraudulent, rounded to four decimals."""
    return rounded_ratio(100 * fraud_count, tx_count)


def compute_fraud_rates(payments: DataFrame, key: str) -> DataFrame:
    """Compute ``tx_count``, ``fraud_count`` and ``fraud_rate`` per group. Unlabelled payments count as non-fraud."""
    counts = payments.groupBy(key).agg(
        F.count("*").alias("tx_count"), F.count_if("is_fraud").alias("fraud_count")
    )
    return counts.withColumn(RATE, fraud_rate(F.col("fraud_count"), F.col("tx_count")))


def with_risk_rank(
    rates: DataFrame, by: Sequence[str] = (), quantile: float | None = None
) -> DataFrame:
    """Add ``fraud_risk_rank``, the dense rank of the rate within ``by``. Rank 1 is the lowest risk.

    If ``quantile`` is given, also add that exact quantile as ``rate_threshold``, weighting all groups equally.
    """
    rate_window = Window.partitionBy(*by).orderBy(RATE)
    risk_columns = {RANK: F.row_number().over(rate_window)}
    if quantile is not None:
        risk_columns[THRESHOLD] = quantile_threshold(rate_window, quantile)
    join_keys = [*by, RATE]
    ranks = rates.groupBy(*join_keys).count().select(*join_keys, *named(risk_columns))
    return rates.join(ranks if by else F.broadcast(ranks), join_keys, "left").select(
        *rates.columns, *risk_columns
    )


def quantile_threshold(rate_window: WindowSpec, quantile: float) -> Column:
    """Return the lowest rate in a histogram at which the cumulative fraction of groups reaches ``quantile``."""
    unbounded_window = rate_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Use a decimal so that floating-point error cannot push quantile * count just above an integer.
    quantile_rank = F.sum("count").over(unbounded_window) * F.lit(
        Decimal(str(quantile))
    )
    return F.min(
        F.when(F.sum("count").over(rate_window) >= quantile_rank, F.col(RATE))
    ).over(unbounded_window)


def approximate_threshold(
    rates: DataFrame, quantile: float, rank_error: float
) -> Column:
    """Approximate the ``quantile`` of the rates within ``rank_error``, as a scalar subquery usable in any DataFrame."""
    return rates.agg(approximate_quantiles(RATE, quantile, rank_error)).scalar()


def with_high_risk_flag(rates: DataFrame) -> DataFrame:
    """Add ``is_high_risk``, flagging rates at or above their ``rate_threshold``."""
    return rates.withColumn("is_high_risk", flag(F.col(RATE) >= F.col(THRESHOLD)))


def build_risk_dimension(train_df: DataFrame, key: str, quantile: float) -> DataFrame:
    """Build the risk dimension for ``key``, with each group's counts, rate, rank, threshold and high-risk flag."""
    return with_high_risk_flag(
        with_risk_rank(compute_fraud_rates(train_df, key), quantile=quantile)
    )


def build_risk_dimension_from_totals(
    totals: DataFrame, key: str, quantile: float
) -> DataFrame:
    """Like :func:`build_risk_dimension`, but from pre-aggregated ``total_tx`` and ``fraud_tx`` training counts."""
    rates = totals.groupBy(key).agg(
        fraud_rate(F.sum("fraud_tx"), F.sum("total_tx")).alias(RATE)
    )
    return with_high_risk_flag(with_risk_rank(rates, quantile=quantile))


def with_category_risk(payments: DataFrame, category_risk: DataFrame) -> DataFrame:
    """Add the category risk rank, risk-weighted amount and high-risk flag to each payment.

    Payments with a null category, or one not seen in training, have a null rank and are not high-risk.
    """
    dimension = category_risk.select(
        MCC, RANK, F.col("is_high_risk").alias("is_high_risk_merchant")
    )
    return with_weighted_amount(
        join_dimension(
            payments, dimension, [MCC], defaults={"is_high_risk_merchant": 0}
        )
    )


def with_weighted_amount(payments: DataFrame) -> DataFrame:
    """Add ``penalized_operation_amount`` to payments that have a risk rank column."""
    return payments.withColumn(
        "penalized_operation_amount", risk_weighted_amount(F.col(AMOUNT), F.col(RANK))
    )


def compute_monthly_known_risk(payments: DataFrame, key: str) -> DataFrame:
    """Compute each group's point-in-time rate and rank as of the first day of every month with payments.

    All earlier payments are counted, but a payment counts as fraud only once its label has arrived.
    """
    month = F.trunc(DAY, "month")
    labelled_by = F.add_months(F.trunc(F.date_sub(KNOWN_DAY, 1), "month"), 1)
    cohorts = materialize(
        payments.groupBy(
            key,
            month.alias("month"),
            F.when(F.col("is_fraud"), labelled_by).alias("labelled_by"),
        ).count()
    )

    # Each cohort adds to its group's payment count on one date, and to its known fraud count on that date or later.
    effective_date = F.add_months("month", 1)
    payment_deltas = cohorts.select(
        key, effective_date.alias("since"), F.col("count").alias("payments")
    )
    fraud_deltas = cohorts.filter(F.col("labelled_by").isNotNull()).select(
        key,
        F.greatest(effective_date, "labelled_by").alias("since"),
        F.col("count").alias("frauds"),
    )
    deltas = (
        union_by_name(payment_deltas, fraud_deltas)
        .groupBy(key, "since")
        .agg(F.sum("payments").alias("payments"), F.sum("frauds").alias("frauds"))
    )

    history_window = Window.partitionBy(key).orderBy("since")
    running_totals = deltas.select(
        key,
        "since",
        F.add_months(F.lead("since").over(history_window), -1).alias("until"),
        F.sum("payments").over(history_window).alias("tx_count"),
        F.zeroifnull(F.sum("frauds").over(history_window)).alias("known_fraud_count"),
    ).withColumn("until", F.least("until", cohorts.agg(F.max("month")).scalar()))

    months = cohorts.select(F.col("month").alias("as_of_date")).distinct()
    rates = (
        running_totals.filter(F.col("since") <= F.col("until"))
        .withColumn("as_of_date", F.explode(month_starts("since", "until")))
        .join(F.broadcast(months), "as_of_date", "left_semi")
        .select("as_of_date", key, "tx_count", "known_fraud_count")
        .withColumn(RATE, fraud_rate(F.col("known_fraud_count"), F.col("tx_count")))
    )
    return with_risk_rank(rates, by=["as_of_date"])
