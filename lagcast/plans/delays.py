"""Fraud label delays and delay-corrected daily losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.columns import CORRECTED_LOSS, DAY, KNOWN_DAY, LABEL_TIME, LOSS, MCC
from lagcast.config import Periods
from lagcast.functions.numeric import approximate_quantiles, money_total
from lagcast.operators import delay
from lagcast.operators.daily import aggregate_by_day, volume
from lagcast.operators.delay import DELAY
from lagcast.operators.model_table import filter_training_extract
from lagcast.operators.payments import filter_by_period
from lagcast.plans import inputs


def fraud_label_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label delay for each confirmed fraud in the training data."""
    return delay.compute_label_delays(
        inputs.read_training_payments(spark, data_dir)
    ).select("id", "label_delay_days", DELAY)


def label_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent training payments by label delay in days, including null and negative delays."""
    return delay.build_delay_histogram(inputs.read_training_payments(spark, data_dir))


def labelling_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative percentage of training fraud labelled, by delay in days."""
    return delay.fit_delay_curve(inputs.read_training_payments(spark, data_dir)).select(
        DELAY, "pct_labelled"
    )


def labelling_curve_by_mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a label delay curve for each merchant category."""
    return delay.fit_delay_curve(
        inputs.read_training_payments(spark, data_dir), [MCC]
    ).drop(delay.FACTOR)


def label_delay_quantiles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Estimate the monthly median and 95th percentile label delay, to check for drift in the delay curve."""
    delays = delay.compute_label_delays(inputs.payments(spark, data_dir)).filter(
        F.col(LABEL_TIME).isNotNull()
    )
    quantiles = approximate_quantiles("label_delay_days", [0.5, 0.95], rank_error)
    return delays.groupBy(F.trunc(DAY, "month").alias("transaction_month")).agg(
        F.count("*").alias("fraud_rows"),
        quantiles[0].alias("median_delay_days"),
        quantiles[1].alias("p95_delay_days"),
    )


def corrected_daily_fraud(
    spark: SparkSession, data_dir: str, periods: Periods = Periods()
) -> DataFrame:
    """Scale up daily losses to account for labels that had not arrived by the extract date."""
    payments = inputs.payments(spark, data_dir)
    curve = delay.fit_delay_curve(filter_training_extract(payments))
    return delay.correct_for_delay(
        volume(payments).select(DAY, LOSS), curve, periods.extracted_on
    )


def corrected_fraud_by_mcc(
    spark: SparkSession, data_dir: str, periods: Periods = Periods()
) -> DataFrame:
    """Correct each category's daily losses using its own delay curve."""
    payments = inputs.payments(spark, data_dir)
    daily_losses = volume(payments, [MCC]).select(MCC, DAY, LOSS)
    curves = delay.fit_delay_curve(filter_training_extract(payments), [MCC])
    return delay.estimate_final_totals(
        daily_losses, curves, periods.extracted_on, LOSS, CORRECTED_LOSS, by=[MCC]
    )


def delay_correction_backtest(
    spark: SparkSession, data_dir: str, periods: Periods = Periods()
) -> DataFrame:
    """Compare each test day's final loss with an estimate from the labels known at the end of the test period."""
    payments = inputs.payments(spark, data_dir)
    cutoff = periods.test.last
    # Treat labels without a timestamp as known immediately, consistent with the delay curve.
    known_loss = F.when(
        F.col(KNOWN_DAY).isNull() | (F.col(KNOWN_DAY) <= cutoff), F.col(LOSS)
    )
    aggregations = {
        "final_loss": money_total(LOSS),
        "known_loss": money_total(known_loss),
    }
    daily_losses = aggregate_by_day(
        filter_by_period(payments, periods.test), aggregations
    )
    curve = delay.fit_delay_curve(filter_training_extract(payments))
    return delay.estimate_final_totals(
        daily_losses, curve, cutoff, "known_loss", "estimated_loss"
    )
