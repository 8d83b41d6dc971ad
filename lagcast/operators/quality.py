"""Data quality checks for invalid and duplicate payment records that silently distort features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagcast.columns import (
    AMOUNT,
    CARD,
    DAY,
    EXTRACT,
    LABEL_TIME,
    LOSS,
    MCC,
    MERCHANT,
    TIME,
)
from lagcast.config import FeatureSettings, Period
from lagcast.functions.calendar import in_period
from lagcast.functions.numeric import money_total
from lagcast.operators.payments import label_payments
from lagcast.sources.schemas import PAYMENTS


def quality_checks(period: Period) -> dict[str, Column]:
    """Map each check name to its failure condition on labelled payments."""
    has_label = F.col("fraud_sp").isNotNull()
    has_label_time = F.col(LABEL_TIME).isNotNull()
    return {
        "null_amount": F.isnull(AMOUNT),
        "null_card": F.isnull(CARD),
        "null_merchant": F.isnull(MERCHANT),
        "null_mcc": F.isnull(MCC),
        "other_status": F.col("transaction_accepted") + F.col("transaction_rejected")
        == 0,
        "label_without_time": has_label & ~has_label_time,
        "time_without_label": has_label_time & ~has_label,
        "label_too_early": F.col(LABEL_TIME) < F.col(TIME),
        "outside_period": ~in_period(DAY, period),
    }


def count_check_failures(payments: DataFrame, period: Period) -> DataFrame:
    """Count ``failed_rows`` and ``total_rows`` per check in a single scan, including checks with no failures."""
    checks = quality_checks(period)
    counts = payments.agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(condition).alias(name) for name, condition in checks.items()],
    )
    return counts.unpivot("total_rows", list(checks), "check_name", "failed_rows")


def summarize_duplicates_by_day(
    payments: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Summarize how much exact duplicates inflate each date's totals; n identical rows count as n - 1 duplicates.

    ``payments`` holds the raw rows of both extracts. ``in_both_extracts`` counts the distinct payments
    that appear in both.
    """
    is_training = F.col(EXTRACT) == "train"
    duplicates = (
        payments.groupBy(*PAYMENTS.names)
        .agg(
            (F.count("*") - 1).alias("surplus"),
            (F.bool_or(is_training) & F.bool_or(~is_training)).alias("shared"),
        )
        .filter(F.col("surplus") > 0)
    )
    duplicate_count = F.col("surplus").cast("decimal(19,0)")
    return (
        label_payments(duplicates, settings)
        .groupBy(DAY)
        .agg(
            F.sum("surplus").alias("surplus_rows"),
            money_total(duplicate_count * F.col(AMOUNT)).alias("surplus_amount"),
            money_total(duplicate_count * F.col(LOSS)).alias("surplus_loss"),
            F.count_if("shared").alias("in_both_extracts"),
        )
    )
