"""Transaction-level features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.columns import AMOUNT, DAY, LOSS, MCC, MERCHANT, TIME
from lagcast.config import FeatureSettings
from lagcast.functions.calendar import calendar_parts
from lagcast.functions.numeric import named
from lagcast.operators.daily import count_events_by_day
from lagcast.operators.history import with_card_history
from lagcast.operators.joins import assemble_features
from lagcast.operators.merchants import with_merchant_features
from lagcast.operators.model_table import filter_training_extract
from lagcast.operators.payments import cancellations, decline_flags, match_watchlist
from lagcast.operators.risk import RANK, with_category_risk
from lagcast.plans import inputs


def transaction_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's label (fraud, genuine or unknown) and fraud loss."""
    return inputs.payments(spark, data_dir).select(
        "id", "fraud_label", "fraud_amount", "transaction_accepted", LOSS
    )


def transaction_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's calendar fields, cyclical day and month encodings, and weekend flag."""
    return inputs.payments(spark, data_dir).select("id", *named(calendar_parts(TIME)))


def transaction_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's decline flags, remote flag and the total card cancellations on its date."""
    daily_cancellations = count_events_by_day(
        cancellations(inputs.card_status(spark, data_dir)), DAY
    )
    return assemble_features(
        inputs.payments(spark, data_dir), daily_cancellations, on=DAY
    ).select(
        "id",
        DAY,
        *named(decline_flags()),
        "is_remote",
        F.col("events").alias("daily_cancellations"),
    )


def transaction_merchant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's merchant with its first-seen date, size class and new-merchant flag."""
    payments = with_merchant_features(
        inputs.payments(spark, data_dir), FeatureSettings().small_merchant_cutoff
    )
    return payments.select(
        "id",
        MERCHANT,
        "first_seen_date",
        "is_new_merchant",
        "small_merchant",
        "big_merchant",
    )


def transaction_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each payment by its category's fraud risk, computed from the training extract only."""
    payments = inputs.payments(spark, data_dir)
    rated_df = with_category_risk(
        payments, inputs.build_category_risk(filter_training_extract(payments))
    )
    return rated_df.select(
        "id", MCC, RANK, "penalized_operation_amount", "is_high_risk_merchant"
    )


def transaction_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its card's prior fraud history, as of the transaction date."""
    payments = with_card_history(inputs.payments(spark, data_dir))
    return payments.select("id", DAY, "known_rows", "known_fraud_rows", "known_loss")


def watchlist_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose merchant name matches the watchlist, with one row per matching rule."""
    return match_watchlist(inputs.payments(spark, data_dir)).select(
        "id", "watch", MERCHANT, AMOUNT
    )
