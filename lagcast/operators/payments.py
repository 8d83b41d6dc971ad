"""Row-level features and filters for payments and card status changes."""

from __future__ import annotations

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagcast.columns import AMOUNT, DAY, KNOWN_DAY, LABEL_TIME, LOSS, MERCHANT, TIME
from lagcast.config import FeatureSettings, Period
from lagcast.functions import labels
from lagcast.functions.calendar import utc_date
from lagcast.functions.names import matches_watchlist_entry


def label_payments(
    payments: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add the date, label, flag and loss columns that downstream operators require.

    This is a plain projection, so it works in batch and streaming queries, and Spark prunes unused columns.
    """
    status = F.col("response_status_cde")
    label = labels.ternary_label(F.col("fraud_sp"))
    accepted = labels.status_flag(status, settings.accepted_status)
    fraud_amount = labels.labelled_amount(label, F.col(AMOUNT))
    return payments.withColumns(
        {
            DAY: utc_date(TIME),
            KNOWN_DAY: utc_date(LABEL_TIME),
            "fraud_label": label,
            "is_fraud": label == labels.FRAUD,
            "fraud_amount": fraud_amount,
            "transaction_accepted": accepted,
            "transaction_rejected": labels.status_flag(
                status, settings.rejected_status
            ),
            "is_remote": labels.starts_with_flag(
                F.col("fraud_acceptor_cde"), settings.remote_prefix
            ),
            LOSS: labels.accepted_loss(accepted, fraud_amount),
        }
    )


def filter_by_period(payments: DataFrame, period: Period) -> DataFrame:
    """Filter payments to a period, using the source timestamp column to enable data skipping."""
    start, end = (
        datetime.combine(day, time(), UTC)
        for day in (period.first, period.last + timedelta(days=1))
    )
    return payments.filter((F.col(TIME) >= start) & (F.col(TIME) < end))


def decline_flags(settings: FeatureSettings = FeatureSettings()) -> dict[str, Column]:
    """Return a 0/1 flag for each decline reason, derived from the authorisation response code."""
    return labels.code_flags(
        labels.parse_integer(F.col("authorisation_response_cde")),
        settings.decline_codes,
    )


def watchlist_flags(settings: FeatureSettings = FeatureSettings()) -> dict[str, Column]:
    """Return a flag for each watchlist entry indicating whether the merchant name matches it."""
    return {
        entry.watch: matches_watchlist_entry(F.col(MERCHANT), entry)
        for entry in settings.name_watches
    }


def match_watchlist(
    payments: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return one row per payment and matching watchlist entry, with the entry's name in ``watch``."""
    matches = [
        F.when(is_match, entry_name)
        for entry_name, is_match in watchlist_flags(settings).items()
    ]
    return payments.withColumn("watch", F.explode(F.array(*matches))).filter(
        F.col("watch").isNotNull()
    )


def flag_cancellations(
    card_status: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add the UTC ``status_date`` and a 0/1 ``is_cancellation`` flag to each status change."""
    is_cancellation = labels.status_flag(
        F.col("new_card_status"), *settings.cancellation_statuses
    )
    return card_status.withColumns(
        {"status_date": utc_date(TIME), "is_cancellation": is_cancellation}
    )


def cancellations(
    card_status: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Filter status changes to card cancellations, using the source column to enable predicate pushdown."""
    return card_status.filter(
        F.col("new_card_status").isin(*settings.cancellation_statuses)
    )


def filter_confirmed_fraud(payments: DataFrame) -> DataFrame:
    """Filter to payments labelled as fraud, using the source column to enable predicate pushdown."""
    return payments.filter(F.col("fraud_sp") > 0)
