"""Incremental refresh of a persisted daily table from new payment batches, without rescanning earlier payments.

Counts and sums are additive. Two metrics need state tables, which are stored alongside the daily table:

- ``card_days`` holds the distinct cards per date, so that a batch counts only cards not yet seen on that date.
- ``debuts`` holds each merchant's first-seen date and its payment count on that date. A batch with an earlier
  payment retracts that count from the old date and adds its own count to the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.columns import CARD, DAY, LOSS, MERCHANT
from lagcast.config import Period
from lagcast.functions.numeric import money_sum
from lagcast.operators.daily import volume
from lagcast.operators.joins import null_safe_join, union_by_name
from lagcast.operators.payments import filter_by_period
from lagcast.session import run_concurrently
from lagcast.sources.store import Commit, TableStore

_COUNT_COLUMNS = ("total_tx", "unique_cards", "new_merchant_tx")


class DailyTable:
    """Daily payment count, distinct card count, new-merchant payment count and loss, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = TableStore(spark, path)

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch. The result matches a full rebuild from all batches."""
        return self._store.upserted("days", [DAY])

    def apply(self, batch_name: str, payments_df: DataFrame) -> bool:
        """Merge a batch of labelled payments. Skip it and return ``False`` if ``batch_name`` was already applied."""
        if batch_name in self._store.labels:
            return False
        with self._store.commit(batch_name) as commit:
            card_deltas_df, merchant_deltas_df = run_concurrently(
                self._store.spark,
                lambda: _insert_new_cards(commit, payments_df),
                lambda: _upsert_first_seen(commit, payments_df),
            )
            _upsert_daily_totals(
                commit,
                union_by_name(volume(payments_df), card_deltas_df, merchant_deltas_df),
            )
        return True

    def apply_monthly(self, prefix: str, payments_df: DataFrame) -> None:
        """Apply one batch per UTC month in ``payments_df``, oldest first, named ``<prefix>-<year>-<month>``."""
        month_ends = payments_df.agg(
            F.sort_array(F.collect_set(F.last_day(DAY)))
        ).first()[0]
        for month_end in month_ends:
            self.apply(
                f"{prefix}-{month_end:%Y-%m}",
                filter_by_period(
                    payments_df, Period(month_end.replace(day=1), month_end)
                ),
            )


def _upsert_daily_totals(commit: Commit, deltas_df: DataFrame) -> None:
    """Add the deltas to the stored daily totals, and upsert only the affected dates."""
    combined_df = deltas_df.withColumn("touched", F.lit(True))
    if "days" in commit.store:
        combined_df = union_by_name(combined_df, commit.store.upserted("days", [DAY]))
    agg_exprs = [
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
        money_sum(LOSS).alias(LOSS),
    ]
    daily_df = combined_df.groupBy(DAY).agg(
        *agg_exprs, F.bool_or("touched").alias("touched")
    )
    commit.upsert("days", daily_df.filter("touched").drop("touched"), [DAY])


def _insert_new_cards(commit: Commit, payments_df: DataFrame) -> DataFrame:
    """Append the batch's unseen (date, card) pairs, and return the resulting ``unique_cards`` deltas."""
    card_days_df = (
        payments_df.filter(F.col(CARD).isNotNull()).select(DAY, CARD).distinct()
    )
    if "card_days" in commit.store:
        min_date, max_date = payments_df.agg(F.min(DAY), F.max(DAY)).first()
        existing_df = commit.store.appended("card_days").filter(
            F.col(DAY).between(min_date, max_date)
        )
        card_days_df = card_days_df.join(existing_df, [DAY, CARD], "left_anti")
    # Sort by date to enable data skipping when later batches filter on their date range.
    inserted_df = commit.write("card_days", card_days_df.sortWithinPartitions(DAY))
    return inserted_df.select(DAY, F.lit(1).alias("unique_cards"))


def _upsert_first_seen(commit: Commit, payments_df: DataFrame) -> DataFrame:
    """Upsert new or changed merchant first-seen records, and return the resulting ``new_merchant_tx`` deltas."""
    by_merchant = volume(payments_df, [MERCHANT]).groupBy(MERCHANT)
    first_seen_df = by_merchant.agg(
        F.min(DAY).alias("first_day"), F.min_by("total_tx", DAY).alias("payments")
    )
    existing_df = (
        commit.store.upserted("debuts", [MERCHANT])
        if "debuts" in commit.store
        else first_seen_df.filter(F.lit(False))
    )
    previous_df = existing_df.select(
        MERCHANT,
        F.col("first_day").alias("old_day"),
        F.col("payments").alias("old_payments"),
    )
    same_day_count = F.when(
        F.col("first_day") == F.col("old_day"), F.col("old_payments")
    ).otherwise(0)
    updates_df = (
        null_safe_join(first_seen_df, previous_df, [MERCHANT])
        .filter("old_day IS NULL OR first_day <= old_day")
        .withColumn("payments", F.col("payments") + same_day_count)
    )
    updates_df = commit.upsert("debuts", updates_df, [MERCHANT])
    retractions_df = updates_df.filter("old_day IS NOT NULL").select(
        "old_day", -F.col("old_payments")
    )
    return (
        updates_df.select("first_day", "payments")
        .union(retractions_df)
        .toDF(DAY, "new_merchant_tx")
    )
