"""Merchant profiles: first-seen date, payment count and size class.

Merchants are identified by exact name, and payments with a null name are grouped as one merchant. That group has
a first-seen date and is included in the size ranking, but its payments are flagged as neither small nor big.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagcast.columns import CARD, DAY, MERCHANT
from lagcast.functions.names import pair_key
from lagcast.functions.numeric import flag
from lagcast.operators.joins import join_dimension
from lagcast.session import materialize


def compute_entity_frequency(payments: DataFrame, key: Column | str) -> DataFrame:
    """Compute ``tx_count``, ``fraud_count`` and ``first_seen_date`` per entity with one partial aggregation."""
    return payments.groupBy(key).agg(
        F.count("*").alias("tx_count"),
        F.count_if("is_fraud").alias("fraud_count"),
        F.min(DAY).alias("first_seen_date"),
    )


def compute_size_ranks(entities: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute ``size_rank`` for each distinct ``tx_count``: the fraction of other entities with fewer payments.

    The percent rank is computed from a histogram to avoid sorting all entities in a single task. The distinct
    counts sum to at most the number of payments, n, so there are fewer than sqrt(2n) of them. Each input row
    represents one entity, or the number of entities in its ``weight`` column.
    """
    histogram = entities.groupBy("tx_count").agg(
        (F.sum(weight) if weight else F.count("*")).alias("entities")
    )
    size_window = Window.orderBy("tx_count")
    smaller_count = F.sum("entities").over(size_window) - F.col("entities")
    other_count = (
        F.sum("entities").over(
            size_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        - 1
    )
    return histogram.select(
        "tx_count",
        F.zeroifnull(F.try_divide(smaller_count, other_count)).alias("size_rank"),
    )


def size_flags(is_small: Column) -> dict[str, Column]:
    """Return the complementary flags ``small_merchant`` and ``big_merchant``; both are null if ``is_small`` is null."""
    return {
        "small_merchant": is_small.cast("int"),
        "big_merchant": (~is_small).cast("int"),
    }


def profile_merchants(payments: DataFrame, cutoff: float) -> DataFrame:
    """Build one profile row per merchant. Ties share a rank, so the fraction marked small can far exceed ``cutoff``."""
    merchants = materialize(
        compute_entity_frequency(payments, MERCHANT).drop("fraud_count")
    )
    ranked = merchants.join(
        F.broadcast(compute_size_ranks(merchants)), "tx_count"
    ).select(*merchants.columns, "size_rank")
    return ranked.withColumns(size_flags(F.col("size_rank") <= cutoff))


def with_merchant_features(payments: DataFrame, cutoff: float) -> DataFrame:
    """Add ``first_seen_date``, ``is_new_merchant`` and the size flags to every payment."""
    profiles = profile_merchants(payments, cutoff).select(
        MERCHANT, "first_seen_date", "size_rank"
    )
    return _with_segments(
        join_dimension(payments, profiles, [MERCHANT], match_nulls=True), cutoff
    )


def profile_merchant_days(daily_totals: DataFrame) -> DataFrame:
    """Add ``is_new_merchant`` and the merchant's overall ``tx_count`` to daily merchant rows with ``total_tx``.

    Each merchant has at most one row per date, so window partitions stay small regardless of payment volume.
    """
    merchant_window = Window.partitionBy(MERCHANT)
    is_new = flag(F.col(DAY) == F.min(DAY).over(merchant_window))
    return daily_totals.withColumns(
        {"tx_count": F.sum("total_tx").over(merchant_window), "is_new_merchant": is_new}
    )


def profile_card_merchant_pairs(payments: DataFrame) -> DataFrame:
    """Apply :func:`compute_entity_frequency` to each card-merchant ``pair_key``."""
    return compute_entity_frequency(
        payments, pair_key(CARD, MERCHANT).alias("pair_key")
    )


def _with_segments(enriched: DataFrame, cutoff: float) -> DataFrame:
    is_small = F.when(F.col(MERCHANT).isNotNull(), F.col("size_rank") <= cutoff)
    is_new = F.col(DAY) == F.col("first_seen_date")
    return enriched.withColumns(
        {"is_new_merchant": flag(is_new), **size_flags(is_small)}
    ).drop("size_rank")
