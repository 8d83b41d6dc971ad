"""Streaming jobs that incrementally update tables from labelled payments.

Payments can be posted weeks late and labelled months late, so these jobs set no watermark and never drop late data.
Their results do not depend on arrival order, batch boundaries or restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagcast.columns import (
    AMOUNT,
    CARD,
    DAY,
    KNOWN_DAY,
    LABEL_TIME,
    LOSS,
    MCC,
    MERCHANT,
    TARGET_DAY,
    TIME,
)
from lagcast.config import FeatureSettings
from lagcast.functions.calendar import first_known_offset, utc_date, within_lookback
from lagcast.functions.numeric import money_sum, money_total, named
from lagcast.operators.daily import (
    TURNOVER,
    cancellation_count_expr,
    aggregate_by_day,
    volume_measures,
)
from lagcast.operators.joins import broadcast_if_small, union_by_name
from lagcast.operators.payments import cancellations
from lagcast.operators.risk import RANK, with_weighted_amount
from lagcast.sources.store import Commit, TableStore
from lagcast.streaming.repeats import DeduplicationState
from lagcast.streaming.sinks import (
    Output,
    RunningStream,
    IncrementalAggregate,
    append_rows,
    upsert_aggregates,
)


def stream_daily_volume(payments: DataFrame, output: Output) -> RunningStream:
    """Maintain daily payment counts, turnover and exact distinct card counts."""
    measures = {
        name: volume_measures()[name]
        for name in ("total_tx", "total_accepted", "total_rejected", TURNOVER)
    }
    daily_volume = IncrementalAggregate(
        "daily_volume", [DAY], dict.fromkeys([*measures, "unique_cards"], F.sum)
    )
    projected = payments.select(
        DAY, CARD, "transaction_accepted", "transaction_rejected", AMOUNT
    )

    def merge_batch(batch: DataFrame, commit: Commit) -> None:
        daily_volume.merge(
            aggregate_with_unique_cards(batch, commit, [DAY], measures), commit
        )

    return daily_volume.start(
        projected,
        output,
        merge_batch,
        like=aggregate_by_day(projected, {**measures, "unique_cards": F.count(CARD)}),
    )


def aggregate_with_unique_cards(
    batch: DataFrame, commit: Commit, keys: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    """Compute a batch's increments to ``measures`` and ``unique_cards``, grouped by ``keys``, which must include the date.

    The cards seen for each key are stored in a state table, and a batch reads only the dates that it contains.
    """
    card_rows = batch.filter(F.col(CARD).isNotNull()).select(*keys, CARD)
    new_cards = DeduplicationState("seen_cards", (*keys, CARD), DAY).add_unseen(
        card_rows, commit
    )
    new_card_counts = new_cards.groupBy(*keys).agg(F.count("*").alias("unique_cards"))
    return union_by_name(
        batch.groupBy(*keys).agg(*named(measures)), new_card_counts
    ).fillna({"unique_cards": 0})


def stream_label_totals(
    payments: DataFrame, output: Output, late_after_days: int = 14
) -> RunningStream:
    """Update daily label counts and known loss as labels arrive, regardless of the payment's age.

    ``late_loss`` is the loss that was labelled more than ``late_after_days`` after the payment.
    """
    is_late = F.datediff(KNOWN_DAY, DAY) > late_after_days
    daily_totals = (
        payments.filter(F.col(LABEL_TIME).isNotNull())
        .groupBy(DAY)
        .agg(
            F.count("*").alias("verdict_rows"),
            F.count_if("is_fraud").alias("fraud_rows"),
            F.max(LABEL_TIME).alias("last_label_at"),
            money_total(LOSS).alias("known_loss"),
            money_total(F.when(is_late, F.col(LOSS))).alias("late_loss"),
        )
    )
    return upsert_aggregates(daily_totals, output, "label_totals", [DAY])


def stream_point_in_time_history(
    payments: DataFrame,
    output: Output,
    windows: Sequence[int] = (7, 14),
    lags: Sequence[int] = (1, 7, 14),
) -> RunningStream:
    """Maintain point-in-time lags and rolling sums of loss for each date, updating them when late rows arrive.

    A payment contributes its loss to each later day within the lookback on which that loss is known. Offset 0 marks
    its own day as having payments, and only such days are written. The state holds one row per date.
    """
    lookback = max(*windows, *lags, 1)
    first_offset = first_known_offset(DAY, KNOWN_DAY)
    same_day = F.array(F.lit(0))
    offsets = F.when(
        first_offset <= lookback,
        F.concat(same_day, F.sequence(first_offset, F.lit(lookback))),
    )
    offset, loss = F.col("offset"), F.col(LOSS)
    sums = {f"lag_{lag}": money_sum(F.when(offset == lag, loss)) for lag in lags}
    sums |= {
        f"rolling_sum_{days}": money_sum(F.when(within_lookback(offset, days), loss))
        for days in windows
    }
    history = (
        payments.select(
            DAY, LOSS, F.explode(offsets.otherwise(same_day)).alias("offset")
        )
        .groupBy(F.date_add(DAY, offset).alias(TARGET_DAY))
        .agg(F.bool_or(offset == 0).alias("has_payments"), *named(sums))
        .filter("has_payments")
        .drop("has_payments")
    )
    return upsert_aggregates(history, output, "known_history", [TARGET_DAY])


def stream_cancellation_load(
    payments: DataFrame,
    card_status: DataFrame,
    output: Output,
    settings: FeatureSettings = FeatureSettings(),
) -> RunningStream:
    """Maintain daily payment and card cancellation counts.

    The streams are unioned and aggregated rather than joined, so either can run arbitrarily far ahead of the other.
    """
    cancellation_events = cancellations(card_status, settings).select(
        utc_date(TIME).alias(DAY), F.lit(False).alias("is_payment")
    )
    total_tx = F.col("total_tx")
    cancellation_count = F.col("cancellations")
    daily_counts = (
        payments.select(DAY, F.lit(True).alias("is_payment"))
        .unionByName(cancellation_events)
        .groupBy(DAY)
        .agg(
            F.count_if("is_payment").alias("total_tx"),
            F.count_if(~F.col("is_payment")).alias("cancellations"),
        )
        .filter(total_tx > 0)
        .withColumn(
            "total_cancellations",
            cancellation_count_expr(
                cancellation_count, total_tx, settings.cancellations_per
            ),
        )
    )
    return upsert_aggregates(daily_counts, output, "cancellation_load", [DAY])


def stream_merchant_registry(
    history: DataFrame, payments: DataFrame, output: Output
) -> RunningStream:
    """Initialise the merchant table from the payments in ``history``, then update it from the ``payments`` stream."""
    store = TableStore(history.sparkSession, output.folder)
    if "merchants" not in store:
        with store.commit("start") as commit:
            commit.upsert(
                "merchants", _aggregate_merchants(history, streamed=False), [MERCHANT]
            )
    merge_functions = {
        "tx_count": F.sum,
        "first_seen_date": F.min,
        "last_seen_date": F.max,
        "added_by_stream": F.bool_and,
    }
    merchants = IncrementalAggregate("merchants", [MERCHANT], merge_functions)

    def merge_batch(batch: DataFrame, commit: Commit) -> None:
        merchants.merge(_aggregate_merchants(batch), commit)

    return merchants.start(
        payments.select(MERCHANT, DAY),
        output,
        merge_batch,
        like=_aggregate_merchants(payments),
    )


def screen_payments(
    payments: DataFrame, category_risk: DataFrame, output: Output
) -> RunningStream:
    """Write streamed payments in high-risk categories, with their rank and risk-weighted amount.

    The high-risk categories are stored on the first run, so all batches and restarts use the same list without
    recomputing it. The list is broadcast if its measured size is small enough.
    """
    store = TableStore(category_risk.sparkSession, output.folder)
    if "high_risk_categories" not in store:
        with store.commit("start") as commit:
            commit.write(
                "high_risk_categories",
                category_risk.filter("is_high_risk = 1").select(MCC, RANK),
            )
    flagged = with_weighted_amount(
        payments.join(broadcast_if_small(store.latest("high_risk_categories")), MCC)
    )
    return append_rows(
        flagged.select("id", TIME, MCC, RANK, "penalized_operation_amount"),
        output,
        "flagged_payments",
    )


def _aggregate_merchants(payments: DataFrame, streamed: bool = True) -> DataFrame:
    merchants = payments.groupBy(MERCHANT).agg(
        F.count("*").alias("tx_count"),
        F.min(DAY).alias("first_seen_date"),
        F.max(DAY).alias("last_seen_date"),
    )
    return merchants.withColumn("added_by_stream", F.lit(streamed))
