"""Daily aggregates: the individual feature groups and the combined feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.columns import DAY, LOSS, MCC, SPLIT
from lagcast.config import FeatureSettings, Periods
from lagcast.functions.calendar import calendar_features, data_split
from lagcast.functions.numeric import named
from lagcast.operators import daily
from lagcast.operators.daily import (
    PAIRS,
    TURNOVER,
    WEIGHTED_TURNOVER,
    aggregate_by_day,
    volume,
)
from lagcast.operators.joins import assemble_features
from lagcast.operators.model_table import filter_training_extract
from lagcast.operators.payments import cancellations, label_payments
from lagcast.operators.series import with_row_index
from lagcast.plans import inputs
from lagcast.sources.extracts import Extracts

_DEFAULTS = FeatureSettings()


def daily_feature_table(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = _DEFAULTS
) -> DataFrame:
    """Build one row per day with all 46 volume, merchant, risk, card, calendar and watchlist measures."""
    extracts = Extracts.in_folder(data_dir)
    payments = label_payments(extracts.payments(spark), settings)
    return daily.build_daily_features(payments, extracts.card_status(spark), settings)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily payment counts by status and channel, turnover and accepted fraud loss."""
    return volume(inputs.payments(spark, data_dir))


def daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily distinct counts of cards, merchants, categories and card-merchant pairs."""
    return daily.count_distinct_by_day(
        inputs.payments(spark, data_dir), *daily.distinct_keys()
    )


def daily_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of cards, merchants and card-merchant pairs without shuffling those keys."""
    approx_counts = daily.estimated_distinct_measures(
        "unique_cards", "unique_merchants", PAIRS
    )
    return aggregate_by_day(
        inputs.payments(spark, data_dir), {"total_tx": F.count("*"), **approx_counts}
    )


def daily_merchant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily activity for the small, big and new merchant segments."""
    segments = daily.aggregate_segment_volume(
        inputs.payments(spark, data_dir), FeatureSettings(name_watches=())
    )
    return aggregate_by_day(segments, daily.segment_aggregations())


def daily_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover weighted by category risk and the share of payments in high-risk categories."""
    payments = inputs.payments(spark, data_dir)
    volume_with_risk = daily.join_category_risk(
        volume(payments, [MCC]),
        inputs.build_category_risk(filter_training_extract(payments)),
    )
    exposure = aggregate_by_day(
        volume_with_risk,
        {
            "total_tx": F.sum("total_tx"),
            TURNOVER: F.sum(TURNOVER),
            **daily.risk_aggregations(),
        },
    )
    daily_features = assemble_features(
        exposure, daily.count_distinct_by_day(payments, "unique_cards"), on=DAY
    )
    return daily_features.select(
        DAY, WEIGHTED_TURNOVER, *named(daily.ratio_measures(daily.RISK_RATIOS))
    )


def daily_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spend per card and payment, payments and declines per merchant, and decline and remote ratios."""
    payments = inputs.payments(spark, data_dir)
    counts = daily.count_distinct_by_day(payments, "unique_cards", "unique_merchants")
    return assemble_features(volume(payments), counts, on=DAY).select(
        DAY, *named(daily.ratio_measures(daily.RATIOS))
    )


def daily_decline_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count declined payments per day for each of the five decline reasons."""
    return daily.count_declines_by_day(inputs.payments(spark, data_dir), _DEFAULTS)


def daily_mcc_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily payment counts and turnover for the fraud-prone merchant categories."""
    return aggregate_by_day(
        volume(inputs.payments(spark, data_dir), [MCC]),
        daily.category_watchlist_aggregations(_DEFAULTS),
    )


def daily_merchant_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily turnover for merchants on the watchlist."""
    return aggregate_by_day(
        daily.aggregate_watchlist_volume(inputs.payments(spark, data_dir), _DEFAULTS),
        daily.merchant_watchlist_aggregations(_DEFAULTS),
    )


def daily_calendar(
    spark: SparkSession, data_dir: str, periods: Periods = Periods()
) -> DataFrame:
    """Return the distinct payment dates with a chronological index, calendar features and data split."""
    dates = with_row_index(
        inputs.payments(spark, data_dir).select(DAY).distinct(), [DAY], "day_position"
    )
    return dates.withColumns(
        {**calendar_features(DAY), SPLIT: data_split(DAY, periods)}
    )


def daily_card_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellation events and distinct cancelled cards per day."""
    counts = daily.count_events_by_day(
        cancellations(inputs.card_status(spark, data_dir)), "status_date"
    )
    return counts.withColumnsRenamed(
        {"events": "cancellation_events", "cards": "cancelled_cards"}
    )


def daily_measures_by_mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate core measures and loss by merchant category and day."""
    measures = [
        "is_weekend",
        "total_tx",
        "total_rejected",
        "remote_tx",
        "unique_cards",
        "unique_merchants",
    ]
    return daily.aggregate_core_measures(inputs.payments(spark, data_dir), MCC).select(
        MCC, DAY, *measures, TURNOVER, LOSS
    )
