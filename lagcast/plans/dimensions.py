"""Profiles and risk ranks of merchants, categories and card-merchant pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.columns import AMOUNT, DAY, MCC, MERCHANT
from lagcast.config import FeatureSettings
from lagcast.functions.labels import risk_weighted_amount
from lagcast.functions.numeric import money_total
from lagcast.operators import risk
from lagcast.operators.daily import TURNOVER, volume
from lagcast.operators.merchants import profile_card_merchant_pairs, profile_merchants
from lagcast.operators.risk import RANK, RATE, THRESHOLD
from lagcast.plans import inputs
from lagcast.session import materialize

# Maximum rank error of an approximate percentile threshold, as a fraction of all groups.
RANK_ERROR = 0.01

_DEFAULTS = FeatureSettings()


def merchant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, first-seen date and size segment for each merchant."""
    return profile_merchants(
        inputs.payments(spark, data_dir), _DEFAULTS.small_merchant_cutoff
    )


def card_merchant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, fraud count and first-seen date for each card-merchant pair."""
    return profile_card_merchant_pairs(inputs.payments(spark, data_dir))


def mcc_risk_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training fraud rate, risk rank and high-risk flag for each category."""
    return inputs.build_category_risk(
        inputs.read_training_payments(spark, data_dir)
    ).withColumnRenamed(RATE, "mcc_fraud_rate")


def high_risk_mccs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high-risk categories using the approximate 95th percentile of their training fraud rates."""
    rates = risk.compute_fraud_rates(
        inputs.read_training_payments(spark, data_dir), MCC
    ).select(MCC, RATE)
    threshold = risk.approximate_threshold(
        rates, _DEFAULTS.high_risk_quantile, RANK_ERROR
    )
    return risk.with_high_risk_flag(
        rates.withColumn(THRESHOLD, threshold)
    ).withColumnRenamed(RATE, "mcc_fraud_rate")


def mcc_risk_as_known_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's fraud rate and risk rank as of the start of each month, excluding later labels."""
    return risk.compute_monthly_known_risk(
        inputs.payments(spark, data_dir), MCC
    ).withColumnRenamed(RATE, "mcc_fraud_rate")


def merchant_risk_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training merchant's fraud rate, risk rank and rank-weighted out-of-sample turnover."""
    ranked_merchants = risk.with_risk_rank(
        risk.compute_fraud_rates(
            inputs.read_training_payments(spark, data_dir), MERCHANT
        )
    )
    oos_by_merchant = inputs.read_oos_payments(spark, data_dir).groupBy(MERCHANT)
    oos_totals = oos_by_merchant.agg(
        F.count("*").alias("oos_tx"), F.sum(AMOUNT).alias("oos_amount")
    )
    return ranked_merchants.join(oos_totals, MERCHANT, "left").select(
        *ranked_merchants.columns,
        F.zeroifnull("oos_tx").alias("oos_tx"),
        risk_weighted_amount(F.zeroifnull("oos_amount"), F.col(RANK)).alias(
            "penalized_oos_amount"
        ),
    )


def risky_merchant_exposure_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily out-of-sample payments and turnover for roughly the top 5% of merchants by fraud rate."""
    rates = materialize(
        risk.compute_fraud_rates(
            inputs.read_training_payments(spark, data_dir), MERCHANT
        ).select(MERCHANT, RATE)
    )
    threshold = risk.approximate_threshold(
        rates, _DEFAULTS.high_risk_quantile, RANK_ERROR
    )
    merchant_daily_volume = volume(
        inputs.read_oos_payments(spark, data_dir), [MERCHANT]
    ).join(rates, MERCHANT, "left")
    is_high_risk = F.col("is_high_risk") == 1
    return (
        risk.with_high_risk_flag(merchant_daily_volume.withColumn(THRESHOLD, threshold))
        .groupBy(DAY)
        .agg(
            F.sum("total_tx").alias("total_tx"),
            F.max(THRESHOLD).alias(THRESHOLD),
            F.sum(F.col("is_high_risk") * F.col("total_tx")).alias("high_risk_tx"),
            money_total(F.when(is_high_risk, F.col(TURNOVER))).alias(
                "high_risk_amount"
            ),
        )
    )
