"""Sketch-based queries match the exact results within their documented error bounds."""

import math
from collections import defaultdict
from fractions import Fraction

import pytest

from lagcast.operators.daily import estimated_distinct_measures, aggregate_by_day
from lagcast.plans import daily, daily_sql, delays, dimensions
from lagcast.plans.inputs_sql import PAYMENTS, cast_money, risk_dimension_sql
from tests.compare import assert_matches_sql, collect_column, collect_rows, run_sql


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def values_near_percentile(values: list, percentile: int) -> list:
    """Return the values within 1% rank error of the given percentile."""
    low, high = (Fraction(len(values) * (percentile + error), 100) for error in (-1, 1))
    return sorted(values)[max(math.floor(low), 1) - 1 : math.ceil(high)]


def exact_fraud_rates(folder: str, key: str) -> dict:
    rates = run_sql(
        f"WITH {PAYMENTS} SELECT * FROM ({risk_dimension_sql(key)})", folder
    )
    return dict(zip(rates[key].to_pylist(), rates["fraud_rate"].to_pylist()))


def test_mcc_risk_threshold_is_within_rank_error(spark, folder):
    rates = exact_fraud_rates(folder, "mcc")
    flagged = collect_rows(dimensions.high_risk_mccs_approx(spark, folder))
    [threshold] = {row["rate_threshold"] for row in flagged}
    assert threshold in values_near_percentile(list(rates.values()), 95)
    assert {
        row["mcc"]: (row["mcc_fraud_rate"], row["is_high_risk"]) for row in flagged
    } == {mcc: (rate, rate >= threshold) for mcc, rate in rates.items()}


def test_merchant_exposure_is_exact_given_approximate_threshold(spark, folder):
    exposure_df = dimensions.risky_merchant_exposure_approx(spark, folder)
    [threshold] = set(collect_column(exposure_df, "rate_threshold"))
    assert threshold in values_near_percentile(
        list(exact_fraud_rates(folder, "merchant_name").values()), 95
    )
    high_risk_filter = f"FILTER (fraud_rate >= CAST('{threshold}' AS DOUBLE))"
    sql = f"""
        WITH {PAYMENTS}
        SELECT transaction_date, count(*) AS total_tx, CAST('{threshold}' AS DOUBLE) AS rate_threshold,
               count(*) {high_risk_filter} AS high_risk_tx,
               {cast_money(f"coalesce(sum(operation_amount) {high_risk_filter}, 0)")} AS high_risk_amount
        FROM payments LEFT JOIN ({risk_dimension_sql("merchant_name")}) USING (merchant_name)
        WHERE source_extract = 'oos' GROUP BY transaction_date"""
    assert_matches_sql(exposure_df, sql, folder)


def test_delay_quantiles_are_within_rank_error(spark, folder):
    frauds = run_sql(
        f"WITH {PAYMENTS} SELECT * FROM payments WHERE fraud_sp > 0 AND known_day IS NOT NULL",
        folder,
    )
    delays_by_month = defaultdict(list)
    for fraud in frauds.to_pylist():
        delays_by_month[fraud["transaction_date"].replace(day=1)].append(
            fraud["label_delay_days"]
        )

    monthly_rows = collect_rows(
        delays.label_delay_quantiles_approx(spark, folder), "transaction_month"
    )
    assert [row["transaction_month"] for row in monthly_rows] == sorted(delays_by_month)
    for row in monthly_rows:
        exact_delays = delays_by_month[row["transaction_month"]]
        assert row["fraud_rows"] == len(exact_delays)
        assert row["median_delay_days"] in values_near_percentile(exact_delays, 50)
        assert row["p95_delay_days"] in values_near_percentile(exact_delays, 95)


def test_distinct_estimates_are_exact_at_low_cardinality(spark, folder):
    sql = f"""
        SELECT transaction_date, total_tx, unique_cards, unique_merchants, unique_merchant_card_pairs
        FROM ({daily_sql.DAILY_VOLUME}) JOIN ({daily_sql.DAILY_DISTINCT_COUNTS}) USING (transaction_date)"""
    assert_matches_sql(daily.daily_distinct_counts_approx(spark, folder), sql, folder)


def test_high_cardinality_estimates_are_accurate_and_invariant_to_duplicates_and_partitioning(
    spark,
):
    def estimate_unique_cards(n_copies: int, n_partitions: int) -> list[int]:
        cards_df = spark.range(
            600_000 * n_copies, numPartitions=n_partitions
        ).selectExpr(
            "id % 6 AS transaction_date",
            "concat('card ', id % 600000) AS pan_encrypted",
        )
        daily_df = aggregate_by_day(
            cards_df, estimated_distinct_measures("unique_cards")
        )
        return collect_column(daily_df, "unique_cards", "transaction_date")

    baseline = estimate_unique_cards(n_copies=1, n_partitions=1)
    assert baseline == pytest.approx([100_000] * 6, rel=0.05)
    assert estimate_unique_cards(n_copies=3, n_partitions=11) == baseline
