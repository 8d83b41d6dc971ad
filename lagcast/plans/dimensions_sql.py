"""DuckDB reference queries for the non-approximate plans in :mod:`lagcast.plans.dimensions`."""

from lagcast.plans.inputs_sql import (
    MERCHANTS,
    PAYMENTS,
    cast_money,
    ratio,
    risk_dimension_sql,
)

MERCHANT_PROFILES = f"WITH {PAYMENTS}, {MERCHANTS} SELECT * FROM merchants"

CARD_MERCHANT_PAIRS = f"""
WITH {PAYMENTS}
SELECT concat_ws('_', pan_encrypted, merchant_name) AS pair_key, count(*) AS tx_count,
       count(*) FILTER (fraud_sp > 0) AS fraud_count, min(transaction_date) AS first_seen_date
FROM payments GROUP BY pair_key
"""

MCC_RISK_RANKS = f"WITH {PAYMENTS} SELECT * RENAME (fraud_rate AS mcc_fraud_rate) FROM ({risk_dimension_sql('mcc')})"

MCC_RISK_AS_KNOWN_MONTHLY = f"""
WITH {PAYMENTS},
months AS (SELECT DISTINCT CAST(date_trunc('month', transaction_date) AS DATE) AS as_of_date FROM payments),
rates AS (
    SELECT as_of_date, mcc, count(*) AS tx_count,
           count(*) FILTER (fraud_sp > 0 AND known_day <= as_of_date) AS known_fraud_count,
           {ratio("100 * known_fraud_count", "tx_count")} AS mcc_fraud_rate
    FROM months JOIN payments ON transaction_date < as_of_date GROUP BY as_of_date, mcc
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY as_of_date ORDER BY mcc_fraud_rate) AS INT) AS fraud_risk_rank
FROM rates
"""

MERCHANT_RISK_RANKS = f"""
WITH {PAYMENTS}
SELECT r.merchant_name, tx_count, fraud_count, fraud_rate, fraud_risk_rank, count(o.id) AS oos_tx,
       {cast_money("coalesce(sum(o.operation_amount), 0) * fraud_risk_rank")} AS penalized_oos_amount
FROM ({risk_dimension_sql("merchant_name")}) r LEFT JOIN card_tx_oos o ON o.merchant_name = r.merchant_name
GROUP BY r.merchant_name, tx_count, fraud_count, fraud_rate, fraud_risk_rank
"""
