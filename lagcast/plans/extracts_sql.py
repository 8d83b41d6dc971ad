"""DuckDB reference queries for :mod:`lagcast.plans.extracts`."""

from lagcast.plans.inputs_sql import (
    CARD_STATUS,
    MERCHANTS,
    PAYMENT_COLUMNS,
    PAYMENTS,
    TEST_PERIOD,
    TRAINING_PERIOD,
    cast_money,
    to_utc,
)

LOAD_TRANSACTION_EXTRACTS = f"WITH {PAYMENTS} SELECT * FROM extracts"

LOAD_CARD_STATUS_EXTRACTS = f"WITH {CARD_STATUS} SELECT * FROM card_status"

PUBLISH_CATALOG_TABLES = f"""
WITH {PAYMENTS}, {CARD_STATUS},
published AS (
    SELECT 'payments' AS dataset, source_extract, transaction_datetime, operation_amount FROM extracts
    UNION ALL SELECT 'card_status', source_extract, transaction_datetime, NULL FROM card_status
)
SELECT dataset, CAST({to_utc("transaction_datetime")} AS DATE) AS event_date, source_extract, count(*) AS row_count,
       min(transaction_datetime) AS first_at, max(transaction_datetime) AS last_at,
       {cast_money("sum(operation_amount)")} AS total_amount
FROM published GROUP BY ALL
"""

_DEFECTS = {
    "null_amount": "operation_amount IS NULL",
    "null_card": "pan_encrypted IS NULL",
    "null_merchant": "merchant_name IS NULL",
    "null_mcc": "mcc IS NULL",
    "other_status": "response_status_cde IS NULL OR response_status_cde NOT IN ('ACCP', 'RJCT')",
    "label_without_time": "fraud_sp IS NOT NULL AND fraud_classification_datetime IS NULL",
    "time_without_label": "fraud_sp IS NULL AND fraud_classification_datetime IS NOT NULL",
    "label_too_early": "fraud_classification_datetime < transaction_datetime",
    "outside_period": f"""CASE source_extract WHEN 'train' THEN transaction_date NOT {TRAINING_PERIOD}
        ELSE transaction_date NOT {TEST_PERIOD} END""",
}

EXTRACT_QUALITY_REPORT = f"WITH {PAYMENTS}" + " UNION ALL ".join(
    f"""
    SELECT '{extract}' AS source_extract, '{check_name}' AS check_name,
           count(*) FILTER ({failure_condition}) AS failed_rows, count(*) AS total_rows
    FROM payments WHERE payments.source_extract = '{extract}'"""
    for extract in ("train", "oos")
    for check_name, failure_condition in _DEFECTS.items()
)

DOUBLE_COUNTED_TRANSACTIONS = f"""
WITH {PAYMENTS},
numbered AS (
    SELECT *, row_number() OVER copies AS copy, count(DISTINCT source_extract) OVER copies AS extracts
    FROM payments WINDOW copies AS (PARTITION BY {PAYMENT_COLUMNS})
)
SELECT transaction_date, count(*) AS surplus_rows,
       {cast_money("coalesce(sum(operation_amount), 0)")} AS surplus_amount,
       {cast_money("coalesce(sum(loss), 0)")} AS surplus_loss,
       count(*) FILTER (copy = 2 AND extracts = 2) AS in_both_extracts
FROM numbered WHERE copy > 1 GROUP BY transaction_date
"""

DAILY_TABLE_REFRESH = f"""
WITH {PAYMENTS}, {MERCHANTS}
SELECT transaction_date, count(*) AS total_tx, count(DISTINCT pan_encrypted) AS unique_cards,
       count(*) FILTER (is_new_merchant = 1) AS new_merchant_tx, {cast_money("sum(loss)")} AS fraud_amount_accepted
FROM merchant_payments GROUP BY transaction_date
"""
