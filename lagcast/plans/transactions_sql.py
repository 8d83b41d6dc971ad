"""DuckDB SQL equivalents of the queries in :mod:`lagcast.plans.transactions`."""

from lagcast.plans.inputs_sql import (
    CARD_STATUS,
    MERCHANTS,
    PAYMENTS,
    RATED_PAYMENTS,
    DECLINE_CODES,
    WATCHLIST_CONDITIONS,
    cast_money,
    to_utc,
)

TRANSACTION_TARGETS = f"""
WITH {PAYMENTS}
SELECT id, CASE WHEN fraud_sp IS NULL THEN 0 WHEN fraud_sp > 0 THEN 1 ELSE -1 END AS fraud_label,
       CASE WHEN fraud_sp > 0 THEN operation_amount ELSE 0 END AS fraud_amount,
       CASE WHEN response_status_cde = 'ACCP' THEN 1 ELSE 0 END AS transaction_accepted,
       loss AS fraud_amount_accepted
FROM payments
"""

TRANSACTION_CALENDAR = f"""
WITH {PAYMENTS}
SELECT id, transaction_date, CAST(month(transaction_date) AS INT) AS transaction_month,
       CAST(hour({to_utc("transaction_datetime")}) AS INT) AS hour_of_day,
       CAST(dayofweek(transaction_date) + 1 AS INT) AS day_of_week,
       CAST(day(transaction_date) AS INT) AS day_of_month,
       sin(2 * pi() * day_of_month / 31) AS dom_sin, cos(2 * pi() * day_of_month / 31) AS dom_cos,
       sin(2 * pi() * transaction_month / 12) AS month_sin, cos(2 * pi() * transaction_month / 12) AS month_cos,
       CAST(isodow(transaction_date) >= 6 AS INT) AS is_weekend
FROM payments
"""

_DECLINE_FLAGS = ", ".join(
    f"CASE WHEN response_code = {code} THEN 1 ELSE 0 END AS {name}"
    for name, code in DECLINE_CODES.items()
)

TRANSACTION_CARD_FEATURES = f"""
WITH {PAYMENTS}, {CARD_STATUS}
SELECT id, transaction_date, {_DECLINE_FLAGS}, is_remote,
       (SELECT nullif(count(*), 0) FROM card_status WHERE is_cancellation = 1 AND status_date = transaction_date)
           AS daily_cancellations
FROM payments
"""

TRANSACTION_MERCHANT_FEATURES = f"""
WITH {PAYMENTS}, {MERCHANTS}
SELECT id, merchant_name, first_seen_date, is_new_merchant, small_merchant, big_merchant FROM merchant_payments
"""

TRANSACTION_RISK_FEATURES = f"""
WITH {PAYMENTS}, {RATED_PAYMENTS}
SELECT id, mcc, fraud_risk_rank, penalized_operation_amount, is_high_risk_merchant FROM rated_payments
"""

TRANSACTION_CARD_HISTORY = f"""
WITH {PAYMENTS},
card_days AS (SELECT DISTINCT pan_encrypted, transaction_date FROM payments WHERE pan_encrypted IS NOT NULL),
histories AS (
    SELECT d.pan_encrypted, d.transaction_date, count(h.id) AS known_rows,
           count(*) FILTER (h.fraud_sp > 0) AS known_fraud_rows, {cast_money("coalesce(sum(h.loss), 0)")} AS known_loss
    FROM card_days d
    LEFT JOIN (SELECT * FROM payments WHERE known_day IS NOT NULL) h ON h.pan_encrypted = d.pan_encrypted
        AND h.transaction_date < d.transaction_date AND h.known_day <= d.transaction_date
    GROUP BY d.pan_encrypted, d.transaction_date
)
SELECT id, transaction_date, known_rows, known_fraud_rows, known_loss
FROM payments LEFT JOIN histories USING (pan_encrypted, transaction_date)
"""

WATCHLIST_TRANSACTIONS = f"WITH {PAYMENTS}" + " UNION ALL ".join(
    f" SELECT id, '{rule_name}' AS watch, merchant_name, operation_amount FROM payments WHERE {condition}"
    for rule_name, condition in WATCHLIST_CONDITIONS.items()
)
