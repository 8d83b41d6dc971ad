"""DuckDB reference queries for the non-approximate plans in :mod:`lagcast.plans.daily`."""

from lagcast.plans.inputs_sql import (
    CARD_STATUS,
    DATA_SPLIT,
    MERCHANTS,
    PAYMENTS,
    RATED_PAYMENTS,
    DECLINE_CODES,
    WATCHLIST_CONDITIONS,
    amount_where,
    cast_money,
    ratio,
)

_VOLUME = f"""
SELECT transaction_date, count(*) AS total_tx,
       count(*) FILTER (response_status_cde = 'ACCP') AS total_accepted,
       count(*) FILTER (response_status_cde = 'RJCT') AS total_rejected,
       CAST(sum(is_remote) AS BIGINT) AS remote_tx,
       {cast_money("sum(operation_amount)")} AS total_operation_amount, {cast_money("sum(loss)")} AS fraud_amount_accepted
FROM payments GROUP BY transaction_date"""

_DISTINCT_COUNTS = """
SELECT transaction_date, count(DISTINCT pan_encrypted) AS unique_cards,
       count(DISTINCT merchant_name) AS unique_merchants, count(DISTINCT mcc) AS mcc_distinct_counts,
       count(DISTINCT concat_ws('_', pan_encrypted, merchant_name)) AS unique_merchant_card_pairs
FROM payments GROUP BY transaction_date"""

_SEGMENTS = f"""
SELECT transaction_date, {amount_where("small_merchant = 1")} AS small_merchant_amount,
       {amount_where("big_merchant = 1")} AS big_merchant_amount,
       count(*) FILTER (is_new_merchant = 1) AS new_merchant_tx,
       {amount_where("is_new_merchant = 1")} AS new_merchant_amount
FROM merchant_payments GROUP BY transaction_date"""

_RISK_EXPOSURE = f"""
SELECT transaction_date, {cast_money("sum(penalized_operation_amount)")} AS penalized_total_operation_amount,
       {ratio("penalized_total_operation_amount", "count(DISTINCT pan_encrypted)")} AS avg_pen_amount_per_card,
       {ratio("penalized_total_operation_amount", "sum(operation_amount)")} AS avg_pen_amount_norm,
       {ratio("count(*) FILTER (is_high_risk_merchant = 1)", "count(*)")} AS high_risk_tx_ratio
FROM rated_payments GROUP BY transaction_date"""

_RATIOS = f"""
SELECT transaction_date, {ratio("total_operation_amount", "unique_cards")} AS avg_unique_card_amount,
       {ratio("total_operation_amount", "total_tx")} AS amount_transaction_ratio,
       {ratio("total_tx", "unique_merchants")} AS avg_transaction_per_merchant,
       {ratio("total_rejected", "unique_merchants")} AS avg_rejected_tx_merchant,
       {ratio("total_rejected", "total_accepted")} AS rejected_accepted_ratio,
       {ratio("remote_tx", "total_tx")} AS remote_ratio
FROM ({_VOLUME}) JOIN ({_DISTINCT_COUNTS}) USING (transaction_date)"""

_CATEGORY_AMOUNTS = ", ".join(
    amount_where(f"mcc = '{code}'") + f" AS mcc_{code}_amount"
    for code in ("6051", "4829", "7995", "5999", "4722", "5944")
)

_CATEGORY_WATCHLIST = f"""
SELECT transaction_date, count(*) FILTER (mcc = '6051') AS mcc_6051_count,
       count(*) FILTER (mcc = '4829') AS mcc_4829_count, {_CATEGORY_AMOUNTS}
FROM payments GROUP BY transaction_date"""

_WATCHED_AMOUNTS = ", ".join(
    f"{amount_where(condition)} AS {name}_amount"
    for name, condition in WATCHLIST_CONDITIONS.items()
)

_NAME_WATCHLIST = f"SELECT transaction_date, {_WATCHED_AMOUNTS} FROM payments GROUP BY transaction_date"

_CALENDAR = f"""
SELECT transaction_date, CAST(row_number() OVER (ORDER BY transaction_date) - 1 AS INT) AS day_position,
       CAST(isodow(transaction_date) >= 6 AS INT) AS is_weekend,
       sin(2 * pi() * month(transaction_date) / 12) AS month_sin,
       cos(2 * pi() * month(transaction_date) / 12) AS month_cos,
       sin(2 * pi() * day(transaction_date) / 31) AS day_of_month_sin,
       cos(2 * pi() * day(transaction_date) / 31) AS day_of_month_cos, {DATA_SPLIT} AS data_split
FROM payments GROUP BY transaction_date"""

_CANCELLATIONS = """
SELECT status_date, count(*) AS cancellation_events, count(DISTINCT pan_encrypted) AS cancelled_cards
FROM card_status WHERE is_cancellation = 1 GROUP BY status_date"""

_DECLINE_COUNTS = ", ".join(
    f"count(*) FILTER (response_code = {code}) AS {name}"
    for name, code in DECLINE_CODES.items()
)

_DECLINES = f"SELECT transaction_date, count(*) AS total_tx, {_DECLINE_COUNTS} FROM payments GROUP BY 1"

DAILY_VOLUME = f"WITH {PAYMENTS} {_VOLUME}"
DAILY_DISTINCT_COUNTS = f"WITH {PAYMENTS} {_DISTINCT_COUNTS}"
DAILY_MERCHANT_SEGMENTS = f"WITH {PAYMENTS}, {MERCHANTS} {_SEGMENTS}"
DAILY_RISK_EXPOSURE = f"WITH {PAYMENTS}, {RATED_PAYMENTS} {_RISK_EXPOSURE}"
DAILY_RATIOS = f"WITH {PAYMENTS} {_RATIOS}"
DAILY_DECLINE_MATCHES = f"WITH {PAYMENTS} {_DECLINES}"
DAILY_MCC_WATCHLIST = f"WITH {PAYMENTS} {_CATEGORY_WATCHLIST}"
DAILY_MERCHANT_WATCHLIST = f"WITH {PAYMENTS} {_NAME_WATCHLIST}"
DAILY_CALENDAR = f"WITH {PAYMENTS} {_CALENDAR}"
DAILY_CARD_CANCELLATIONS = f"WITH {CARD_STATUS} {_CANCELLATIONS}"

DAILY_MEASURES_BY_MCC = f"""
WITH {PAYMENTS}
SELECT mcc, transaction_date, CAST(isodow(transaction_date) >= 6 AS INT) AS is_weekend, count(*) AS total_tx,
       count(*) FILTER (response_status_cde = 'RJCT') AS total_rejected,
       CAST(sum(is_remote) AS BIGINT) AS remote_tx,
       count(DISTINCT pan_encrypted) AS unique_cards, count(DISTINCT merchant_name) AS unique_merchants,
       {cast_money("sum(operation_amount)")} AS total_operation_amount, {cast_money("sum(loss)")} AS fraud_amount_accepted
FROM payments GROUP BY mcc, transaction_date
"""

DAILY_FEATURE_TABLE = f"""
WITH {PAYMENTS}, {MERCHANTS}, {RATED_PAYMENTS}, {CARD_STATUS}
SELECT transaction_date, is_weekend, small_merchant_amount, big_merchant_amount,
       penalized_total_operation_amount, avg_pen_amount_per_card, avg_pen_amount_norm,
       total_tx * cancellation_events AS total_cancellations, total_tx, remote_tx,
       unique_cards, unique_merchants, mcc_distinct_counts, avg_unique_card_amount,
       total_rejected, total_accepted, avg_rejected_tx_merchant, fraud_amount_accepted, total_operation_amount,
       month_sin, month_cos, day_of_month_cos, day_of_month_sin,
       {", ".join(f"total_tx AS {name}" for name in DECLINE_CODES)},
       unique_merchant_card_pairs, new_merchant_tx, new_merchant_amount, amount_transaction_ratio,
       avg_transaction_per_merchant, rejected_accepted_ratio, remote_ratio, high_risk_tx_ratio,
       resale_amount, categories.* EXCLUDE (transaction_date), betting_amount, exchange_amount, onramp_amount
FROM ({_VOLUME})
JOIN ({_DISTINCT_COUNTS}) USING (transaction_date)
JOIN ({_SEGMENTS}) USING (transaction_date)
JOIN ({_RISK_EXPOSURE}) USING (transaction_date)
JOIN ({_RATIOS}) USING (transaction_date)
JOIN ({_CATEGORY_WATCHLIST}) categories USING (transaction_date)
JOIN ({_NAME_WATCHLIST}) USING (transaction_date)
JOIN ({_CALENDAR}) USING (transaction_date)
LEFT JOIN ({_CANCELLATIONS}) ON status_date = transaction_date
"""
