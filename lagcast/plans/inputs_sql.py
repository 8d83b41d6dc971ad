"""DuckDB SQL fragments shared by the other ``_sql`` modules."""

TRAINING_PERIOD = "BETWEEN DATE '2023-06-01' AND DATE '2024-12-31'"
TEST_PERIOD = "BETWEEN DATE '2025-01-01' AND DATE '2025-04-30'"
EXTRACT_DATE = "DATE '2025-06-06'"

PAYMENT_COLUMNS = """id, transaction_datetime, operation_amount, pan_encrypted, merchant_name, mcc,
    response_status_cde, authorisation_response_cde, fraud_acceptor_cde, fraud_sp,
    fraud_classification_datetime"""

DATA_SPLIT = f"""CASE WHEN transaction_date {TRAINING_PERIOD} THEN 'train'
    WHEN transaction_date {TEST_PERIOD} THEN 'test' END"""


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def cast_money(amount: str) -> str:
    """Return SQL that casts an amount to the decimal type used for all monetary totals."""
    return f"CAST({amount} AS DECIMAL(38, 2))"


def amount_where(condition: str) -> str:
    """Return SQL that sums the amounts of payments matching ``condition``, treating the rest as 0."""
    return cast_money(f"sum(CASE WHEN {condition} THEN operation_amount ELSE 0 END)")


def ratio(dividend: str, divisor: str) -> str:
    """Return SQL for a quotient rounded half away from zero to four decimals, using integer arithmetic."""
    numerator, denominator = (
        f"CAST({cast_money(value)} * 100 AS HUGEINT)" for value in (dividend, divisor)
    )
    rounded = f"(20000 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return (
        f"CAST(sign({numerator}) * sign({denominator}) * ({rounded}) AS DOUBLE) / 10000"
    )


def risk_dimension_sql(key: str) -> str:
    """Return SQL for the fraud rate, rank and high-risk flag per ``key``, from the training rows of ``payments``."""
    return f"""
    WITH rates AS (
        SELECT {key}, count(*) AS tx_count, count(*) FILTER (fraud_sp > 0) AS fraud_count,
               {ratio("100 * fraud_count", "tx_count")} AS fraud_rate
        FROM payments WHERE source_extract = 'train' GROUP BY {key}
    ),
    ranked AS (
        SELECT *, CAST(dense_rank() OVER (ORDER BY fraud_rate) AS INT) AS fraud_risk_rank,
               (SELECT fraud_rate FROM rates
                QUALIFY row_number() OVER (ORDER BY fraud_rate) = ceil(0.95 * count(*) OVER ()))
                   AS rate_threshold
        FROM rates
    )
    SELECT *, CAST(fraud_rate >= rate_threshold AS INT) AS is_high_risk FROM ranked"""


PAYMENTS = f"""
extracts AS (
    SELECT {PAYMENT_COLUMNS}, 'train' AS source_extract FROM card_tx_train
    UNION ALL
    SELECT {PAYMENT_COLUMNS}, 'oos' FROM card_tx_oos
),
payments AS (
    SELECT *,
           CAST({to_utc("transaction_datetime")} AS DATE) AS transaction_date,
           CAST({to_utc("fraud_classification_datetime")} AS DATE) AS known_day,
           CASE WHEN fraud_sp > 0 AND response_status_cde = 'ACCP' THEN operation_amount ELSE 0 END AS loss,
           CAST(starts_with(fraud_acceptor_cde, 'REMOTE') AS INT) AS is_remote,
           TRY_CAST(regexp_extract(authorisation_response_cde, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1)
                    AS INT) AS response_code,
           (floor(epoch_us(fraud_classification_datetime) / 1e6) - floor(epoch_us(transaction_datetime) / 1e6))
               / 86400 AS label_delay_days,
           CAST(floor(label_delay_days) AS INT) AS delay_days
    FROM extracts
)"""

CARD_STATUS = f"""
card_status AS (
    SELECT transaction_datetime, pan_encrypted, new_card_status,
           CAST({to_utc("transaction_datetime")} AS DATE) AS status_date,
           CASE WHEN new_card_status IN ('06', '09') THEN 1 ELSE 0 END AS is_cancellation, source_extract
    FROM (SELECT *, 'train' AS source_extract FROM card_status_train
          UNION ALL BY NAME
          SELECT *, 'oos' AS source_extract FROM card_status_oos)
)"""

MERCHANTS = """
merchants AS (
    SELECT merchant_name, count(*) AS tx_count, min(transaction_date) AS first_seen_date,
           percent_rank() OVER (ORDER BY count(*)) AS size_rank,
           CAST(size_rank <= 0.05 AS INT) AS small_merchant, CAST(size_rank > 0.05 AS INT) AS big_merchant
    FROM payments GROUP BY merchant_name
),
merchant_payments AS (
    SELECT p.*, first_seen_date, CAST(transaction_date = first_seen_date AS INT) AS is_new_merchant,
           CASE WHEN p.merchant_name IS NOT NULL THEN small_merchant END AS small_merchant,
           CASE WHEN p.merchant_name IS NOT NULL THEN big_merchant END AS big_merchant
    FROM payments p JOIN merchants m ON p.merchant_name IS NOT DISTINCT FROM m.merchant_name
)"""

RATED_PAYMENTS = f"""
rated_payments AS (
    SELECT p.*, fraud_risk_rank, {cast_money("operation_amount")} * fraud_risk_rank AS penalized_operation_amount,
           coalesce(is_high_risk, 0) AS is_high_risk_merchant
    FROM payments p LEFT JOIN ({risk_dimension_sql("mcc")}) r ON p.mcc = r.mcc
)"""

WATCHLIST_CONDITIONS = {
    "resale": "contains(lower(merchant_name), 'trovesta')",
    "betting": "merchant_name = 'BETMORLA PT'",
    "exchange": "contains(lower(merchant_name), 'zendrovex.example')",
    "onramp": "contains(lower(merchant_name), 'faldramp')",
}

DECLINE_CODES = {
    "number_tx_exceeded": 65,
    "cash_withdrawal_exceeded": 61,
    "card_number_invalid": 14,
    "invalid_pin": 55,
    "invalid_cvv": 82,
}
