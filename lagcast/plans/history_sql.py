"""DuckDB SQL equivalents of the queries in :mod:`lagcast.plans.history`."""

from lagcast.plans.inputs_sql import PAYMENTS, cast_money

_AGGREGATE_FUNCTIONS = {
    "mean": "avg",
    "max": "max",
    "min": "min",
    "sum": "sum",
    "std": "stddev_samp",
}

_ROLLING = {
    f"rolling_{name}_{days}": f"{function}(daily_fraud_sum) FILTER (target_day - past_day <= {days})"
    for days in (7, 14)
    for name, function in _AGGREGATE_FUNCTIONS.items()
}
_LAGS = {
    f"lag_{days}": f"max(daily_fraud_sum) FILTER (target_day - past_day = {days})"
    for days in (1, 7, 14)
}
_FEATURES = _ROLLING | _LAGS


def _known_totals_cte(
    series_key: str, lookback_condition: str = "transaction_date >= target_day - 14"
) -> str:
    """Build CTEs for the target days per ``series_key`` and the prior daily totals as of each target day."""
    return f"""
    target_days AS (SELECT DISTINCT {series_key} AS series, transaction_date AS target_day FROM payments),
    known_totals AS (
        SELECT series, target_day, transaction_date AS past_day,
               count(id) AS known_rows, {cast_money("sum(loss)")} AS daily_fraud_sum
        FROM target_days LEFT JOIN (SELECT * FROM payments WHERE known_day IS NOT NULL)
            ON {series_key} IS NOT DISTINCT FROM series AND transaction_date < target_day
            AND known_day <= target_day AND {lookback_condition}
        GROUP BY series, target_day, transaction_date
    )"""


def _history_sql(features: dict[str, str], series_key: str = "0") -> str:
    columns = ", ".join(
        f"{expression} AS {name}" for name, expression in features.items()
    )
    return f"""
    WITH {PAYMENTS}, {_known_totals_cte(series_key)}
    SELECT series, target_day, {columns} FROM known_totals GROUP BY series, target_day"""


KNOWN_DAILY_TOTALS = f"""
WITH {PAYMENTS}, {_known_totals_cte("0")} SELECT * EXCLUDE (series) FROM known_totals WHERE known_rows > 0
"""

KNOWN_TOTALS_FULL_HISTORY = f"""
WITH {PAYMENTS}, {_known_totals_cte("0", "true")} SELECT * EXCLUDE (series) FROM known_totals WHERE known_rows > 0
"""

KNOWN_ROLLING_STATS = f"SELECT * EXCLUDE (series) FROM ({_history_sql(_ROLLING)})"

KNOWN_LAGS = f"SELECT * EXCLUDE (series) FROM ({_history_sql(_LAGS)})"

KNOWN_HISTORY = f"SELECT * EXCLUDE (series) RENAME (target_day AS transaction_date) FROM ({_history_sql(_FEATURES)})"

KNOWN_HISTORY_BY_MERCHANT = f"SELECT * RENAME (series AS merchant_name) FROM ({_history_sql(_FEATURES, 'merchant_name')})"

KNOWN_LAG_TRANSACTIONS = f"""
WITH {PAYMENTS}
SELECT transaction_date + lag_days AS target_day, lag_days, id, known_day, loss
FROM (SELECT *, unnest([1, 7, 14]) AS lag_days FROM payments)
WHERE known_day <= target_day AND target_day IN (SELECT transaction_date FROM payments)
"""

_FILLED_COLUMNS = ["fraud_amount_accepted", *_FEATURES]

FILLED_FRAUD_HISTORY = f"""
WITH {PAYMENTS},
losses AS (SELECT transaction_date, {cast_money("sum(loss)")} AS fraud_amount_accepted FROM payments GROUP BY 1)
SELECT transaction_date,
       {", ".join(f"coalesce(first_value({name} IGNORE NULLS) OVER later, 0) AS {name}" for name in _FILLED_COLUMNS)},
       {" + ".join(f"CAST({name} IS NULL AS INT)" for name in _FILLED_COLUMNS)} AS filled_values
FROM losses JOIN ({KNOWN_HISTORY}) USING (transaction_date)
WINDOW later AS (ORDER BY transaction_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

FILLED_LAGS_BY_MCC = f"""
SELECT series AS mcc, target_day, CAST(row_number() OVER later - 1 AS INT) AS series_position,
       {", ".join(f"first_value({name} IGNORE NULLS) OVER later AS {name}" for name in _LAGS)}
FROM ({_history_sql(_LAGS, "mcc")})
WINDOW later AS (PARTITION BY series ORDER BY target_day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""
