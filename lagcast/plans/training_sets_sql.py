"""DuckDB SQL equivalents of the :mod:`lagcast.plans.training_sets` queries that have exact results."""

from lagcast.config import MODEL_FEATURES
from lagcast.plans.daily_sql import (
    DAILY_CARD_CANCELLATIONS,
    DAILY_DECLINE_MATCHES,
    DAILY_FEATURE_TABLE,
)
from lagcast.plans.delays_sql import delay_correction_sql
from lagcast.plans.history_sql import KNOWN_HISTORY
from lagcast.plans.inputs_sql import (
    DATA_SPLIT,
    PAYMENTS,
    DECLINE_CODES,
    TRAINING_PERIOD,
    cast_money,
)

_UNFILLED_FEATURES = f"SELECT * FROM ({DAILY_FEATURE_TABLE}) JOIN ({KNOWN_HISTORY}) USING (transaction_date)"

_BACKFILL_WINDOW = (
    "(ORDER BY transaction_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
)

DAILY_MODEL_TABLE = delay_correction_sql(f"""
SELECT transaction_date, first_value(COLUMNS(* EXCLUDE (transaction_date)) IGNORE NULLS) OVER {_BACKFILL_WINDOW}
FROM ({_UNFILLED_FEATURES})
""")

_TRUE_COUNTS = f"""
SELECT days.* REPLACE (
    cancellation_events AS total_cancellations, {", ".join(f"refused.{name} AS {name}" for name in DECLINE_CODES)}
)
FROM ({_UNFILLED_FEATURES}) days JOIN ({DAILY_DECLINE_MATCHES}) refused USING (transaction_date)
LEFT JOIN ({DAILY_CARD_CANCELLATIONS}) ON status_date = transaction_date
"""

REPAIRED_MODEL_TABLE = delay_correction_sql(
    f"SELECT transaction_date, coalesce(COLUMNS(* EXCLUDE (transaction_date)), 0) FROM ({_TRUE_COUNTS})",
    "<=",
)

MODEL_MATRIX = f"""
WITH days AS MATERIALIZED (
    SELECT transaction_date, {DATA_SPLIT} AS data_split,
           {", ".join(f"CAST({name} AS DOUBLE) AS {name}" for name in MODEL_FEATURES)},
           corrected_accepted_fraud_amount
    FROM ({DAILY_MODEL_TABLE})
)
SELECT * REPLACE ({", ".join(f"coalesce({name}, 0) AS {name}" for name in MODEL_FEATURES)})
FROM days WHERE data_split = 'train'
UNION ALL
SELECT transaction_date, data_split,
       coalesce(first_value(COLUMNS(* EXCLUDE (transaction_date, data_split)) IGNORE NULLS) OVER {_BACKFILL_WINDOW}, 0)
FROM days WHERE data_split = 'test'
"""

_COPY_NUMBER = "CAST(unnest(generate_series(1, CASE WHEN target > 100000 THEN 5 ELSE 1 END)) AS INT)"

OVERSAMPLED_FOLDS = f"""
WITH days AS (
    SELECT transaction_date, corrected_accepted_fraud_amount AS target FROM ({DAILY_MODEL_TABLE})
    WHERE transaction_date {TRAINING_PERIOD} AND target IS NOT NULL
)
SELECT *, row_number() OVER line - 1 AS row_position, CAST(ntile(3) OVER line - 1 AS INT) AS fold
FROM (SELECT transaction_date, {_COPY_NUMBER} AS copy_number, target, CAST(target > 100000 AS INT) AS is_peak FROM days)
WINDOW line AS (ORDER BY is_peak, copy_number, transaction_date)
"""

LEAK_FREE_FOLDS_BY_MCC = f"""
WITH {PAYMENTS},
days AS (
    SELECT mcc, transaction_date, {cast_money("sum(loss)")} AS target,
           CAST(ntile(3) OVER (PARTITION BY mcc ORDER BY transaction_date) - 1 AS INT) AS fold
    FROM payments WHERE transaction_date {TRAINING_PERIOD} GROUP BY mcc, transaction_date HAVING count(loss) > 0
)
SELECT mcc, transaction_date, {_COPY_NUMBER} AS copy_number, target, fold FROM days
"""
