"""DuckDB reference queries for the non-approximate plans in :mod:`lagcast.plans.delays`."""

from lagcast.plans.inputs_sql import EXTRACT_DATE, PAYMENTS, TEST_PERIOD, cast_money

FRAUDS = f"""
{PAYMENTS},
frauds AS (SELECT * FROM payments WHERE source_extract = 'train' AND fraud_sp > 0)"""


def labelled_share_sql(age: str, comparison_op: str, condition: str = "true") -> str:
    """Build a subquery for the share of frauds matching ``condition`` that are labelled within ``age`` days.

    The result is null unless at least one non-negative delay satisfies ``delay_days <comparison_op> <age>``.
    """
    return f"""(
        SELECT count(*) FILTER (f.delay_days IS NULL OR f.delay_days <= {age}) / count(*)
        FROM frauds f WHERE {condition} HAVING bool_or(f.delay_days >= 0 AND f.delay_days {comparison_op} {age})
    )"""


def delay_correction_sql(daily_query: str, comparison_op: str = "=") -> str:
    """Build a query that adds the capped age, correction factor and corrected loss to ``daily_query``."""
    return f"""
    WITH {FRAUDS},
    aged AS (
        SELECT *, CAST(least({EXTRACT_DATE} - transaction_date,
                             (SELECT max(delay_days) FROM frauds WHERE delay_days >= 0)) AS INT)
                      AS days_since_transaction
        FROM ({daily_query})
    )
    SELECT *, CAST(fraud_amount_accepted AS DOUBLE) / correction_factor AS corrected_accepted_fraud_amount
    FROM (SELECT *, {labelled_share_sql("days_since_transaction", comparison_op)} AS correction_factor FROM aged)"""


FRAUD_LABEL_DELAYS = (
    f"WITH {FRAUDS} SELECT id, label_delay_days, delay_days FROM frauds"
)

LABEL_DELAY_HISTOGRAM = f"""
WITH {FRAUDS}
SELECT delay_days, count(*) AS labelled_count, (SELECT count(*) FROM frauds) AS total_fraud
FROM frauds GROUP BY delay_days
"""

LABELLING_CURVE = f"""
WITH {FRAUDS}
SELECT delay_days, 100 * {labelled_share_sql("points.delay_days", "=")} AS pct_labelled
FROM (SELECT DISTINCT delay_days FROM frauds WHERE delay_days >= 0) points
"""

LABELLING_CURVE_BY_MCC = f"""
WITH {FRAUDS},
points AS (SELECT mcc, delay_days, count(*) AS labelled_count FROM frauds WHERE delay_days >= 0 GROUP BY ALL)
SELECT *, (SELECT count(*) FROM frauds f WHERE f.mcc IS NOT DISTINCT FROM points.mcc) AS total_fraud,
       100 * {labelled_share_sql("points.delay_days", "=", "f.mcc IS NOT DISTINCT FROM points.mcc")} AS pct_labelled
FROM points
"""

CORRECTED_DAILY_FRAUD = delay_correction_sql(
    f"SELECT transaction_date, {cast_money('sum(loss)')} AS fraud_amount_accepted FROM payments GROUP BY 1"
)

CORRECTED_FRAUD_BY_MCC = f"""
WITH {FRAUDS},
days AS (
    SELECT mcc, transaction_date, {cast_money("sum(loss)")} AS fraud_amount_accepted,
           CAST({EXTRACT_DATE} - transaction_date AS INT) AS age_days
    FROM payments GROUP BY mcc, transaction_date
)
SELECT *, CAST(fraud_amount_accepted AS DOUBLE) / correction_factor AS corrected_accepted_fraud_amount
FROM (
    SELECT *, {labelled_share_sql("age_days", "<=", "f.mcc IS NOT DISTINCT FROM days.mcc")} AS correction_factor
    FROM days
)
"""

DELAY_CORRECTION_BACKTEST = f"""
WITH {FRAUDS},
days AS (
    SELECT transaction_date, {cast_money("coalesce(sum(loss), 0)")} AS final_loss,
           final_loss - coalesce(sum(loss) FILTER (known_day > DATE '2025-04-30'), 0) AS known_loss,
           CAST(DATE '2025-04-30' - transaction_date AS INT) AS age_days
    FROM payments WHERE transaction_date {TEST_PERIOD} GROUP BY transaction_date
)
SELECT *, CAST(known_loss AS DOUBLE) / correction_factor AS estimated_loss
FROM (SELECT *, {labelled_share_sql("age_days", "<=")} AS correction_factor FROM days)
"""
