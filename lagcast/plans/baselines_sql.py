"""DuckDB reference queries for :mod:`lagcast.plans.baselines`."""

from lagcast.plans.daily_sql import DAILY_VOLUME
from lagcast.plans.history_sql import KNOWN_ROLLING_STATS
from lagcast.plans.inputs_sql import PAYMENTS, TEST_PERIOD, TRAINING_PERIOD

_LAST_WEEK_FORECAST = f"""
forecast AS (
    SELECT transaction_date, CAST(coalesce(fraud_amount_accepted, 0) AS DOUBLE) AS actual,
           coalesce(rolling_mean_7, 0) AS predicted,
           row_number() OVER (ORDER BY transaction_date) AS place, CAST(count(*) OVER () AS INT) AS test_days
    FROM ({DAILY_VOLUME}) JOIN ({KNOWN_ROLLING_STATS}) ON target_day = transaction_date
    WHERE transaction_date {TEST_PERIOD}
)"""

_ERRORS_BY_HORIZON = """
       CAST(count(*) FILTER (actual = 0) AS INT) AS zero_actuals, avg(abs(actual - predicted)) AS mae,
       100 * avg(abs((actual - predicted) / actual)) FILTER (actual <> 0) AS mape,
       avg(CASE WHEN predicted < actual THEN 1.25 * (actual - predicted) ELSE predicted - actual END)
           AS penalized_mae
FROM (SELECT *, unnest([1, 7, 30]) AS horizon FROM forecast)
WHERE horizon BETWEEN place AND test_days GROUP BY ALL"""

BASELINE_FORECAST_SERIES = f"""
WITH {_LAST_WEEK_FORECAST}
SELECT transaction_date, 'actual' AS series, actual AS amount FROM forecast
UNION ALL
SELECT transaction_date, 'predicted', predicted FROM forecast
"""

BASELINE_HORIZON_REPORT = (
    f"WITH {_LAST_WEEK_FORECAST} SELECT horizon, test_days, {_ERRORS_BY_HORIZON}"
)

HORIZON_REPORT_BY_MERCHANT = f"""
WITH {PAYMENTS},
days AS (SELECT merchant_name, transaction_date, coalesce(sum(loss), 0) AS loss FROM payments GROUP BY ALL),
forecast AS (
    SELECT merchant_name, CAST(loss AS DOUBLE) AS actual,
           (SELECT coalesce(avg(t.loss), 0) FROM days t
            WHERE t.merchant_name IS NOT DISTINCT FROM days.merchant_name
                AND t.transaction_date {TRAINING_PERIOD}) AS predicted,
           row_number() OVER (PARTITION BY merchant_name ORDER BY transaction_date) AS place,
           CAST(count(*) OVER (PARTITION BY merchant_name) AS INT) AS test_days
    FROM days WHERE transaction_date {TEST_PERIOD}
)
SELECT merchant_name, horizon, test_days, predicted, {_ERRORS_BY_HORIZON}
"""
