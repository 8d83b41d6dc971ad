"""DuckDB SQL equivalents of the :mod:`lagcast.plans.streams` output tables that need no image processing."""

from lagcast.plans.cameras_sql import COUNTED_FRAMES
from lagcast.plans.daily_sql import (
    DAILY_CARD_CANCELLATIONS,
    DAILY_DISTINCT_COUNTS,
    DAILY_VOLUME,
)
from lagcast.plans.history_sql import KNOWN_HISTORY
from lagcast.plans.inputs_sql import PAYMENTS, RATED_PAYMENTS, cast_money

DAILY_VOLUME_STREAM = f"""
SELECT transaction_date, total_tx, total_accepted, total_rejected, total_operation_amount, unique_cards
FROM ({DAILY_VOLUME}) JOIN ({DAILY_DISTINCT_COUNTS}) USING (transaction_date)
"""

LATE_LABEL_TOTALS_STREAM = f"""
WITH {PAYMENTS}
SELECT transaction_date, count(*) AS verdict_rows, count(*) FILTER (fraud_sp > 0) AS fraud_rows,
       max(fraud_classification_datetime) AS last_label_at, {cast_money("coalesce(sum(loss), 0)")} AS known_loss,
       {cast_money("coalesce(sum(loss) FILTER (known_day > transaction_date + 14), 0)")} AS late_loss
FROM payments WHERE fraud_classification_datetime IS NOT NULL GROUP BY transaction_date
"""

KNOWN_HISTORY_STREAM = f"""
SELECT transaction_date AS target_day, lag_1, lag_7, lag_14, rolling_sum_7, rolling_sum_14 FROM ({KNOWN_HISTORY})
"""

CANCELLATION_LOAD_STREAM = f"""
SELECT transaction_date, total_tx, coalesce(cancellation_events, 0) AS cancellations,
       cancellation_events * total_tx AS total_cancellations
FROM ({DAILY_VOLUME}) LEFT JOIN ({DAILY_CARD_CANCELLATIONS}) ON status_date = transaction_date
"""

MERCHANT_REGISTRY_STREAM = f"""
WITH {PAYMENTS}
SELECT merchant_name, count(*) AS tx_count, min(transaction_date) AS first_seen_date,
       max(transaction_date) AS last_seen_date, count(*) FILTER (source_extract = 'train') = 0 AS added_by_stream
FROM payments GROUP BY merchant_name
"""

HIGH_RISK_PAYMENT_STREAM = f"""
WITH {PAYMENTS}, {RATED_PAYMENTS}
SELECT id, transaction_datetime, mcc, fraud_risk_rank, penalized_operation_amount
FROM rated_payments WHERE source_extract = 'oos' AND is_high_risk_merchant = 1
"""

CROWD_PER_MINUTE_STREAM = f"""
WITH {COUNTED_FRAMES}
SELECT camera_id, date_trunc('minute', ts) AS minute_start, count(*) AS frame_count,
       avg(surfer_count) AS mean_surfers, max(surfer_count) AS max_surfers
FROM counted_frames WHERE epoch_us(arrived_at) - epoch_us(ts) <= 60000000 GROUP BY camera_id, minute_start
"""
