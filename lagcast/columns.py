"""Shared column names and data types."""

TIME = "transaction_datetime"
LABEL_TIME = "fraud_classification_datetime"
AMOUNT = "operation_amount"
CARD = "pan_encrypted"
MERCHANT = "merchant_name"
MCC = "mcc"

DAY = "transaction_date"
KNOWN_DAY = "known_day"
TARGET_DAY = "target_day"
LOSS = "fraud_amount_accepted"
CORRECTED_LOSS = "corrected_accepted_fraud_amount"
EXTRACT = "source_extract"
SPLIT = "data_split"

# Monetary amounts use decimals to keep sums exact, and are cast to double only for ratios and model inputs.
MONEY_TYPE = "decimal(38,2)"
