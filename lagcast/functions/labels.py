"""Column expressions for fraud labels, status flags and derived amounts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lagcast.columns import MONEY_TYPE
from lagcast.functions.numeric import amount_where, flag

FRAUD, UNKNOWN, GENUINE = 1, 0, -1

_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"


def ternary_label(score: Column) -> Column:
    """Map a score to ``FRAUD`` if positive, ``UNKNOWN`` if null, and ``GENUINE`` otherwise."""
    return F.when(score.isNull(), UNKNOWN).when(score > 0, FRAUD).otherwise(GENUINE)


def labelled_amount(label: Column, amount: Column) -> Column:
    """Return the amount for confirmed fraud, and 0 for any other payment."""
    return amount_where(label == FRAUD, amount)


def status_flag(status: Column, *values: str) -> Column:
    """Return 1 if the status exactly matches one of ``values``, and 0 otherwise, including for null."""
    return flag(status.isin(*values))


def accepted_loss(accepted_flag: Column, fraud_amount: Column) -> Column:
    """Return the fraud amount for accepted payments, and 0 otherwise, since declined fraud incurs no loss."""
    return amount_where(accepted_flag == 1, fraud_amount)


def starts_with_flag(text: Column, prefix: str) -> Column:
    """Return 1 if ``text`` starts with ``prefix``, 0 if it does not, and null if it is null."""
    return text.startswith(prefix).cast("int")


def parse_integer(text: Column) -> Column:
    """Parse an integer, allowing a sign, leading zeros and surrounding whitespace. Returns null for invalid input."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def code_flags(code: Column, codes: Iterable[tuple[str, int]]) -> dict[str, Column]:
    """One-hot encode an integer column as a named 0/1 flag for each entry in ``codes``."""
    return {name: flag(code == value) for name, value in codes}


def risk_weighted_amount(amount: Column, risk_rank: Column) -> Column:
    """Multiply an amount by its risk rank. Returns null if the rank is null."""
    return (amount.cast(MONEY_TYPE) * risk_rank).cast(MONEY_TYPE)
