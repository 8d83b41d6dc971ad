"""Column expressions for flags, exact monetary sums, exactly rounded ratios and approximate quantiles."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lagcast.columns import MONEY_TYPE

# Leaves enough precision to scale a ratio's operand by a power of ten without losing digits.
_RATIO_OPERAND = "decimal(30,2)"

# Quantile sketches lose some accuracy on every merge, so the requested accuracy is multiplied by this factor.
_SKETCH_MARGIN = 10


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping to its key."""
    return [column.alias(name) for name, column in columns.items()]


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return condition.eqNullSafe(True).cast("int")


def amount_where(condition: Column, amount: Column) -> Column:
    """Return the amount (which may be null) if the condition is true, and 0 otherwise."""
    return F.when(condition, amount).otherwise(0)


def money_sum(amount: Column | str) -> Column:
    """Compute the exact sum of non-null amounts. Returns null if all amounts are null."""
    return F.sum(amount).cast(MONEY_TYPE)


def money_total(amount: Column | str) -> Column:
    """Compute the exact sum of amounts, treating nulls as 0."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY_TYPE)


def rounded_ratio(dividend: Column, divisor: Column, scale: int = 4) -> Column:
    """Divide two counts or amounts, rounding half away from zero. Returns null if the divisor is 0.

    Floating-point division can round ties the wrong way, and high-precision decimal division rounds its own
    result. To avoid both, the quotient is truncated exactly to ``scale + 1`` decimal places and then rounded.
    """
    scale_factor = 10 ** (scale + 1)
    scaled_dividend = dividend.cast(_RATIO_OPERAND) * scale_factor
    divisor = divisor.cast(_RATIO_OPERAND)
    scaled_quotient = F.try_divide(
        scaled_dividend - F.try_mod(scaled_dividend, divisor), divisor
    )
    return F.round(scaled_quotient, -1).cast("double") / scale_factor


def approximate_quantiles(
    value: Column | str, quantiles: float | Sequence[float], relative_error: float
) -> Column:
    """Compute approximate quantiles as an aggregate, with a rank error of at most ``relative_error``."""
    return F.percentile_approx(
        value, quantiles, math.ceil(_SKETCH_MARGIN / relative_error)
    )


def deterministic_sum(value: Column | str) -> Column:
    """Sum a small group of doubles in sorted order, so the result is bit-identical regardless of row order."""
    return F.aggregate(
        F.sort_array(F.collect_list(value)), F.lit(0.0), lambda acc, x: acc + x
    )
