"""Forecast error metrics as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mae(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(actual - predicted))


def mape(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute percentage error, excluding rows where the actual value is 0."""
    return 100 * F.avg(F.abs(F.try_divide(actual - predicted, actual)))


def penalized_mae(
    actual: Column,
    predicted: Column,
    under_weight: float = 1.0,
    over_weight: float = 1.0,
) -> Column:
    """Compute the mean absolute error with separate weights for under- and over-prediction."""
    weight = F.when(predicted < actual, under_weight).otherwise(over_weight)
    return F.avg(F.abs(actual - predicted) * weight)
