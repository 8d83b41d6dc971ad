"""Error metrics and chart data for daily series of ``actual`` and ``predicted`` values.

A horizon of h covers the first h rows of a series by date. It is not a forecast made h days ahead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagcast.columns import DAY
from lagcast.config import ReportSettings
from lagcast.functions.errors import mae, mape, penalized_mae
from lagcast.functions.numeric import named
from lagcast.operators.series import with_row_index

ERROR_METRICS = ("mae", "mape", "penalized_mae")


def explode_horizons(
    series: DataFrame, horizons: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row for every ``horizon`` that covers it, skipping horizons longer than the series' ``test_days``."""
    indexed = with_row_index(series, [DAY], "position", by)
    return (
        indexed.withColumn(
            "test_days", F.count("*").over(Window.partitionBy(*by)).cast("int")
        )
        .withColumn("horizon", F.explode(F.lit(sorted(set(horizons)))))
        .filter(
            (F.col("position") < F.col("horizon"))
            & (F.col("horizon") <= F.col("test_days"))
        )
        .drop("position")
    )


def compute_horizon_metrics(
    series: DataFrame,
    settings: ReportSettings = ReportSettings(),
    by: Sequence[str] = (),
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute unrounded error metrics per series and horizon. Any ``extra`` aggregate columns precede them.

    ``zero_actuals`` counts the days excluded from MAPE because their actual value is 0.
    """
    actual = F.col("actual")
    predicted = F.col("predicted")
    metrics = {
        **(extra or {}),
        "zero_actuals": F.count_if(actual == 0).cast("int"),
        "mae": mae(actual, predicted),
        "mape": mape(actual, predicted),
        "penalized_mae": penalized_mae(
            actual, predicted, settings.under_weight, settings.over_weight
        ),
    }
    return (
        explode_horizons(series, settings.horizons, by)
        .groupBy(*by, "horizon", "test_days")
        .agg(*named(metrics))
    )


def collect_in_date_order(value_col: str) -> Column:
    """Return an aggregate expression that collects ``value_col`` into an array sorted by date."""
    return F.sort_array(F.collect_list(F.struct(DAY, value_col)))[value_col]


def round_metrics(report: DataFrame) -> DataFrame:
    """Round the error metrics to two decimal places for publishing."""
    return report.withColumns(
        {name: F.col(name).cast("decimal(38,2)") for name in ERROR_METRICS}
    )


def forecast_series(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``actual`` and ``predicted`` into long format (``series``, ``amount``) for charting."""
    return series.unpivot([*by, DAY], ["actual", "predicted"], "series", "amount")
