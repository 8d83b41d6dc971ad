"""Approximate equal-frequency binning of numeric columns, deterministic regardless of partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Histogram buckets are log-spaced in steps of 0.2%, giving about 1,150 buckets per order of magnitude.
_STEPS_PER_LOG = 500


def compute_bin_edges(
    df: DataFrame, columns: Sequence[Column], max_bins: int
) -> tuple[tuple[float, ...], ...]:
    """Compute the ascending edges between at most ``max_bins`` bins per double column, from a histogram of all rows."""
    min_values = df.agg(*[F.min(column) for column in columns]).first()
    # Offset by the minimum to preserve resolution for large positive values, such as timestamps.
    origin = F.lit([max(0.0, value or 0.0) for value in min_values])[F.col("pos")]
    value = F.col("col")
    offset = F.col("col") - origin
    histogram = (
        df.select(F.posexplode(F.array(*columns)))
        .filter(~F.isnan(value))
        .groupBy(
            "pos", F.signum(offset), F.floor(F.log(F.abs(offset)) * _STEPS_PER_LOG)
        )
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count("*").alias("rows"),
        )
    )
    buckets = sorted(histogram.select("pos", "low", "high", "rows").collect())
    return tuple(
        _equal_frequency_edges(
            [bucket for bucket in buckets if bucket.pos == i], max_bins
        )
        for i in range(len(columns))
    )


def with_bins(
    df: DataFrame,
    output_col: str,
    columns: Sequence[Column],
    edges: Sequence[Sequence[float]],
) -> DataFrame:
    """Add ``output_col``, an array of 1-based bin indices. Bins include their upper edge; NaN goes in the last bin."""
    value_cols, bucket_cols = (
        [f"_{prefix}_{i}" for i in range(len(columns))] for prefix in ("value", "bin")
    )
    # Bucketizer treats lower bounds as inclusive and requires at least two buckets.
    splits = [
        [
            -math.inf,
            *(math.nextafter(edge, math.inf) for edge in col_edges or [0.0]),
            math.inf,
        ]
        for col_edges in edges
    ]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=value_cols,
        outputCols=bucket_cols,
        handleInvalid="keep",
    )
    bins = F.array(
        *[
            F.least(bucket_col, F.lit(len(col_edges))) + 1
            for bucket_col, col_edges in zip(bucket_cols, edges)
        ]
    )
    return bucketizer.transform(df.withColumns(dict(zip(value_cols, columns)))).select(
        *df.columns, bins.alias(output_col)
    )


def _equal_frequency_edges(buckets: Sequence[Row], max_bins: int) -> tuple[float, ...]:
    """Choose edges that give each bin an equal share of the remaining rows, so a frequent value uses only one bin."""
    edges = []
    rows_in_bin = 0
    remaining_rows = sum(bucket.rows for bucket in buckets)
    for i, (bucket, next_bucket) in enumerate(zip(buckets, buckets[1:])):
        rows_in_bin = rows_in_bin + bucket.rows
        remaining_bins = max_bins - len(edges)
        if (
            len(buckets) - i <= remaining_bins
            or rows_in_bin + next_bucket.rows / 2 > remaining_rows / remaining_bins
        ):
            midpoint = bucket.high / 2 + next_bucket.low / 2
            edges.append(midpoint if midpoint < next_bucket.low else bucket.high)
            rows_in_bin, remaining_rows = 0, remaining_rows - rows_in_bin
    return tuple(edges)
