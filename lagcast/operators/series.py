"""Row indexing and null filling for daily series.

A series has one row per date, so window size is bounded by the date range regardless of source data volume. With
``by`` as the partition keys, one call processes any number of series in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_row_index(
    series: DataFrame,
    order_by: Sequence[str],
    index_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``index_column``, a zero-based row index within each series, ordered by ``order_by``."""
    return series.withColumn(
        index_column,
        F.row_number().over(Window.partitionBy(*by).orderBy(*order_by)) - 1,
    )


def backfill(
    series: DataFrame, columns: Sequence[str], order_by: str, by: Sequence[str] = ()
) -> DataFrame:
    """Replace each null with the next non-null value in the same series. Trailing nulls are left unfilled."""
    partition_clause = (
        f"PARTITION BY {', '.join(f'`{key}`' for key in by)}" if by else ""
    )
    # Descending order gives an expanding window frame, which Spark evaluates in linear time.
    window_spec = (
        f"({partition_clause} ORDER BY `{order_by}` DESC ROWS UNBOUNDED PRECEDING)"
    )
    return _replace_columns(
        series,
        columns,
        lambda column: f"last({column}) IGNORE NULLS OVER {window_spec}",
    )


def fill_nulls(df: DataFrame, columns: Sequence[str], value: int = 0) -> DataFrame:
    """Fill nulls in numeric ``columns`` with an integer, preserving the column types."""
    return _replace_columns(
        df, columns, lambda column: f"coalesce({column}, {value:d})"
    )


def _replace_columns(
    df: DataFrame, columns: Sequence[str], build_expr: Callable[[str], str]
) -> DataFrame:
    """Replace ``columns`` with SQL expressions. On wide tables, SQL strings are much faster to build than Columns."""
    if missing_columns := set(columns).difference(df.columns):
        raise ValueError(f"there is no column {', '.join(sorted(missing_columns))}")
    return df.selectExpr(
        *[
            f"{build_expr(f'`{name}`')} AS `{name}`" if name in columns else f"`{name}`"
            for name in df.columns
        ]
    )
