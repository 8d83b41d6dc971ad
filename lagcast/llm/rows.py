"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def row_to_struct(columns: Sequence[str] = ("*",)) -> Column:
    """Wrap the input columns in a struct so they cannot collide with an operator's intermediate columns."""
    return F.struct(*columns).alias(ROW)


def struct_to_row(df: DataFrame, **results: Column | str) -> DataFrame:
    """Restore the columns wrapped by ``row_to_struct`` and add ``results``, replacing columns of the same name."""
    # Use two selects: inside a lambda, Spark would resolve an intermediate column to a restored one of the same name.
    computed_df = df.select(ROW, *results.values()).toDF(ROW, *results)
    columns = {
        name.lower(): computed_df[ROW][name].alias(name)
        for name in df.schema[ROW].dataType.names
    }
    return computed_df.select(
        *(columns | {name: computed_df[name] for name in results}).values()
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))
