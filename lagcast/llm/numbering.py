"""Distributed running totals and row numbers that avoid processing a whole group in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lagcast.session import materialize, get_shuffle_partitions

# monotonically_increasing_id() stores the row offset in this many low bits, and the partition id above them.
_ROW_OFFSET_BITS = 33


class RunningTotals:
    """Running totals of ``amount`` per non-null ``group_col``, ordered by the 64-bit hash in ``hash_col``.

    The leading bits of the hash split each group into equal-sized buckets (the ``lane`` column). Each bucket is summed
    independently and then offset by the total of the preceding buckets, so the bucket count does not affect the result.
    """

    def __init__(self, rows: DataFrame, group_col: str, amount: Column, hash_col: str):
        bucket_bits = get_shuffle_partitions(rows.sparkSession).bit_length() + 2
        self._group = group_col
        self._rows = rows.withColumn("lane", F.shiftright(hash_col, 64 - bucket_bits))
        self._lanes = materialize(
            self._rows.groupBy(group_col, "lane").agg(F.sum(amount).alias("total"))
        )
        self._in_lane = (
            F.sum(amount).over(_cumulative_window([group_col, "lane"], hash_col))
            - amount
        )

    def totals(self) -> DataFrame:
        """Return the ``total`` for each group."""
        return self._lanes.groupBy(self._group).agg(F.sum("total").alias("total"))

    def rows(self, group_df: DataFrame | None = None) -> DataFrame:
        """Return the rows with their exclusive running total, ``before``, and ``group_df`` joined at bucket level."""
        bucket_offset = F.sum("total").over(
            _cumulative_window([self._group], "lane")
        ) - F.col("total")
        buckets = self._lanes.select(
            self._group, "lane", bucket_offset.alias("lane_start")
        )
        if group_df is not None:
            buckets = buckets.join(group_df, self._group)
        joined_df = self._rows.join(buckets, [self._group, "lane"])
        return joined_df.withColumn("before", F.col("lane_start") + self._in_lane).drop(
            "lane", "lane_start"
        )


def with_row_number(rows: DataFrame, *order_by: Column) -> DataFrame:
    """Add a zero-based row ``number`` ordered by ``order_by``, using a range sort and broadcast partition offsets."""
    row_offset = F.monotonically_increasing_id() % (1 << _ROW_OFFSET_BITS)
    sorted_df = materialize(rows.orderBy(*order_by)).withColumns(
        {"partition": F.spark_partition_id(), "place": row_offset}
    )
    partition_offset = F.sum("count").over(_cumulative_window([], "partition")) - F.col(
        "count"
    )
    offsets_df = (
        sorted_df.groupBy("partition")
        .count()
        .select("partition", partition_offset.alias("start"))
    )
    return sorted_df.join(F.broadcast(offsets_df), "partition").select(
        *rows.columns, (F.col("start") + F.col("place")).alias("number")
    )


def storage_order_key() -> Column:
    """Return a sort key that restores a table's write order, since a plain scan reads the largest files first.

    Rows that are not read from files keep their current order.
    """
    part_number = F.regexp_extract(
        F.input_file_name(), r"/part-([0-9]+)[^/]*$", 1
    ).try_cast("long")
    block_start = F.input_file_block_start()
    row_id = F.monotonically_increasing_id()
    return F.struct(
        part_number.alias("part"), block_start.alias("split"), row_id.alias("place")
    )


def _cumulative_window(partition_cols: list[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
