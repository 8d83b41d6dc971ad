"""Skew-resistant joins between large fact tables and their dimensions."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DecimalType,
    StringType,
    StructType,
)

from lagcast.session import get_broadcast_threshold, materialize, get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. It only affects partitioning: every row is still joined.
HOT_KEY_SAMPLE_FRACTION = 0.01

_SALT_COLUMN = "_lane"


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join with null-safe key equality, keeping the key columns from ``left``."""
    key_aliases = {key: f"_right_{key}" for key in on}
    condition = reduce(
        operator.and_,
        [F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()],
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def assemble_features(
    daily_df: DataFrame, *feature_dfs: DataFrame, on: str
) -> DataFrame:
    """Left-join feature tables to ``daily_df``. Each has at most one row per date, so it is safe to broadcast."""
    return reduce(
        lambda acc, df: acc.join(F.broadcast(df), on, "left"), feature_dfs, daily_df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a stored or cached DataFrame with a flat schema fits the session's broadcast threshold."""
    return df.agg(F.zeroifnull(F.sum(_estimate_row_bytes(df.schema)))).first()[
        0
    ] <= get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast threshold. Otherwise return it unchanged."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    defaults: Mapping[str, object] | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Left-join ``facts`` to a ``dimension`` of unknown size that has one row per key.

    The dimension is materialized and measured first. If it fits the session's broadcast threshold, it is broadcast
    and the facts are not shuffled. Otherwise both sides are shuffled, with hot keys salted across several tasks.
    ``defaults`` fill nulls in the result, and null keys match only if ``match_nulls`` is set.
    """
    dimension = materialize(dimension)
    join_keys = list(on)
    if fits_broadcast(dimension):
        dimension = F.broadcast(dimension)
    else:
        facts, dimension = salt_hot_keys(facts, dimension, on)
        join_keys.append(_SALT_COLUMN)
    joined = (
        null_safe_join(facts, dimension, join_keys)
        if match_nulls
        else facts.join(dimension, join_keys, "left")
    )
    joined = joined.drop(_SALT_COLUMN)
    return joined.fillna(dict(defaults)) if defaults else joined


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    by: Sequence[str],
    time_col: str,
    skewed: bool = False,
) -> DataFrame:
    """Left-join each fact to the latest ``history`` row for its key at or before ``time_col``.

    Both inputs need the ``by`` and ``time_col`` columns, and ``history`` must be unique on them. Null keys match
    each other. The inputs are unioned and sorted together, so a fact is never paired with more than one history
    row. Set ``skewed`` unless each key is known to have few facts, such as one per day.
    """
    keys = list(by)
    value_cols = [name for name in history.columns if name not in (*by, time_col)]
    if skewed:
        facts, history = salt_hot_keys(facts, history, by)
        keys.append(_SALT_COLUMN)
    packed_history = history.select(
        *keys, time_col, F.struct(*value_cols).alias("_step")
    )
    is_fact = F.col("_step").isNull()
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, is_fact)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_by_name(facts, packed_history)
        .withColumn("_latest", F.last("_step", ignorenulls=True).over(as_of_window))
        .filter(is_fact)
        .select("*", "_latest.*")
        .drop("_step", "_latest", _SALT_COLUMN)
    )


def salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, ``_lane``, to both sides of a join to spread hot keys across partitions.

    A key gets one salt value per half partition of facts, and its dimension rows are replicated for each value.
    The number of hot keys is therefore at most twice the partition count, which bounds the hot key table.
    A fact's salt is derived from its input partition ID, which is stable across task retries and, unlike a
    row hash, also spreads exact duplicates.
    """
    key_hash = F.xxhash64(*on).alias("_key_hash")
    key_counts = (
        facts.select(key_hash)
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("_key_hash")
        .count()
    )
    key_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    required_salts = F.ceil(
        key_fraction * 2 * get_shuffle_partitions(facts.sparkSession)
    ).cast("int")
    hot_keys = materialize(
        key_counts.select("_key_hash", required_salts.alias("_lanes")).filter(
            "_lanes > 1"
        )
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias(_SALT_COLUMN))

    salt_count = F.coalesce("_lanes", F.lit(1))
    return (
        with_salt(facts, F.pmod(F.spark_partition_id(), salt_count)),
        with_salt(dimension, F.explode(F.sequence(F.lit(0), salt_count - 1))),
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Return an upper bound on a row's broadcast size in bytes. The schema must be flat."""
    if not all(isinstance(field.dataType, AtomicType) for field in schema):
        raise TypeError(
            f"only dimensions of flat columns can be measured; got {schema.simpleString()}"
        )
    var_length_cols = [
        field.name
        for field in schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    decimal_count = sum(isinstance(field.dataType, DecimalType) for field in schema)
    fixed_bytes = F.lit(
        8 * (1 + len(schema) + len(var_length_cols) + 2 * decimal_count)
    ).cast("long")
    return sum(
        (F.zeroifnull(F.octet_length(name)) for name in var_length_cols), fixed_bytes
    )
