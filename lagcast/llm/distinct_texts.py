"""Deduplicate the texts of a corpus and partition them into blocks of roughly equal size."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagcast.llm.rows import text_or_empty
from lagcast.session import materialize

# Per-row overhead added to the text size, so that blocks of very short texts are also bounded.
_ROW_BYTES = 64
# Maximum number of hot keys to broadcast, at 24 bytes each.
_MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class DistinctTexts:
    """``members`` holds each row's ``doc_id`` and ``digest``; ``blocks`` holds each digest's ``block`` and ``text``."""

    members: DataFrame
    blocks: DataFrame
    n_blocks: int
    n_bytes: int


def text_digest() -> Column:
    """Return a 128-bit hash of a document's text."""
    return F.unhex(F.md5(text_or_empty().cast("binary"))).alias("digest")


def partition_distinct_texts(documents: DataFrame, block_bytes: int) -> DistinctTexts:
    """Hash-partition the distinct texts into blocks of about ``block_bytes``, shuffling the text only once.

    Texts are deduplicated within each block. The largest duplicate groups would skew their blocks, so they are
    collapsed to one row before the shuffle.
    """
    size = (F.octet_length(text_or_empty()).cast("long") + _ROW_BYTES).alias("size")
    members = materialize(documents.select("doc_id", text_digest(), size))
    n_bytes = members.agg(F.sum("size")).first()[0] or 0
    n_blocks = max(1, math.ceil(n_bytes / block_bytes))
    blocks = (
        collapse_hot_keys(documents, members, block_bytes // 64)
        .select(
            F.pmod(F.xxhash64("digest"), F.lit(n_blocks)).alias("block"),
            "digest",
            "text",
        )
        .repartition("block")
        .groupBy("block", "digest")
        .agg(F.first("text").alias("text"))
    )
    return DistinctTexts(members.drop("size"), blocks, n_blocks, n_bytes)


def collapse_hot_keys(
    documents: DataFrame, members: DataFrame, max_surplus: int
) -> DataFrame:
    """Return each row's ``digest`` and ``text``, deduplicating texts whose extra copies exceed ``max_surplus`` bytes.

    ``members`` holds each row's ``doc_id``, ``digest`` and ``size``. For each hot key, the scan keeps the row with the
    smallest id. If that id is duplicated, or all ids are null, a second scan deduplicates with map-side aggregation.
    """
    largest_groups = (
        members.groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            (F.sum("size") - F.max("size")).alias("surplus"),
        )
        .filter(F.col("surplus") > max_surplus)
        .orderBy(F.desc("surplus"), "digest")
        .limit(_MAX_HOT_KEYS)
    )
    has_min_id = F.col("doc_id").eqNullSafe(F.col("first_id"))
    min_id_count = F.col("count")
    min_id_rows = members.join(F.broadcast(largest_groups), "digest").filter(has_min_id)
    hot_keys = materialize(min_id_rows.groupBy("digest", "first_id").count())
    texts = documents.select("doc_id", text_digest(), text_or_empty().alias("text"))
    texts = texts.join(F.broadcast(hot_keys), "digest", "left")
    filtered_texts = texts.filter(
        min_id_count.isNull() | (has_min_id & (min_id_count == 1))
    ).select("digest", "text")
    if hot_keys.filter(min_id_count > 1).isEmpty():
        return filtered_texts
    return filtered_texts.union(
        texts.filter(min_id_count > 1).select("digest", "text").distinct()
    )
