"""Exact top-k maximum inner product search over a bit-sliced index.

The index is a table of blocks, each holding the bit slices of a bounded number of vectors. Queries are also grouped
into blocks. Each tile (an index block paired with a query block) is searched once, and the hits are merged per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagcast.llm import bit_slices
from lagcast.llm.vectors import is_finite, to_padded_matrix
from lagcast.session import materialize, get_shuffle_partitions

_BLOCK_SCHEMA = (
    "block long, ids array<long>, lowest array<long>, n_slices long, slices binary"
)
_HIT_SCHEMA = "query_id long, vec_id long, score long"
# Small enough for a batch's partial sums to fit in the CPU cache.
_QUERY_BATCH_SIZE = 16


@dataclass(frozen=True)
class BitSlicedIndex:
    """A DataFrame of index ``blocks``, with block ids in the range ``[0, n_blocks)``."""

    blocks: DataFrame
    n_blocks: int


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each ``vec_id`` with its ``codes``: every component cast to double, multiplied by ``scale`` and floored.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Ids are deduplicated by keeping
    the greatest codes. Other columns are ignored. Fails if a vector's norm is so large that a score could overflow
    64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    fits_int64 = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    codes = F.when(fits_int64, F.transform(scaled, lambda x: F.floor(x))).otherwise(
        F.raise_error(
            F.concat(
                F.lit("64-bit scores cannot hold the products of vector "), "vec_id"
            )
        )
    )
    valid_df = embeddings.filter(
        F.col("vec_id").isNotNull() & is_finite(F.col("embedding"))
    )
    return materialize(
        valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
            F.max(codes).alias("codes")
        )
    )


def build_index(vectors: DataFrame, block_values: int = 1 << 19) -> BitSlicedIndex:
    """Build a bit-sliced index from quantised vectors, in blocks of about ``block_values`` components."""
    n_blocks = _compute_block_count(vectors, block_values)
    return BitSlicedIndex(
        materialize(
            vectors.groupBy(_hash_block_id(n_blocks)).applyInArrow(
                _build_index_block, _BLOCK_SCHEMA
            )
        ),
        n_blocks,
    )


def search_index(
    index: BitSlicedIndex, queries: DataFrame, k: int = 5, block_values: int = 1 << 15
) -> DataFrame:
    """Find the top ``k`` indexed vectors by inner product for each quantised query, excluding the query's own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by ascending id, and a query
    with fewer than ``k`` candidates returns them all. Shorter vectors are zero-padded. The result is empty if either
    input is empty. Queries are shuffled in blocks of about ``block_values`` components.
    """
    n_query_blocks = _compute_block_count(queries, block_values)
    query_blocks = (
        queries.groupBy(_hash_block_id(n_query_blocks).alias("query_block"))
        .agg(F.collect_list(F.struct("vec_id", "codes")).alias("queries"))
        .withColumn("block", _explode_range(index.n_blocks))
    )
    index_blocks = index.blocks.withColumn(
        "query_block", _explode_range(n_query_blocks)
    )
    # Tiles are small in bytes but expensive to search, so fix the partition count to stop AQE coalescing by size.
    join_keys = ["block", "query_block"]
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    tiles = index_blocks.repartition(n_partitions, *join_keys).join(
        query_blocks.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_struct_array():
                yield from _search_tile(tile, k)

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = tiles.mapInArrow(search_partition, _HIT_SCHEMA).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _compute_block_count(vectors: DataFrame, block_values: int) -> int:
    n_rows, max_dimensions = vectors.agg(F.count("*"), F.max(F.size("codes"))).first()
    return max(1, math.ceil(n_rows * max(max_dimensions or 0, 16) / block_values))


def _hash_block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _build_index_block(key: tuple, rows: pa.Table) -> pa.Table:
    """Build one index block: its sorted ids and the bit slices of each dimension's offsets from its minimum."""
    rows = rows.sort_by("vec_id")
    codes = to_padded_matrix(rows["codes"])
    lower_bounds = codes.min(axis=0)
    slices = bit_slices.to_bit_slices(codes - lower_bounds)
    return pa.table(
        {
            "block": [key[0].as_py()],
            "ids": [rows["vec_id"].to_numpy()],
            "lowest": [lower_bounds],
            "n_slices": [len(slices)],
            "slices": [slices.tobytes()],
        }
    )


def _search_tile(tile: pa.StructScalar, k: int) -> Iterator[pa.RecordBatch]:
    ids = tile["ids"].values.to_numpy()
    lower_bounds = tile["lowest"].values.to_numpy()
    shape = (tile["n_slices"].as_py(), len(lower_bounds), -(-len(ids) // 64))
    slices = np.frombuffer(tile["slices"].as_py(), np.uint64).reshape(shape)
    # Negative weights use the dimension's bitwise complement, which offsets all scores of a query by a constant.
    operands = np.concatenate(
        [slices, ~slices, np.zeros((shape[0], 1, shape[2]), np.uint64)], axis=1
    )
    upper_bounds = lower_bounds + (1 << len(slices)) - 1

    queries = tile["queries"].values
    all_ids = queries.field("vec_id").to_numpy()
    all_codes = to_padded_matrix(queries.field("codes"))[:, : len(lower_bounds)]
    all_codes = np.pad(all_codes, [(0, 0), (0, len(lower_bounds) - all_codes.shape[1])])
    for start in range(0, len(all_ids), _QUERY_BATCH_SIZE):
        query_ids = all_ids[start : start + _QUERY_BATCH_SIZE]
        codes = all_codes[start : start + _QUERY_BATCH_SIZE]
        pos_weights = np.maximum(codes, 0)
        neg_weights = np.maximum(-codes, 0)
        sums = bit_slices.weighted_sums(operands, np.hstack([pos_weights, neg_weights]))
        query_idx, row_idx = bit_slices.top_k_rows(
            sums, bit_slices.pack_bitmap(ids != query_ids[:, None]), k
        )
        scores = (
            bit_slices.decode_values(sums, query_idx, row_idx)
            + (pos_weights @ lower_bounds - neg_weights @ upper_bounds)[query_idx]
        )
        yield pa.record_batch(
            {"query_id": query_ids[query_idx], "vec_id": ids[row_idx], "score": scores}
        )
