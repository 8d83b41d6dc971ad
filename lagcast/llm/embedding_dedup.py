"""Find near-duplicate embeddings using random-hyperplane LSH, exact cosine similarity and connected components.

Exact duplicates are merged first. Each distinct vector then gets one signature per hash table from the signs of its
projections, and a sketch from 64 additional hyperplanes. Bucketing uses only ids and sketches; a full vector is shuffled
for comparison only if its bucket contains a similar sketch. Large buckets are split into blocks, and each pair of
blocks forms a tile of bounded size. Tiles emit edge counts and a spanning forest instead of all matching pairs.

Larger inputs need more hash tables. Tables are processed in batches to keep disk usage per vector constant.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagcast.llm.arrays import chunk_by_size, rebatch_by_group
from lagcast.llm.components import connected_components, find_component_roots
from lagcast.llm.vectors import is_finite, to_padded_matrix
from lagcast.operators.joins import join_dimension
from lagcast.session import materialize, materialize_and_release_shuffles

_BUCKET_KEYS = ["signature", "table", "space"]
_TILE_KEYS = [*_BUCKET_KEYS, "low_block", "high_block"]
_BUCKET_ASSIGNMENT_SCHEMA = "signature long, table long, space string, node long"
_SKETCH_BITS = 64
# Minimum sampled rows for a bucket to count as hot. A full block contributes about twice this many to the sample.
_HOT_BUCKET_SAMPLES = 4
# Small tiles are batched into one matrix multiplication of about this many rows.
_ROW_BATCH_SIZE = 128


@dataclass(frozen=True)
class HyperplaneLSH:
    """Locality-sensitive hashing with ``tables`` independent hash tables of ``bits`` random hyperplanes each.

    Two sketches are similar if their Hamming distance is at most ``radius``.
    """

    tables: int
    bits: int
    radius: int = _SKETCH_BITS
    seed: int = 0

    @classmethod
    def for_recall(
        cls, threshold: float, miss_rate: float, group_size: int
    ) -> HyperplaneLSH:
        """Choose enough bits to make random collisions rare, and enough tables to meet target recall at the threshold.

        90% of the miss rate is budgeted to the hash tables and 10% to the sketch filter.
        """
        bits = max(8, group_size.bit_length() + 2)
        flip_prob = math.acos(threshold) / math.pi
        tables = math.ceil(
            math.log(0.9 * miss_rate) / math.log1p(-((1 - flip_prob) ** bits))
        )
        distance_pmf = reduce(np.convolve, [[1 - flip_prob, flip_prob]] * _SKETCH_BITS)
        tail_length = np.count_nonzero(distance_pmf[::-1].cumsum() <= 0.1 * miss_rate)
        return cls(tables, bits, _SKETCH_BITS - int(tail_length))

    def normals(self, dimensions: int) -> np.ndarray:
        """Return the normal vectors, one column per hyperplane, ordered by table."""
        return _random_normals(self.seed, dimensions, self.tables * self.bits)

    def signatures(self, vectors: np.ndarray, normals: np.ndarray) -> np.ndarray:
        """Return an integer signature for each vector in each table covered by ``normals``."""
        return _projection_signs(vectors, normals).reshape(
            len(vectors), -1, self.bits
        ) @ (1 << np.arange(self.bits))

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return a 64-bit sketch per vector, using hyperplanes independent of the hash tables."""
        signs = _projection_signs(
            vectors, _random_normals(self.seed + 1, vectors.shape[1], _SKETCH_BITS)
        )
        return np.packbits(signs, axis=1).view(np.int64).ravel()


def dedup_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    miss_rate: float = 0.001,
    block_rows: int = 512,
    tables_at_once: int = 16,
) -> DataFrame:
    """Link vectors with a double-precision cosine similarity of at least ``threshold``, and keep one per component.

    Pairs below the threshold are never linked. A pair exactly at it is missed with probability at most ``miss_rate``,
    and more similar pairs far less often. If ``within`` is set, only vectors with equal values in that column are
    compared. ``block_rows`` bounds memory per task, and ``tables_at_once`` bounds shuffle disk usage.

    Returns one row per ``vec_id`` with ``n_links`` (number of direct neighbours), ``component_id`` (the smallest id
    in the component) and ``kept``. A vector is never linked if it is null, empty or zero, has a null or non-finite
    element, or has a null in ``within``; nor are vectors of different lengths. Rows with the same id are deduplicated
    by taking the maximum. Rows with a null id are dropped, other columns are ignored, and empty input gives an empty
    result.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold and the miss rate must lie between 0 and 1")
    if block_rows < 1 or tables_at_once < 1:
        raise ValueError("block_rows and tables_at_once must be at least 1")
    group = F.col("item.group")
    vector = F.col("item.embedding")
    is_valid = (
        group.isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    items = materialize_and_release_shuffles(
        embeddings.filter(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.max(
                F.struct(
                    (F.col(within) if within else F.lit(0)).alias("group"), "embedding"
                )
            ).alias("item")
        )
        .withColumn("digest", F.when(is_valid, F.unhex(F.md5(F.to_json("item")))))
    )
    valid_items = items.filter(F.col("digest").isNotNull())
    distinct_vectors = materialize_and_release_shuffles(
        valid_items.groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("item").alias("item"),
        )
        .select(
            "digest",
            "node",
            "copies",
            F.concat_ws(":", F.size(vector), group).alias("space"),
            vector,
        )
    )
    max_group_size = (
        distinct_vectors.groupBy("space").count().agg(F.max("count")).first()[0]
    )
    lsh = HyperplaneLSH.for_recall(threshold, miss_rate, max_group_size or 0)

    tables = range(lsh.tables)
    table_batches = [
        tables[start : start + tables_at_once] for start in tables[::tables_at_once]
    ]
    edges = reduce(
        DataFrame.union,
        [
            _find_similarity_edges(distinct_vectors, lsh, batch, threshold, block_rows)
            for batch in table_batches
        ],
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(
        edges.select("node", "parent").filter("node != parent").distinct()
    )
    node_results = materialize(
        distinct_vectors.select("digest", "node", "copies")
        .join(degrees, "node", "left")
        .join(roots, "node", "left")
    )
    component = F.coalesce("root", "node", "vec_id")
    return (
        valid_items.select("vec_id", "digest")
        .join(node_results, "digest")
        .unionByName(
            items.filter(F.col("digest").isNull()).select("vec_id"),
            allowMissingColumns=True,
        )
        .select(
            "vec_id",
            (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            ),
            component.alias("component_id"),
            (F.col("vec_id") == component).alias("kept"),
        )
    )


def _find_similarity_edges(
    vectors: DataFrame,
    lsh: HyperplaneLSH,
    tables: range,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Return ``node`` rows with the count of edges first found in ``tables`` (``links``) and a spanning-forest ``parent``."""
    tiles = _assign_tiles(
        vectors,
        materialize_and_release_shuffles(
            _find_candidate_buckets(vectors, lsh, tables, block_rows)
        ),
        block_rows,
    )
    return materialize_and_release_shuffles(
        tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "node")
        .mapInArrow(
            _TileVerifier(lsh, threshold).run, "node long, parent long, links long"
        )
    )


def _hash_to_buckets(
    vectors: DataFrame, lsh: HyperplaneLSH, tables: range, block_rows: int
) -> DataFrame:
    """Compute each vector's sketch and its bucket in each of ``tables``."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_padded_matrix(batch["embedding"])
            normals = lsh.normals(matrix.shape[1])[
                :, tables.start * lsh.bits : tables.stop * lsh.bits
            ]
            for start in range(0, len(matrix), block_rows):
                chunk = matrix[start : start + block_rows]
                row_indices = np.repeat(np.arange(len(chunk)), len(tables))
                yield pa.record_batch(
                    {
                        "signature": lsh.signatures(chunk, normals).ravel(),
                        "table": np.tile(tables, len(chunk)),
                        "space": batch["space"].take(start + row_indices),
                        "node": batch["node"].take(start + row_indices),
                        "sketch": lsh.sketches(chunk)[row_indices],
                    }
                )

    return vectors.select("node", "space", "embedding").mapInArrow(
        hash_vectors, f"{_BUCKET_ASSIGNMENT_SCHEMA}, sketch long"
    )


def _find_candidate_buckets(
    vectors: DataFrame, lsh: HyperplaneLSH, tables: range, block_rows: int
) -> DataFrame:
    """Return each vector's candidate buckets: those that contain a similar sketch or are hot.

    Hot buckets are detected by sampling. Their rows bypass the sketch filter and are spread across tasks. The sample
    is only used to guide partitioning.
    """
    sample_modulus = max(1, block_rows // (2 * _HOT_BUCKET_SAMPLES))
    sample = _hash_to_buckets(
        vectors.filter(F.xxhash64("node") % sample_modulus == 0),
        lsh,
        tables,
        block_rows,
    )
    hot_buckets = (
        sample.groupBy(_BUCKET_KEYS)
        .count()
        .filter(F.col("count") >= _HOT_BUCKET_SAMPLES)
    )
    is_hot = F.col("count").isNotNull()
    # Regular buckets stay together under salt 0. Each row of a hot bucket gets its own nonzero salt.
    salt = F.when(is_hot, F.xxhash64("node").bitwiseOR(1)).otherwise(0)
    return (
        join_dimension(
            _hash_to_buckets(vectors, lsh, tables, block_rows),
            hot_buckets,
            _BUCKET_KEYS,
        )
        .select(*_BUCKET_KEYS, "node", "sketch", salt.alias("lane"))
        .repartition(*_BUCKET_KEYS, "lane")
        .sortWithinPartitions(*_BUCKET_KEYS, "lane")
        .mapInArrow(
            partial(_filter_by_sketch, radius=lsh.radius), _BUCKET_ASSIGNMENT_SCHEMA
        )
    )


def _filter_by_sketch(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose bucket is hot or contains another sketch within Hamming distance ``radius``.

    Each sketch is compared with those 1, 2, ... positions later in its bucket, vectorized across all buckets.
    """
    for rows, offsets in rebatch_by_group(batches, [*_BUCKET_KEYS, "lane"]):
        sketches = rows["sketch"].to_numpy().view(np.uint64)
        keep_mask = rows["lane"].to_numpy() != 0
        bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
        indices = np.arange(rows.num_rows)
        step = 1
        while len(indices := indices[indices + step < bucket_ends[indices]]):
            similar = indices[
                np.bitwise_count(sketches[indices] ^ sketches[indices + step]) <= radius
            ]
            keep_mask[similar] = keep_mask[similar + step] = True
            step += 1
        yield from rows.select([*_BUCKET_KEYS, "node"]).filter(keep_mask).to_batches()


def _assign_tiles(
    vectors: DataFrame, bucket_assignments: DataFrame, block_rows: int
) -> DataFrame:
    """Join bucket assignments to their vectors and replicate each row to every tile that includes its block."""
    bucket_sizes = materialize(bucket_assignments.groupBy(_BUCKET_KEYS).count())
    n_blocks = F.ceil(F.col("count") / block_rows)
    block_assignments = bucket_assignments.join(bucket_sizes, _BUCKET_KEYS).select(
        "node",
        "table",
        "signature",
        F.pmod(F.xxhash64("node"), n_blocks).alias("block"),
        n_blocks.alias("blocks"),
    )
    return (
        block_assignments.join(vectors.drop("digest"), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        .drop("blocks", "other")
    )


@dataclass(frozen=True)
class _TileVerifier:
    """Checks cosine similarity within each tile, counting an edge only in the first table where its endpoints collide."""

    planes: HyperplaneLSH
    threshold: float

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in rebatch_by_group(batches, _TILE_KEYS):
            nodes = rows["node"].to_numpy()
            copies = rows["copies"].to_numpy()
            parents = nodes.copy()
            degrees = np.zeros_like(copies)
            for src, dst in self._links(rows, offsets):
                np.add.at(degrees, src, copies[dst])
                np.add.at(degrees, dst, copies[src])
                children, roots = find_component_roots(src, dst)
                parents[children] = nodes[roots]
            yield pa.record_batch(
                {"node": nodes, "parent": parents, "links": degrees}
            ).filter(degrees > 0)

    def _links(
        self, rows: pa.Table, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        vectors = to_padded_matrix(rows["embedding"])
        normals = self.planes.normals(vectors.shape[1])
        table, block, low_block, high_block = (
            rows[name].to_numpy()
            for name in ("table", "block", "low_block", "high_block")
        )
        tile = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for start, end in chunk_by_size(offsets, _ROW_BATCH_SIZE):
            chunk = slice(offsets[start], offsets[end])
            scaled = _rescale_vectors(vectors[chunk])
            norms = np.linalg.norm(scaled, axis=1)
            is_similar = scaled @ scaled.T / np.outer(norms, norms) >= self.threshold
            block_pair_mask = (block[chunk, None] != block[chunk]) | (
                low_block[chunk] == high_block[chunk]
            )
            adjacency = np.triu(
                is_similar & block_pair_mask & (tile[chunk, None] == tile[chunk]), 1
            )
            src, dst = np.nonzero(adjacency)
            if len(src):
                signatures = self.planes.signatures(vectors[chunk], normals).T
                current_table = table[chunk]
                for prior_table in range(current_table[src].max()):
                    is_first_collision = (
                        signatures[prior_table][src] != signatures[prior_table][dst]
                    ) | (current_table[src] <= prior_table)
                    src = src[is_first_collision]
                    dst = dst[is_first_collision]
                yield src + chunk.start, dst + chunk.start


def _random_normals(seed: int, dimensions: int, count: int) -> np.ndarray:
    """Generate integer-valued normal vectors as columns. The leading rows are the same for any ``dimensions``."""
    return np.rint(
        1024 * np.random.default_rng(seed).standard_normal((dimensions, count))
    )


def _projection_signs(vectors: np.ndarray, normals: np.ndarray) -> np.ndarray:
    """Return whether each projection is positive. Integer terms make this independent of machine and summation order."""
    return np.rint(_rescale_vectors(vectors) * 2**20) @ normals > 0


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector's largest magnitude into [0.5, 1). Power-of-two scaling preserves cosines."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
