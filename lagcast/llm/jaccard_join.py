"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

1. Count shingle frequencies across distinct texts. Each text gets a prefix of its rarest shingles, extended while that
   lowers its estimated cost. Each extension requires one more prefix match (see ``shingles``).
2. Partition texts into cells of bounded size by their smallest shingle, which co-locates most near-duplicates, and
   self-join within each cell.
3. Probe each text against every other cell whose prefixes have enough matches outside the text's own component.

Cells emit spanning edges instead of all matching pairs. A near-duplicate cluster connected in step 2 needs no further
comparisons, so its cost is linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagcast.llm.arrays import get_string_buffers, to_single_array, rebatch_by_group
from lagcast.llm.components import EDGE_SCHEMA, connected_components
from lagcast.llm.distinct_texts import (
    DistinctTexts,
    partition_distinct_texts,
    text_digest,
)
from lagcast.llm.lookups import distributed_lookup, build_count_lookup
from lagcast.llm.rows import struct_to_row, row_to_struct
from lagcast.llm.shingles import (
    SHINGLE_SET_SCHEMA,
    PrefixIndex,
    PrefixScheme,
    shingle_sets,
)
from lagcast.session import materialize, materialize_and_release_shuffles

_SET_COLUMNS = ("node", "size", "base", "matches", "shared")


def cluster_similar_documents(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    max_matches: int = 4,
    block_bytes: int = 4 << 20,
    cell_bytes: int = 1 << 20,
) -> DataFrame:
    """Cluster documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    There are no false negatives; shingles are compared by 63-bit hashes. Returns one row per input row with its
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component), ``component_size`` (row count) and
    text ``digest``. The last three parameters only affect performance.

    Texts that are null or have no words have no shingles and never match. Duplicate rows are treated like any other
    duplicate text. Rows with a null or duplicate id are matched on their own text, and a component with only null ids
    has a null ``component_id``. Other columns are ignored, and empty input gives an empty result.
    """
    if width < 1 or max_matches < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width and max_matches must be at least 1, and the threshold above 0 and at most 1"
        )
    scheme = PrefixScheme(Fraction(threshold).limit_denominator(10**6), max_matches)
    texts = partition_distinct_texts(documents, block_bytes)
    sets = materialize_and_release_shuffles(_build_set_metadata(texts, width, scheme))
    candidate_sets = sets.filter(F.col("home").isNotNull()).withColumn(
        "weight", F.octet_length("shared").cast("long") + 256
    )

    cell_members, pivots = _assign_cells(candidate_sets, cell_bytes)
    local_roots = connected_components(
        _find_similarity_edges(
            candidate_sets, _build_local_assignments(cell_members, pivots), scheme
        )
    )
    cell_members = _rank_by_component_size(cell_members, local_roots)
    cross_cell_edges = _find_similarity_edges(
        candidate_sets,
        _build_cross_cell_assignments(
            cell_members,
            _find_candidate_cells(candidate_sets, cell_members),
            cell_bytes,
        ),
        scheme,
    )
    roots = connected_components(
        local_roots.select("node", F.col("root").alias("parent")).union(
            cross_cell_edges
        )
    )
    return _label_components(
        texts.members, sets.select("digest", "node", "size").join(roots, "node", "left")
    )


def drop_near_duplicates(documents: DataFrame, **kwargs) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_similar_documents`` component, with all its columns.

    Texts without words are always kept, as are all rows with the same id and text as a kept row.
    """
    clustered = cluster_similar_documents(documents, **kwargs)
    duplicates = clustered.filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    duplicate_keys = materialize(
        duplicates.select(F.struct("doc_id", "digest").alias("key")).distinct()
    )
    keyed_documents = documents.select(
        row_to_struct(), F.struct("doc_id", text_digest()).alias("key")
    )
    return struct_to_row(keyed_documents.join(duplicate_keys, "key", "left_anti"))


def _build_set_metadata(
    texts: DistinctTexts, width: int, scheme: PrefixScheme
) -> DataFrame:
    """Build each text's shingle set metadata, counting shingles by the leading bits of their hashes.

    Hash collisions inflate counts, which adds work but never loses a match.
    """
    key_bits = min(texts.n_bytes.bit_length() + 4, 62)

    def extract_shingle_keys(block: pa.Table) -> np.ndarray:
        _, shingles = shingle_sets(
            to_single_array(block.sort_by("digest")["text"]), width
        )
        return shingles[None] >> 63 - key_bits

    def build_block_metadata(block: pa.Table, counts: np.ndarray) -> pa.Table:
        # Recomputing the shingle hashes is cheaper than shuffling them.
        block = block.sort_by("digest")
        return scheme.describe(
            block, *shingle_sets(to_single_array(block["text"]), width), counts
        )

    return distributed_lookup(
        texts.blocks,
        extract_shingle_keys,
        build_count_lookup(texts.n_blocks, key_bits),
        build_block_metadata,
        SHINGLE_SET_SCHEMA,
    )


def _assign_cells(
    candidate_sets: DataFrame, cell_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each text to a cell, and return the assignments and pivots.

    A ``home`` group too large for one cell is split, and its most representative text (the pivot) is replicated to
    every partition.
    """
    pivot = F.max_by("node", F.struct("base", "node")).alias("pivot")
    group_stats = materialize(
        candidate_sets.groupBy("home").agg(_partition_count(cell_bytes), pivot)
    )
    cell_members = candidate_sets.join(group_stats, "home").select(
        "node", "weight", F.xxhash64("home", _hash_partition_id()).alias("cell")
    )
    pivots = (
        group_stats.filter(F.col("parts") > 1)
        .withColumn("part", _explode_partition_ids())
        .select(F.col("pivot").alias("node"), F.xxhash64("home", "part").alias("cell"))
    )
    return materialize(cell_members), pivots


def _build_local_assignments(cell_members: DataFrame, pivots: DataFrame) -> DataFrame:
    assignments = _select_assignments(cell_members, resides=True, probes=True).union(
        _select_assignments(pivots, resides=False, probes=True)
    )
    return assignments.withColumns({"part": F.lit(0), "component": F.col("node")})


def _rank_by_component_size(cell_members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each text's current ``component`` and a ``rank`` that puts smaller components on the probe side."""
    with_components = materialize(
        cell_members.join(roots, "node", "left").withColumn(
            "component", F.coalesce("root", "node")
        )
    )
    sizes = materialize(with_components.groupBy("component").count())
    rank = F.struct("count", "component").alias("rank")
    return materialize(
        with_components.join(sizes, "component").select(
            "node", "weight", "cell", "component", rank
        )
    )


def _find_candidate_cells(
    candidate_sets: DataFrame, cell_members: DataFrame
) -> DataFrame:
    """Find the other cells where each text may have a higher-ranked match. Posting lists store cells, not texts."""
    postings = (
        candidate_sets.select("node", "prefix", "base", "matches")
        .join(cell_members, "node")
        .select("*", F.posexplode("prefix").alias("place", "shingle"))
        .withColumn("level", F.col("place") - F.col("base") + 1)
    )
    cell_postings = materialize_and_release_shuffles(
        postings.groupBy("shingle", F.col("cell").alias("host")).agg(
            F.max("rank").alias("host_rank"), F.min("level").alias("host_level")
        )
    )
    multi_cell_shingles = materialize(
        cell_postings.groupBy("shingle")
        .agg(F.max("host_rank").alias("top_rank"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    probes = materialize_and_release_shuffles(
        postings.filter("level <= matches")
        .join(multi_cell_shingles, "shingle")
        .filter("rank < top_rank")
        .select("shingle", "node", "weight", "cell", "rank", "matches")
    )
    return materialize_and_release_shuffles(
        probes.join(cell_postings, "shingle")
        .filter("host != cell AND host_rank > rank AND host_level <= matches")
        .groupBy(
            "node",
            "weight",
            F.col("rank.component").alias("component"),
            "matches",
            F.col("host").alias("cell"),
        )
        .count()
        .filter("count >= matches")
    )


def _build_cross_cell_assignments(
    cell_members: DataFrame, candidate_cells: DataFrame, cell_bytes: int
) -> DataFrame:
    """Split each cell's probe rows into partitions of bounded size, and replicate the cell's members to each one."""
    partition_counts = materialize(
        candidate_cells.groupBy("cell").agg(_partition_count(cell_bytes))
    )
    build_side = cell_members.join(partition_counts, "cell").withColumn(
        "part", _explode_partition_ids()
    )
    probe_side = candidate_cells.join(partition_counts, "cell").withColumn(
        "part", _hash_partition_id()
    )
    return _select_assignments(
        build_side, "part", "component", resides=True, probes=False
    ).union(
        _select_assignments(probe_side, "part", "component", resides=False, probes=True)
    )


def _select_assignments(
    texts: DataFrame, *columns: str, resides: bool, probes: bool
) -> DataFrame:
    return texts.select(
        "node",
        "cell",
        *columns,
        F.lit(resides).alias("resides"),
        F.lit(probes).alias("probes"),
    )


def _partition_count(cell_bytes: int) -> Column:
    return F.least(F.ceil(F.sum("weight") / cell_bytes), F.count("*")).alias("parts")


def _hash_partition_id() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("parts"))


def _explode_partition_ids() -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))


def _find_similarity_edges(
    candidate_sets: DataFrame, assignments: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    """Shuffle the sets to their assigned cell partitions and match the probe side against the build side in each."""

    def join_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group_offsets in rebatch_by_group(batches, ["cell", "part"]):
            data, byte_offsets = get_string_buffers(rows["shared"])
            shared_shingles = data.view(np.int64)
            offsets = byte_offsets // 8
            metadata = np.stack(
                [rows[name].to_numpy() for name in ("size", "base", "matches")]
            )
            is_indexed, is_probe, components = (
                rows[name].to_numpy() for name in ("resides", "probes", "component")
            )
            edges = []
            for start, end in zip(group_offsets, group_offsets[1:]):
                if end - start > 1:
                    cell_shingles = shared_shingles[offsets[start] : offsets[end]]
                    cell_offsets = offsets[start : end + 1] - offsets[start]
                    index = PrefixIndex(
                        scheme,
                        cell_shingles,
                        cell_offsets,
                        metadata[:, start:end],
                        is_indexed[start:end].sum(),
                    )
                    edges += _find_spanning_edges(
                        index,
                        np.flatnonzero(is_probe[start:end]),
                        components[start:end].copy(),
                    )
            nodes, parents = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"node": nodes, "parent": parents})

    cells = assignments.join(candidate_sets.select(*_SET_COLUMNS), "node").repartition(
        "cell", "part"
    )
    return materialize_and_release_shuffles(
        cells.sortWithinPartitions(
            "cell", "part", F.desc("resides"), "node"
        ).mapInArrow(join_cells, EDGE_SCHEMA)
    )


def _find_spanning_edges(
    index: PrefixIndex, probes: np.ndarray, components: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield edges between the components that the probes connect, skipping verification of already connected pairs."""
    for probe in probes:
        candidates = index.candidates(probe)
        candidates = candidates[components[candidates] != components[probe]]
        if len(candidates):
            for matched_component in set(
                components[index.verified(probe, candidates)].tolist()
            ):
                yield matched_component, components[probe]
                components[components == matched_component] = components[probe]


def _label_components(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Label every row with its component's smallest ``doc_id`` and row count."""
    digest_stats = members.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    texts = materialize(
        texts.join(digest_stats, "digest").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    component_stats = materialize(
        texts.groupBy("root").agg(
            F.min("first_id").alias("name"), F.sum("copies").alias("rows")
        )
    )
    has_shingles = F.col("size") > 0
    return members.join(texts.join(component_stats, "root"), "digest").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(has_shingles, F.col("name"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_shingles, F.col("rows")).otherwise(1).alias("component_size"),
        "digest",
    )
