"""Pack document chunks into training sequences using minimum bin slack.

Chunks of equal length are interchangeable, so the packing plan for the whole corpus is computed from the length
histogram, whose size is bounded by the sequence capacity. Spark then ranks the chunks of each length and assigns them
to the planned slots. For the same reason, chunks can be reassigned to follow a training order without adding slack.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagcast.llm.numbering import RunningTotals, with_row_number
from lagcast.llm.rows import ROW, struct_to_row, row_to_struct
from lagcast.session import materialize

_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"
# The fractional parts of consecutive multiples of the golden ratio are spread evenly over [0, 1).
_GOLDEN_RATIO = (1 + 5**0.5) / 2


def pack_chunks(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Pack chunks contiguously into sequences of ``capacity``, adding a zero-based ``sequence_id`` and an ``offset``.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. Input columns are preserved, except
    that the two new columns replace any of the same name. Duplicate rows each get their own slot, the result is
    deterministic, and empty input produces empty output.
    """
    materialized_df = materialize(
        chunks.select(row_to_struct(), F.col("length").cast("long"))
    )
    ranks = RunningTotals(
        materialized_df.withColumn("draw", F.xxhash64(ROW)), "length", F.lit(1), "draw"
    )
    histogram = dict(ranks.totals().take(capacity + 1))
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    placements = chunks.sparkSession.createDataFrame(
        list(_plan_placements(histogram, capacity)), _PLACEMENT_SCHEMA
    )

    # The plan is safe to broadcast because its size depends only on the capacity: each pattern repeats until one of
    # its lengths is nearly exhausted.
    assigned_df = (
        ranks.rows()
        .join(F.broadcast(placements), "length")
        .filter("before >= first_rank AND before < end_rank")
    )
    return struct_to_row(
        assigned_df,
        sequence_id=F.expr("first_sequence + (before - first_rank) div per_sequence"),
        offset=F.expr("first_offset + (before - first_rank) % per_sequence * length"),
    )


def reorder_packed_chunks(packed_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Reassign packed chunks so that ascending ``sequence_id`` approximately follows the ``order_by`` columns.

    Each sequence keeps its chunk lengths, so no sequences are added. Sequences with the same pattern are spread evenly
    over training, and the chunks of each length fill that length's slots in order. Sequences are then renumbered by
    their first (longest) chunk, so those chunks are in exact order; the order of the rest improves with more chunks.

    Nulls sort first, and ties are broken by a row hash. All rows and columns are preserved, even for empty input.
    """
    length, sort_key, sequence_id, offset = map(
        F.col, ("length", "turn", "sequence_id", "offset")
    )
    payload = row_to_struct(
        [f"`{name}`" for name in packed_df.drop("sequence_id", "offset").columns]
    )
    sort_key_expr = F.struct(*order_by, F.xxhash64(payload)).alias("turn")
    keyed_df = materialize(
        packed_df.select(payload, sort_key_expr, length, sequence_id, offset)
    )
    slots = with_row_number(
        keyed_df.select(length, sequence_id, offset),
        length,
        sequence_id * _GOLDEN_RATIO % 1,
        sequence_id,
        offset,
    )
    chunks = with_row_number(keyed_df.select(ROW, length, sort_key), length, sort_key)
    reassigned_df = materialize(
        chunks.join(slots.drop("length"), "number").select(
            ROW, sort_key, sequence_id, offset
        )
    )
    sequences = with_row_number(
        reassigned_df.filter(offset == 0).select(sequence_id, sort_key),
        sort_key,
        sequence_id,
    ).drop("turn")
    return struct_to_row(
        reassigned_df.join(sequences, "sequence_id"),
        sequence_id="number",
        offset="offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate chunk ``ids`` in offset order for each ``sequence_id``, and list the ``doc_ids`` and ``lengths``."""
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield the minimum-slack pattern for the remaining lengths, with its repeat count, until all chunks are packed.

    Each sequence starts with the longest remaining chunk, which would otherwise have no short chunks left to pair
    with. A pattern stays optimal while its chunks are available, so it is computed once for all of its sequences.
    """
    available = Counter(histogram)
    while available := +available:
        longest = Counter([max(available)])
        pattern = longest + solve_subset_sum(
            available - longest, capacity - max(available)
        )
        repeats = min(available[length] // count for length, count in pattern.items())
        available.subtract(
            {length: count * repeats for length, count in pattern.items()}
        )
        yield pattern, repeats


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Select the lengths with the largest sum not exceeding ``capacity``, saving short ones for later sequences."""
    capacity_mask = (2 << capacity) - 1
    # Bit s of ``reachable`` is set if a subset of the chunks considered so far sums to s.
    reachable, history = 1, []
    for length in sorted(available, reverse=True):
        for _ in range(min(available[length], capacity // length)):
            history.append((length, reachable))
            reachable = (reachable | reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    selected = Counter()
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> remaining & 1:
            selected[length] += 1
            remaining -= length
    return selected


def _plan_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the chunk rank range, count per sequence and first slot for each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in minimum_slack_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
