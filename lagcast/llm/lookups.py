"""Distributed corpus-wide lookups over many small records, such as shingle counts or suffix ranks.

Spark's per-row overhead would be many times the size of a record. Instead, each block deduplicates its records and sends
one packed message to the shard that owns each key range. Shards respond in request order, so the records do not need
to be sent back. With more than ``fan_out`` shards, messages pass through intermediate stages that deduplicate them
again. This keeps messages large at any corpus size, and a shard receives a frequent record at most once per sender.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lagcast.llm.arrays import lengths_to_offsets, run_start_mask
from lagcast.llm.records import dense_ranks, pack, pack_parts, packed_count, unpack

_MESSAGE_SCHEMA = "block long, sender long, parcel binary, note binary"


@dataclass(frozen=True)
class ShardedLookup:
    """A lookup split across ``count`` shards.

    ``route`` maps each record to its shard id. ``answer`` computes results from all of a shard's records and weights.
    """

    count: int
    route: Callable[[np.ndarray], np.ndarray]
    answer: Callable[[np.ndarray, np.ndarray], np.ndarray]
    fan_out: int = 1024


def build_count_lookup(n_shards: int, key_bits: int) -> ShardedLookup:
    """Build a lookup that returns the global count of each key, where keys are ``key_bits``-bit hashes."""
    keys_per_shard = -(-(1 << key_bits) // n_shards)
    return ShardedLookup(
        n_shards,
        lambda keys: keys[0] // keys_per_shard,
        lambda keys, weights: totals(dense_ranks(keys)[0], weights),
    )


def totals(ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each record, return the total weight of all records with the same rank."""
    return np.bincount(ranks, weights).astype(np.int64)[ranks]


def map_single_row_blocks(
    blocks: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each single-row block, avoiding the shuffle and sort of a grouped map."""

    def map_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from func(pa.Table.from_batches([batch.slice(i, 1)])).to_batches()

    return blocks.mapInArrow(map_rows, schema)


def distributed_lookup(
    blocks: DataFrame,
    extract_records: Callable[[pa.Table], np.ndarray],
    lookup: ShardedLookup,
    build_output: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    receivers: DataFrame | None = None,
) -> DataFrame:
    """For each ``block``, look up the records from ``extract_records`` and pass its rows and results to ``build_output``.

    The two callbacks receive the block's rows in separate tasks, possibly in a different order. If each block is a
    single row, ``receivers`` can supply an alternative row per block for ``build_output``. Only those rows are then
    shuffled, and ``blocks`` is read without a shuffle.
    """

    def extract_weighted_records(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        records = extract_records(rows)
        return records, np.ones(records.shape[1], np.int64)

    strides = [1]
    while strides[0] * lookup.fan_out < lookup.count:
        strides.insert(0, strides[0] * lookup.fan_out)
    return _route_and_resolve(
        blocks,
        extract_weighted_records,
        lookup,
        build_output,
        schema,
        strides,
        receivers,
    )


def _route_and_resolve(
    blocks: DataFrame,
    extract_records: Callable,
    lookup: ShardedLookup,
    build_output: Callable,
    schema: str,
    strides: list[int],
    receivers: DataFrame | None = None,
) -> DataFrame:
    """Route records to within ``strides[0]`` of their shard, resolve them recursively, and send the results back."""
    stride, *remaining_strides = strides

    def build_requests(rows: pa.Table) -> pa.Table:
        block, (records, weights) = rows["block"][0].as_py(), extract_records(rows)
        ranks, unique_indices = dense_ranks(records)
        distinct = np.vstack(
            [
                records.take(unique_indices, axis=1),
                np.bincount(ranks, weights).astype(np.int64),
            ]
        )
        destinations = lookup.route(distinct[:-1]) // stride * stride + block % stride
        order = np.argsort(destinations, kind="stable")
        starts = np.flatnonzero(run_start_mask(destinations[order]))
        # One message, which varies by block, carries the mapping from each record to its position in the responses.
        position_maps = [None] * len(starts)
        positions = np.empty_like(order)
        positions[order] = np.arange(len(order))
        if position_maps:
            position_maps[block % len(position_maps)] = pack(positions[ranks])
        return _build_messages(
            destinations[order[starts]],
            block,
            distinct.take(order, axis=1),
            [*starts, len(order)],
            position_maps,
        )

    def resolve_requests(parcels: pa.Table) -> pa.Table:
        return _build_responses(parcels, lookup.answer(*_unpack_requests(parcels)))

    def apply_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        if not responses.num_rows:
            return build_output(rows, np.empty(0, np.int64))
        positions = unpack(responses["note"].drop_null()[0].as_py())[0]
        return build_output(rows, _unpack_by_sender(responses)[0][positions])

    if receivers is None:
        requests = blocks.groupBy("block").applyInArrow(build_requests, _MESSAGE_SCHEMA)
        receivers = blocks
    else:
        requests = map_single_row_blocks(blocks, build_requests, _MESSAGE_SCHEMA)
    if remaining_strides:
        responses = _route_and_resolve(
            requests,
            _unpack_requests,
            lookup,
            _build_responses,
            _MESSAGE_SCHEMA,
            remaining_strides,
        )
    else:
        responses = requests.groupBy("block").applyInArrow(
            resolve_requests, _MESSAGE_SCHEMA
        )
    return (
        receivers.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(apply_responses, schema)
    )


def _unpack_by_sender(parcels: pa.Table) -> np.ndarray:
    """Unpack message payloads in sender order, since row order after a shuffle is nondeterministic."""
    return np.hstack(
        [unpack(payload) for payload in parcels.sort_by("sender")["parcel"].to_pylist()]
    )


def _unpack_requests(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the requests for one destination into records and weights."""
    contents = _unpack_by_sender(parcels)
    return contents[:-1], contents[-1]


def _build_responses(parcels: pa.Table, answers: np.ndarray) -> pa.Table:
    """Split ``answers`` into one response per sender, passing through each request's position map (``note``)."""
    parcels = parcels.sort_by("sender")
    offsets = lengths_to_offsets(
        [packed_count(payload) for payload in parcels["parcel"].to_pylist()]
    )
    senders = parcels["sender"].to_numpy()
    position_maps = parcels["note"].to_pylist()
    return _build_messages(
        senders, parcels["block"][0].as_py(), answers[None], offsets, position_maps
    )


def _build_messages(
    destinations: np.ndarray,
    sender: int,
    records: np.ndarray,
    offsets: Sequence[int],
    position_maps: list,
) -> pa.Table:
    return pa.table(
        {
            "block": destinations,
            "sender": np.full(len(destinations), sender),
            "parcel": pa.array(pack_parts(records, offsets), pa.binary()),
            "note": pa.array(position_maps, pa.binary()),
        }
    )
