"""Tests for record serialization, dense ranking and distributed lookups with direct or multi-hop routing."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lagcast.llm.lookups import distributed_lookup, build_count_lookup
from lagcast.llm.records import dense_ranks, pack, unpack
from tests.compare import count_shuffled_rows

SHAPES = st.tuples(st.integers(1, 4), st.integers(0, 40))
RECORDS = arrays(
    np.int64, SHAPES, elements=st.sampled_from([0, 1, 2, 256, 1 << 40, (1 << 63) - 1])
)


@given(RECORDS)
def test_pack_unpack_round_trip(records):
    assert unpack(pack(records)).tolist() == records.tolist()


@given(RECORDS)
def test_ranks_are_lexicographic(records):
    rows = list(map(tuple, records.T.tolist()))
    ranks, unique_indices = dense_ranks(records)
    assert [rows[index] for index in unique_indices] == sorted(set(rows))
    assert [rows[unique_indices[rank]] for rank in ranks] == rows


@pytest.mark.parametrize("fan_out", [1024, 3])
def test_counts_match_with_direct_and_multi_hop_routing(spark, fan_out):
    def extract_keys(block: pa.Table) -> np.ndarray:
        return np.sort(block["key"].to_numpy())[None]

    def build_result(block: pa.Table, counts: np.ndarray) -> pa.Table:
        return pa.table({"key": extract_keys(block)[0], "count": counts})

    keys_df = spark.range(3000).selectExpr(
        "id % 23 AS block", "if(id % 3 = 0, 5, pmod(xxhash64(id), 1024)) AS key"
    )
    lookup = replace(build_count_lookup(20, 10), fan_out=fan_out)
    expected = Counter(row.key for row in keys_df.collect())
    result = distributed_lookup(
        keys_df, extract_keys, lookup, build_result, "key long, count long"
    ).collect()
    assert Counter(map(tuple, result)) == {
        (key, count): count for key, count in expected.items()
    }


@pytest.mark.parametrize("fan_out", [1024, 3])
def test_routes_results_to_receivers_without_shuffling_blocks(spark, fan_out):
    def extract_keys(block: pa.Table) -> np.ndarray:
        return np.array([block["keys"][0].as_py()], np.int64)

    def build_result(receiver: pa.Table, counts: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "name": receiver["name"],
                "counts": pa.array([counts], pa.list_(pa.int64())),
            }
        )

    rows = [(0, "one", [5, 900, 5]), (1, None, [300, 5]), (2, "empty", [])]
    blocks_df = spark.createDataFrame(
        rows, "block long, name string, keys array<long>"
    ).coalesce(1)
    lookup = replace(build_count_lookup(20, 10), fan_out=fan_out)
    result = distributed_lookup(
        blocks_df,
        extract_keys,
        lookup,
        build_result,
        "name string, counts array<long>",
        blocks_df.drop("keys"),
    )
    assert dict(result.collect()) == {"one": [3, 1, 3], None: [1, 3], "empty": []}
    assert count_shuffled_rows(result, "keys:") == 0
