"""Bit-sliced arithmetic produces the same scores and ranks as plain integer arithmetic."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lagcast.llm import bit_slices
from lagcast.llm.queries import top_inner_products
from lagcast.llm.top_k import build_index, quantise, search_index
from tests.compare import collect_rows
from tests.llm.corpora import embeddings


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    codes = {
        vec_id: [math.floor(256 * float(np.float32(x))) for x in vector]
        for vec_id, vector in vectors.items()
    }
    hits = []
    for query_id in sorted(query_ids):
        scores = sorted(
            (-sum(a * b for a, b in zip(codes[query_id], codes[vec_id])), vec_id)
            for vec_id in codes
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return hits


def collect_hits(hits_df) -> list[tuple]:
    return [tuple(row.values()) for row in collect_rows(hits_df, "query_id", "rank")]


@given(
    st.integers(1, 150),
    st.integers(1, 9),
    st.integers(1, 20),
    st.integers(1, 8),
    st.integers(0, 99),
)
def test_weighted_sums_and_top_k_rows_match_numpy(n_rows, dimensions, bits, k, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(1 << bits, size=(n_rows, dimensions))
    weights = rng.integers(bits, size=(3, dimensions))
    sums = bit_slices.weighted_sums(
        bit_slices.to_bit_slices(np.pad(values, [(0, 0), (0, 1)])), weights
    )
    query_indices, row_indices = bit_slices.top_k_rows(
        sums, bit_slices.pack_bitmap(np.ones((3, n_rows), bool)), k
    )
    expected = weights @ values.T
    assert (
        row_indices.tolist()
        == np.sort(np.argsort(-expected, kind="stable")[:, :k]).ravel().tolist()
    )
    assert (
        bit_slices.decode_values(sums, query_indices, row_indices).tolist()
        == expected[query_indices, row_indices].tolist()
    )


def test_top_k_matches_reference_on_input_embeddings(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert collect_hits(top_inner_products(spark, data_dir)) == brute_force_top_k(
        vectors, query_ids, 5
    )


def test_handles_ties_and_edge_case_rows_across_many_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = {
        index - 20: (rng.integers(-2, 3, 4) / 256).tolist() for index in range(200)
    }
    vectors |= {
        300: [],
        301: [0.0] * 4,
        302: [5e6, -5e6],
        303: [-4e6, 0.001, 7.0, -0.001, 9.0, 9.0],
    }
    invalid_rows = [
        (400, None),
        (401, [1.0, None]),
        (402, [math.nan]),
        (403, [-math.inf]),
        (None, [9.0]),
    ]
    codes_df = quantise(
        embeddings(spark, [*vectors.items(), (0, vectors[0]), *invalid_rows])
    )
    assert collect_hits(
        search_index(build_index(codes_df, 900), codes_df, 7, 1500)
    ) == brute_force_top_k(vectors, vectors, 7)


@pytest.mark.parametrize(
    "vectors", [{}, {0: [1.0]}, {0: [], 1: []}, {0: [1.0], 1: [-1.0], 2: [1.0]}]
)
def test_handles_fewer_than_k_candidates(spark, vectors):
    codes_df = quantise(embeddings(spark, vectors.items()))
    assert collect_hits(
        search_index(build_index(codes_df), codes_df)
    ) == brute_force_top_k(vectors, vectors, 5)


def test_rejects_vectors_whose_scores_could_overflow(spark):
    with pytest.raises(Exception, match="products of vector 7"):
        quantise(embeddings(spark, [(7, [1e30])]))
