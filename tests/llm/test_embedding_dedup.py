"""Tests that embedding deduplication matches the edge counts and components of an all-pairs comparison."""

import math

import numpy as np
import pyarrow.parquet as pq

from lagcast.llm.embedding_dedup import HyperplaneLSH, dedup_embeddings
from lagcast.llm.queries import embedding_near_duplicates
from tests.compare import collect_rows
from tests.llm.brute_force import smallest_reachable
from tests.llm.corpora import embeddings


def brute_force_dedup(rows: list[tuple], threshold: float = 0.93) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*sorted(rows)))
    vectors = vectors.astype(np.float32).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= threshold)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = smallest_reachable(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return [
        (vec_id, degree, roots[vec_id], vec_id == roots[vec_id])
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    ]


def collect_dedup_results(df) -> list[tuple]:
    return [tuple(row.values()) for row in collect_rows(df, "vec_id")]


def sketches_within_radius(
    lsh: HyperplaneLSH, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return (
        np.bitwise_count((lsh.sketches(left) ^ lsh.sketches(right)).view(np.uint64))
        <= lsh.radius
    )


def test_matches_brute_force_on_sample_embeddings(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    ]
    assert collect_dedup_results(
        embedding_near_duplicates(spark, data_dir)
    ) == brute_force_dedup(rows)


def test_matches_brute_force_on_tiled_cluster_chain_and_duplicates(spark):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=24) + 0.25 * rng.normal(size=(120, 24))
    chain = [[math.cos(step / 4), math.sin(step / 4), *[0] * 22] for step in range(14)]
    vectors = np.vstack(
        [
            cluster,
            cluster[:5].repeat(8, axis=0),
            1e-20 * cluster[:3],
            chain,
            rng.normal(size=(80, 24)),
        ]
    )
    rows = [
        (int(vec_id), vector.tolist(), 1)
        for vec_id, vector in zip(rng.permutation(len(vectors)) - 9, vectors)
    ]
    rows += [(1000 + i, vector.tolist(), 2) for i, vector in enumerate(cluster[:10])]
    result = dedup_embeddings(
        embeddings(spark, rows),
        within="label",
        miss_rate=1e-7,
        block_rows=16,
        tables_at_once=30,
    )
    assert collect_dedup_results(result) == brute_force_dedup(rows)


def test_lsh_meets_target_recall_at_threshold():
    rng = np.random.default_rng(1)
    left, orthogonal = np.linalg.qr(rng.normal(size=(3000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    right = 0.93 * left + math.sqrt(1 - 0.93**2) * orthogonal
    for group_size in (100, 10**6):
        lsh = HyperplaneLSH.for_recall(0.93, 0.01, group_size)
        signatures = [
            lsh.signatures(vectors, lsh.normals(64)) for vectors in (left, right)
        ]
        assert (
            np.equal(*signatures).any(axis=1) & sketches_within_radius(lsh, left, right)
        ).mean() >= 0.98


def test_sketches_filter_out_unrelated_vectors():
    left, right = np.random.default_rng(2).normal(size=(2, 3000, 64))
    assert (
        sketches_within_radius(
            HyperplaneLSH.for_recall(0.93, 0.001, 10**6), left, right
        ).mean()
        < 0.02
    )


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
        (14, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    rows += [(20, [1.0, 1.0], 1), (20, [1.0, 1.0], 1), (21, [3e38, 3e38], 1)]
    result = dedup_embeddings(embeddings(spark, rows), within="label")
    assert collect_dedup_results(result) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(15)),
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert collect_dedup_results(dedup_embeddings(embeddings(spark, []))) == []
