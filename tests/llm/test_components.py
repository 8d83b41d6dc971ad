"""Tests that each node is labelled with the smallest node ID in its connected component."""

import random

from lagcast.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.brute_force import smallest_reachable


def test_labels_chain_star_and_sparse_graphs_across_partitions(spark, session_setting):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(0)
    chain = rng.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (7, 7),
        (-5, 3),
        (3, -5),
    ]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(300)
    ]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
