"""Decompose random forest predictions into per-feature Shapley (SHAP) values.

When a feature is absent, a split on it averages both branches, weighted by training row count. A leaf's contribution
is then a product with one factor per feature on its path. The Shapley value of that product is the integral of a
polynomial, which Gauss-Legendre quadrature computes exactly with a few points. Each tree is cogrouped with buckets of
rows, and Spark aggregates the per-tree contributions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagcast.functions.numeric import deterministic_sum
from lagcast.session import repartition_across_cores
from lagcast.sources.schemas import extend_schema

ROWS_PER_GROUP = 4096


def compute_shapley_contributions(
    nodes: DataFrame, features: list[str], rows: DataFrame, key: str
) -> DataFrame:
    """Compute the ``contribution`` per ``key`` and ``feature``, and the ``base_value`` the contributions are added to.

    ``nodes`` is the output of :func:`lagcast.operators.pooled_forest.read_tree_nodes`. Null features are treated as 0.
    """
    tree_count = nodes.filter("id = 0").count()
    bucket_count = max(1, math.ceil(rows.count() / ROWS_PER_GROUP))
    values = F.array(
        *(F.zeroifnull(F.col(name).cast("double")) for name in features)
    ).alias("values")
    bucket = F.pmod(F.hash(key), F.lit(bucket_count)).alias("lane")
    replicated_rows = repartition_across_cores(
        rows.select(key, values, bucket, _explode_range(tree_count).alias("tree")),
        "tree",
        "lane",
    )
    replicated_nodes = repartition_across_cores(
        nodes.withColumn("lane", _explode_range(bucket_count)), "tree", "lane"
    )

    def explain_group(group: pa.Table, tree: pa.Table) -> pa.Table:
        x = (
            group["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(features))
        )
        base_value, shap_values = _compute_tree_shap(
            {node["id"]: node for node in tree.to_pylist()}, x
        )
        shap_array = pa.FixedSizeListArray.from_arrays(
            shap_values.ravel(), len(features)
        ).cast(pa.list_(pa.float64()))
        return pa.table(
            {key: group[key], "base": np.full(len(x), base_value), "shares": shap_array}
        )

    return (
        replicated_rows.groupBy("tree", "lane")
        .cogroup(replicated_nodes.groupBy("tree", "lane"))
        .applyInArrow(
            explain_group,
            extend_schema(rows.select(key).schema, "base double, shares array<double>"),
        )
        .select(key, "base", F.posexplode("shares").alias("place", "share"))
        .groupBy(key, F.lit(features)[F.col("place")].alias("feature"))
        .agg(
            (deterministic_sum("share") / tree_count).alias("contribution"),
            (deterministic_sum("base") / tree_count).alias("base_value"),
        )
    )


def rank_by_importance(contributions: DataFrame) -> DataFrame:
    """Rank features by ``importance`` (mean absolute contribution), starting at 1 and breaking ties by name."""
    importance = (deterministic_sum(F.abs("contribution")) / F.count("*")).alias(
        "importance"
    )
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return (
        contributions.groupBy("feature")
        .agg(importance)
        .withColumn("importance_rank", rank)
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _compute_tree_shap(
    nodes: dict[int, dict], x: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return one tree's base value and its SHAP values for each row and feature."""
    leaves = list(_iter_leaves(nodes, 0, {}))
    points, weights = np.polynomial.legendre.leggauss(
        max(len(path) for _, path in leaves) // 2 + 1
    )
    inclusion_prob = (points[:, None, None] + 1) / 2
    base_value = 0.0
    shap_values = np.zeros(x.shape[::-1])
    for value, path in leaves:
        cover, low, high = np.array(list(path.values())).reshape(-1, 3).T[:, :, None]
        feature_values = x.T[list(path)]
        delta = ((low < feature_values) & (feature_values <= high)) - cover
        factors = cover + inclusion_prob * delta
        shap_values[list(path)] += (
            value
            / 2
            * delta
            * np.einsum("p,pr,pfr->fr", weights, factors.prod(axis=1), 1 / factors)
        )
        base_value += value * cover.prod()
    return base_value, shap_values.T


def _iter_leaves(
    nodes: dict[int, dict], node_id: int, path: dict
) -> Iterator[tuple[float, dict]]:
    """Yield each leaf's value and path. A path maps each split feature to its cover fraction and value interval."""
    node = nodes[node_id]
    if node["left"] < 0:
        yield node["value"], path
        return
    cover, low, high = path.get(node["feature"], (1.0, -np.inf, np.inf))
    intervals = {
        node["left"]: (low, min(high, node["threshold"])),
        node["right"]: (max(low, node["threshold"]), high),
    }
    for child_id, interval in intervals.items():
        path_entry = (cover * nodes[child_id]["rows"] / node["rows"], *interval)
        yield from _iter_leaves(nodes, child_id, path | {node["feature"]: path_entry})
