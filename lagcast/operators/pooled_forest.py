"""Distributed training of a single MLlib random forest on a training set of any size.

MLlib splits only at feature bin boundaries, yet scans every row for every tree and level. A training set too large for
one task is therefore binned first, and rows with identical bins are aggregated into weighted rows, with the row count
as the weight and the mean target as the label. This preserves the gain of every split and the mean of every leaf.
Only the bootstrap differs: it samples aggregated rows instead of individual ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.config import ForestSettings
from lagcast.operators.binning import compute_bin_edges, with_bins
from lagcast.session import materialize
from lagcast.sources.store import TableStore

# MLlib keeps a weight and a node ID per row and tree in memory, about 1 KB per row for 100 trees. Below the
# lower bound, a task would spend more time shuffling its histograms than computing them.
MIN_ROWS_PER_TASK = 5000
MAX_ROWS_PER_TASK = 250_000

# Matches MLlib's default maxBins.
NUM_BINS = 32
# Rows with identical bins are hashed into this many buckets, so each tree still draws its own bootstrap sample of them.
NUM_BUCKETS = 16

_FEATURES_COLUMN = "_inputs"

BinEdges = Sequence[Sequence[float]]


@dataclass(frozen=True)
class PooledForest:
    """A fitted MLlib ``forest`` with its input ``features`` and the range of its training targets.

    If ``edges`` is set, the forest takes each feature's bin index as input instead of its raw value.
    """

    forest: RandomForestRegressionModel
    features: tuple[str, ...]
    least: float
    greatest: float
    edges: BinEdges = ()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` without a shuffle. ``df`` must contain the model's features; nulls are treated as 0."""
        # Clip to the training target range, since rounding error can push a mean outside it.
        predicted = F.least(
            F.greatest("prediction", F.lit(self.least)), F.lit(self.greatest)
        )
        inputs = _with_feature_vector(df, self.features, self.edges)
        scored = self.forest.transform(
            inputs.withColumn("features", array_to_vector(F.col(_FEATURES_COLUMN)))
        )
        return scored.select(*df.columns, predicted.alias("predicted"))

    def save(self, path: str) -> None:
        """Save the forest in MLlib's native format, along with its feature list, target range and bin edges."""
        spark = SparkSession.active()
        metadata = {
            "features": list(self.features),
            "least": self.least,
            "greatest": self.greatest,
        }
        metadata["edges"] = F.lit([list(edges) for edges in self.edges]).cast(
            "array<array<double>>"
        )
        with TableStore(spark, path).commit() as commit:
            self.forest.save(commit.folder("forest"))
            one_row = spark.range(1, numPartitions=1)
            commit.write(
                "forest_facts",
                one_row.select(
                    *[F.lit(value).alias(name) for name, value in metadata.items()]
                ),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PooledForest:
        """Load the most recently saved model from ``path``."""
        store = TableStore(spark, path)
        return cls(
            RandomForestRegressionModel.load(store.folders("forest")[-1]),
            **_read_model_metadata(store),
        )

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a committed model."""
        return "forest" in TableStore(spark, path)


def fit_pooled_forest(
    train_df: DataFrame, features: Sequence[str], label: str, settings: ForestSettings
) -> PooledForest | None:
    """Fit one forest on all labelled rows, treating null features as 0. Return ``None`` if no row has a label.

    MLlib samples per partition, so rows are first hash-partitioned and sorted by their values. This distributes
    them across all tasks and keeps sampling deterministic across reruns and task retries.
    ``train_df`` is read several times, so materialize it if it is expensive to compute.
    """
    if settings.min_split_rows > 2 * settings.min_leaf_rows:
        raise ValueError(
            "MLlib cannot limit the rows needed for a split; raise min_leaf_rows instead"
        )
    train_df = train_df.filter(F.col(label).isNotNull())
    target = F.col(label).cast("double").alias("label")
    row_count, min_target, max_target = train_df.agg(
        F.count("*"), F.min(target), F.max(target)
    ).first()
    if row_count == 0:
        return None
    regressor = RandomForestRegressor(
        numTrees=settings.tree_count,
        maxDepth=settings.max_depth,
        featureSubsetStrategy=str(settings.features_per_split(len(features))),
        seed=settings.seed,
        cacheNodeIds=True,
    )
    if row_count <= MAX_ROWS_PER_TASK:
        edges = ()
        inputs = _with_feature_vector(
            _repartition_for_training(train_df, row_count), features
        ).select(_FEATURES_COLUMN, target)
        regressor.setMinInstancesPerNode(settings.min_leaf_rows)
    else:
        edges = compute_bin_edges(train_df, _feature_exprs(features), NUM_BINS)
        weighted_df = materialize(
            _aggregate_weighted_rows(
                train_df,
                features,
                edges,
                target,
                row_count * max(max_target, -min_target),
            )
        )
        inputs = _repartition_for_training(weighted_df, weighted_df.count())
        # MLlib infers from sample weights whether a feature has zeros, so bins start at 1 and one is reserved for 0.
        regressor.setWeightCol("weight").setMaxBins(NUM_BINS + 1)
        if 2 * settings.min_leaf_rows > row_count:
            regressor.setMaxDepth(0)
        else:
            regressor.setMinWeightFractionPerNode(
                (settings.min_leaf_rows - 0.5) / row_count
            )
    inputs = materialize(inputs.sortWithinPartitions(*inputs.columns))
    forest = regressor.fit(
        inputs.withColumn("features", array_to_vector(F.col(_FEATURES_COLUMN)))
    )
    return PooledForest(forest, tuple(features), min_target, max_target, edges)


def read_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model's nodes, with training counts in ``rows``. Roots have ``id`` 0 and leaves have ``left`` -1."""
    store = TableStore(spark, path)
    feature = F.col("feature")
    nodes = spark.read.parquet(f"{store.folders('forest')[-1]}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        "nodeData.impurityStats[0] AS rows",
        "nodeData.prediction AS value",
    )
    if edges := [
        list(feature_edges) for feature_edges in _read_model_metadata(store)["edges"]
    ]:
        return nodes.withColumn(
            "threshold",
            F.get(F.get(F.lit(edges), feature), F.col("threshold").cast("int") - 1),
        )
    return nodes


def _read_model_metadata(store: TableStore) -> dict:
    metadata = store.latest("forest_facts").first().asDict()
    return metadata | {
        "features": tuple(metadata["features"]),
        "edges": tuple(map(tuple, metadata.get("edges", ()))),
    }


def _repartition_for_training(df: DataFrame, row_count: int) -> DataFrame:
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / MIN_ROWS_PER_TASK),
    )
    return df.repartition(
        max(parallelism, math.ceil(row_count / MAX_ROWS_PER_TASK)), *df.columns
    )


def _aggregate_weighted_rows(
    train_df: DataFrame,
    features: Sequence[str],
    edges: BinEdges,
    target: Column,
    max_sum: float,
) -> DataFrame:
    """Group rows by feature bins and hash bucket, returning the bins, mean ``label`` and row count as ``weight``."""
    # Sum the targets as fixed-point integers so that the mean does not depend on row order.
    resolution = 2.0 ** (math.frexp(max_sum)[1] - 62)
    mean = F.sum(F.rint(target / resolution).cast("long")) / F.count("*") * resolution
    return (
        _with_feature_vector(train_df, features, edges)
        .groupBy(
            _FEATURES_COLUMN, F.pmod(F.xxhash64(*train_df.columns), F.lit(NUM_BUCKETS))
        )
        .agg(mean.alias("label"), F.count("*").cast("double").alias("weight"))
        .select(_FEATURES_COLUMN, "label", "weight")
    )


def _with_feature_vector(
    df: DataFrame, features: Sequence[str], edges: BinEdges = ()
) -> DataFrame:
    exprs = _feature_exprs(features)
    return (
        with_bins(df, _FEATURES_COLUMN, exprs, edges)
        if edges
        else df.withColumn(_FEATURES_COLUMN, F.array(*exprs))
    )


def _feature_exprs(features: Sequence[str]) -> list[Column]:
    return [F.expr(f"coalesce(double(`{name}`), 0)") for name in features]
