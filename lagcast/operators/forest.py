"""Train and score many random forests for daily series in parallel.

A daily series has one row per date regardless of payment volume, so the workload scales with the number of
series, folds, settings and trees. Spark distributes all of it in one job: each series' rows are shuffled to one
group per block of trees, the fitted trees stay in a DataFrame, and the blocks' partial predictions are summed.

MLlib fits one forest at a time, with a job per tree level, and cannot set a minimum row count for a split. It is
the right tool when a single training set grows with the data; see :mod:`lagcast.operators.pooled_forest`.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lagcast.config import ForestSettings
from lagcast.functions.numeric import deterministic_sum
from lagcast.kernels.trees import TreeEnsemble, grow_trees, sum_tree_predictions
from lagcast.session import get_shuffle_partitions, repartition_across_cores
from lagcast.sources.schemas import extend_schema
from lagcast.sources.store import Commit, TableStore

TREES_PER_BLOCK = 50

_TREE_SCHEMA = (
    "block int, least double, greatest double, feature array<int>, threshold array<double>, left array<int>, "
    "rows array<int>, value array<double>"
)
_PARTIAL_PREDICTION_SCHEMA = "setting int, share double, least double, greatest double"


class _TreeBlock(NamedTuple):
    """A range of trees from the largest forest among compatible settings, and the grid indexes that use them."""

    numbers: range
    largest: ForestSettings
    users: tuple[int, ...]


@dataclass(frozen=True)
class FittedForests:
    """One fitted forest per ``by`` key and ``grid`` setting, stored in ``trees`` as one row per block."""

    trees: DataFrame
    features: tuple[str, ...]
    grid: tuple[ForestSettings, ...]
    by: tuple[str, ...] = ()
    trees_per_block: int = TREES_PER_BLOCK

    def predict(self, daily_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``predicted`` with the ``by`` and ``keep_cols`` columns, which must uniquely identify each row.

        Predictions are clipped to the series' training label range, and are null for a series without a forest. If
        the grid has several settings, there is a row for each, with its grid index as ``setting``.
        """
        grid = self.grid
        blocks = _plan_blocks(self.grid, self.trees_per_block)
        keys = [*self.by, *keep_cols]
        # Cogrouping does not widen types: an int key would never match the same value stored as a bigint.
        daily_df = daily_df.withColumns(
            {key: F.col(key).cast(self.trees.schema[key].dataType) for key in self.by}
        )
        schema = extend_schema(
            daily_df.select(*keys).schema, _PARTIAL_PREDICTION_SCHEMA
        )
        arrow_schema = to_arrow_schema(schema)

        def predict_group(rows: pa.Table, tree_table: pa.Table) -> pa.Table:
            if rows.num_rows == 0:
                return arrow_schema.empty_table()
            block = blocks[rows["block"][0].as_py()]
            partial_predictions = [
                {
                    **{key: rows[key] for key in keys},
                    **_predict_block(rows, tree_table, block, index, grid[index]),
                }
                for index in block.users
            ]
            return pa.concat_tables(
                [pa.table(partial, arrow_schema) for partial in partial_predictions]
            )

        # With no series keys to partition by, hash the rows into buckets and replicate the trees to each bucket.
        bucket_count = (
            1
            if self.by
            else math.ceil(get_shuffle_partitions(daily_df.sparkSession) / len(blocks))
        )
        bucket = F.pmod(F.hash(*keys), F.lit(bucket_count)).alias("lane")
        group_keys = [*self.by, "lane"]
        grouped_rows = _group_by_block(
            daily_df.select(*keys, _assemble_vector(self.features), bucket),
            group_keys,
            len(blocks),
        )
        replicated_trees = self.trees.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(bucket_count - 1)))
        )
        grouped_trees = repartition_across_cores(
            replicated_trees, *group_keys, "block"
        ).groupBy(*group_keys, "block")
        # Clip the mean, since floating-point error can push it outside the training label range.
        predicted = F.least(
            F.greatest(deterministic_sum("share"), F.min("least")), F.max("greatest")
        )
        predictions = (
            grouped_rows.cogroup(grouped_trees)
            .applyInArrow(predict_group, schema)
            .groupBy(*keys, "setting")
            .agg(F.when(F.count("share") > 0, predicted).alias("predicted"))
        )
        return predictions if len(grid) > 1 else predictions.drop("setting")

    def write(self, commit: Commit) -> FittedForests:
        """Write the trees, features and settings as part of ``commit``, and return the stored model."""
        metadata = {
            "features": self.features,
            "grid": [asdict(setting) for setting in self.grid],
            "by": self.by,
            "trees_per_block": self.trees_per_block,
        }
        metadata_df = self.trees.sparkSession.sql(
            "SELECT :text AS description", {"text": json.dumps(metadata)}
        )
        trees, _ = commit.write_all(
            model_trees=self.trees, model_description=metadata_df
        )
        return replace(self, trees=trees)

    def save(self, path: str) -> FittedForests:
        """Save the model to its own directory and return the stored model."""
        with TableStore(self.trees.sparkSession, path).commit() as commit:
            return self.write(commit)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedForests:
        """Load the latest model saved in ``path``."""
        store = TableStore(spark, path)
        metadata = json.loads(store.latest("model_description").first()["description"])
        grid = tuple(ForestSettings(**setting) for setting in metadata["grid"])
        features = tuple(metadata["features"])
        by = tuple(metadata["by"])
        return cls(
            store.latest("model_trees"), features, grid, by, metadata["trees_per_block"]
        )


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    *grid: ForestSettings,
    by: Sequence[str] = (),
) -> FittedForests:
    """Fit a forest for each ``by`` key and setting. Unlabelled rows are dropped and null features are treated as 0.

    The result depends only on the rows and the seeds, not on row order or partitioning. It is evaluated
    lazily, so save it if it is used more than once.
    """
    grid = grid or (ForestSettings(),)
    blocks = _plan_blocks(grid, TREES_PER_BLOCK)
    schema = extend_schema(train_df.select(*by).schema, _TREE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fit_block(rows: pa.Table) -> pa.Table:
        values = _to_numpy_matrix(rows)
        values = values[np.lexsort(values.T)]
        x, y = values[:, :-1], values[:, -1]
        block = blocks[rows["block"][0].as_py()]
        nodes = {
            name: [array]
            for name, array in grow_trees(x, y, block.numbers, block.largest)
            ._asdict()
            .items()
        }
        keys = {key: rows[key][:1] for key in (*by, "block")}
        return pa.table(
            {**keys, "least": [y.min()], "greatest": [y.max()], **nodes}
        ).cast(arrow_schema)

    labelled_df = train_df.where(F.col(label).isNotNull()).select(
        *by, _assemble_vector([*features, label])
    )
    trees = _group_by_block(labelled_df, by, len(blocks)).applyInArrow(
        fit_block, schema
    )
    return FittedForests(trees, tuple(features), grid, tuple(by))


def _plan_blocks(grid: Sequence[ForestSettings], block_size: int) -> list[_TreeBlock]:
    """Plan the tree blocks needed to cover a hyperparameter grid.

    Settings that differ only in tree count, depth or split size reuse the same trees by truncating them, so the
    32 default settings need only four forests.
    """
    setting_groups = defaultdict(list)
    for index, setting in enumerate(grid):
        setting_groups[
            setting.min_leaf_rows, setting.max_features, setting.seed
        ].append(index)
    blocks = []
    for indexes in setting_groups.values():
        settings = [grid[index] for index in indexes]
        largest = replace(
            settings[0],
            tree_count=max(setting.tree_count for setting in settings),
            max_depth=max(setting.max_depth for setting in settings),
            min_split_rows=min(setting.min_split_rows for setting in settings),
        )
        for start in range(0, largest.tree_count, block_size):
            tree_indexes = range(start, min(start + block_size, largest.tree_count))
            blocks.append(
                _TreeBlock(
                    tree_indexes,
                    largest,
                    tuple(i for i in indexes if grid[i].tree_count > start),
                )
            )
    return blocks


def _predict_block(
    rows: pa.Table,
    tree_table: pa.Table,
    block: _TreeBlock,
    grid_index: int,
    setting: ForestSettings,
) -> dict:
    """Compute a block's partial prediction per row for one setting, or nulls if the series has no trees."""
    row_count = rows.num_rows
    partial = label_min = label_max = pa.nulls(row_count, pa.float64())
    if tree_table.num_rows:
        trees = TreeEnsemble(
            *(tree_table[name][0].values.to_numpy() for name in TreeEnsemble._fields)
        )
        used_tree_count = (
            min(block.numbers.stop, setting.tree_count) - block.numbers.start
        )
        partial = (
            sum_tree_predictions(
                trees, used_tree_count, _to_numpy_matrix(rows), setting
            )
            / setting.tree_count
        )
        label_min = pa.repeat(tree_table["least"][0], row_count)
        label_max = pa.repeat(tree_table["greatest"][0], row_count)
    return {
        "setting": np.full(row_count, grid_index, np.int32),
        "share": partial,
        "least": label_min,
        "greatest": label_max,
    }


def _assemble_vector(columns: Sequence[str]) -> Column:
    elements_sql = ", ".join(f"coalesce(double(`{name}`), 0)" for name in columns)
    return F.expr(f"array({elements_sql})").alias("vector")


def _to_numpy_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    )


def _group_by_block(df: DataFrame, by: Sequence[str], block_count: int) -> GroupedData:
    replicated_df = df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    )
    return repartition_across_cores(replicated_df, *by, "block").groupBy(*by, "block")
