"""Explain the daily forecast with per-feature Shapley contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagcast.columns import DAY, SPLIT
from lagcast.operators.explanation import (
    rank_by_importance,
    compute_shapley_contributions,
)
from lagcast.operators.model_table import in_split
from lagcast.operators.pooled_forest import PooledForest, read_tree_nodes
from lagcast.sources.store import TableStore

EXPLANATION_SCHEMA = (
    "transaction_date date, feature string, data_split string, feature_value double, contribution double, "
    "base_value double, predicted double, importance double, importance_rank int"
)


def explain_days(
    model: PooledForest, features_df: DataFrame, output_dir: str
) -> DataFrame:
    """Save the model and publish daily ``contributions`` and the ``feature_importance`` for the training split.

    Returns one row per day and feature, with its contribution and importance.
    """
    spark = features_df.sparkSession
    feature_cols = list(model.features)
    model.save(output_dir)
    shapley_df = compute_shapley_contributions(
        read_tree_nodes(spark, output_dir), feature_cols, features_df, DAY
    )
    values_df = model.predict(features_df).unpivot(
        [DAY, SPLIT, "predicted"], feature_cols, "feature", "feature_value"
    )
    with TableStore(spark, output_dir).commit() as commit:
        contributions_df = commit.write(
            "contributions", values_df.join(shapley_df, [DAY, "feature"])
        )
        importance_df = commit.write(
            "feature_importance",
            rank_by_importance(contributions_df.filter(in_split("train"))),
        )
    return contributions_df.join(F.broadcast(importance_df), "feature").select(
        *StructType.fromDDL(EXPLANATION_SCHEMA).names
    )
