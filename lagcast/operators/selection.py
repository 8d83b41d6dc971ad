"""Feature selection for daily series, based on mutual information with a target."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagcast.kernels.neighbours import estimate_mutual_information
from lagcast.operators.model_table import select_features
from lagcast.operators.series import fill_nulls
from lagcast.session import repartition_across_cores


def compute_mutual_information(
    daily_df: DataFrame,
    features: Sequence[str],
    label: str,
    by: Sequence[str] = (),
    num_neighbours: int = 3,
    tie_breaks: int = 1,
) -> DataFrame:
    """Compute ``day_count`` and ``mi_score`` (in nats) per series and ``feature``. Nulls are treated as 0.

    Each (series, feature) pair is scored independently, with one sample per day. Ties are broken with small,
    deterministic jitter; increasing ``tie_breaks`` stabilizes the score of a series with many tied values.
    """

    @F.arrow_udf("double")
    def score(values: pa.Array, labels: pa.Array) -> pa.Array:
        pairs = (
            (x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(values, labels)
        )
        return pa.array(
            [
                estimate_mutual_information(x, y, num_neighbours, tie_breaks)
                for x, y in pairs
            ],
            pa.float64(),
        )

    value_columns = [*features, label]
    numeric_df = fill_nulls(select_features(daily_df, by, value_columns), value_columns)
    unpivoted_df = numeric_df.unpivot([*by, label], list(features), "feature", "value")
    series = (
        repartition_across_cores(unpivoted_df, *by, "feature")
        .groupBy(*by, "feature")
        .agg(F.collect_list(F.struct("value", label)).alias("points"))
    )
    mi_score = score(F.col("points")["value"], F.col("points")[label])
    scores = series.select(
        *by, "feature", F.size("points").alias("day_count"), mi_score.alias("mi_score")
    )
    if by:
        return scores
    # Match global aggregation semantics: without grouping keys, return a result even for empty input.
    feature_names = daily_df.sparkSession.tvf.explode(F.lit(list(features))).toDF(
        "feature"
    )
    return fill_nulls(
        feature_names.join(scores, "feature", "left"), ["day_count", "mi_score"]
    )


def rank_features(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``score_rank``, starting at 1 for the highest score in each series. Ties are broken by feature name."""
    rank_window = Window.partitionBy(*by).orderBy(F.desc("mi_score"), "feature")
    return scores.withColumn("score_rank", F.row_number().over(rank_window))


def top_features(ranking: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` highest-scoring features, ordered by rank."""
    return ranking.filter(F.col("score_rank") <= top_n).orderBy("score_rank")
