"""Random forest hyperparameter tuning by cross-validation, with every fold and setting fitted in one Spark job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagcast.config import GRID_CHOICES, ForestSettings
from lagcast.functions.numeric import named, deterministic_sum
from lagcast.operators.forest import FittedForests, fit_forest
from lagcast.operators.sampling import FOLD
from lagcast.session import materialize


@dataclass(frozen=True)
class GridSearchResult:
    """The ``scores`` of all settings, the ``best`` setting, and the ``model`` refitted with it on all rows."""

    scores: DataFrame
    best: ForestSettings
    model: FittedForests


def cross_validate(
    train_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    grid: Sequence[ForestSettings],
    num_folds: int,
) -> DataFrame:
    """Compute the mean absolute error on each held-out fold for every ``setting`` in the grid.

    ``train_df`` must have a ``fold`` column, and ``keys`` must uniquely identify its rows. ``is_best`` marks the
    first setting with the lowest ``mean_mae``. The result is empty if any fold is empty.
    """
    replicated_df = train_df.withColumn(
        "held_out", F.explode(F.sequence(F.lit(0), F.lit(num_folds - 1)))
    )
    forests = fit_forest(
        replicated_df.filter(F.col("held_out") != F.col(FOLD)),
        features,
        label,
        *grid,
        by=["held_out"],
    )
    predictions = forests.predict(
        train_df.withColumnRenamed(FOLD, "held_out"), [*keys, label]
    )
    if len(grid) == 1:
        predictions = predictions.withColumn("setting", F.lit(0))

    fold_errors = {}
    for fold in range(num_folds):
        abs_error = F.when(
            F.col("held_out") == fold, F.abs(F.col(label) - F.col("predicted"))
        )
        fold_errors[f"mae_fold_{fold}"] = F.try_divide(
            deterministic_sum(abs_error), F.count(abs_error)
        )
    return (
        predictions.groupBy("setting")
        .agg(F.count("*").alias("training_rows"), *named(fold_errors))
        .withColumn("mean_mae", sum(map(F.col, fold_errors)) / num_folds)
        .filter(F.col("mean_mae").isNotNull())
        .withColumn(
            "is_best", F.row_number().over(Window.orderBy("mean_mae", "setting")) == 1
        )
    )


def grid_search(
    train_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    grid: Sequence[ForestSettings],
    num_folds: int = 3,
) -> GridSearchResult:
    """Score the grid with :func:`cross_validate` and refit the best setting, or the first if none has a score."""
    train_df = materialize(train_df.select(*keys, FOLD, *features, label))
    scores = materialize(
        cross_validate(train_df, keys, features, label, grid, num_folds)
    )
    best_row = scores.filter("is_best").select("setting").first()
    best_setting = grid[best_row["setting"] if best_row else 0]
    param_columns = {
        name: F.lit([getattr(setting, name) for setting in grid])[F.col("setting")]
        for name in GRID_CHOICES
    }
    scores = scores.select(
        *named(param_columns), *[name for name in scores.columns if name != "setting"]
    )
    return GridSearchResult(
        scores, best_setting, fit_forest(train_df, features, label, best_setting)
    )
