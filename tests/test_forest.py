"""Tests for fitting, scoring, saving and tuning random forests on Spark."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lagcast.config import ForestSettings, build_forest_grid
from lagcast.kernels.trees import grow_trees, sum_tree_predictions
from lagcast.operators import pooled_forest
from lagcast.operators.binning import compute_bin_edges, with_bins
from lagcast.operators.forest import FittedForests, fit_forest
from lagcast.operators.pooled_forest import (
    PooledForest,
    fit_pooled_forest,
    read_tree_nodes,
)
from lagcast.operators.tuning import grid_search
from tests.compare import collect_column, collect_rows

FEATURES = ["signal", "other", "noise"]


def planted(num_rows: int, seed: int = 0) -> pd.DataFrame:
    pdf = pd.DataFrame(
        np.random.default_rng(seed).random((num_rows, 3)), columns=FEATURES
    )
    return pdf.assign(
        day=range(num_rows), target=100 * (pdf.signal > 0.5) + 30 * pdf.other
    )


def mean_absolute_error(scored_df) -> float:
    return scored_df.agg(F.avg(F.abs(F.col("target") - F.col("predicted")))).first()[0]


def test_fits_each_series_independently(spark):
    def make_mirrored_series(pdf: pd.DataFrame):
        mirrored_pdf = pdf.assign(series=None, target=-pdf.target)
        return spark.createDataFrame(pd.concat([pdf.assign(series="up"), mirrored_pdf]))

    settings = ForestSettings(max_features="all")
    forests = fit_forest(
        make_mirrored_series(planted(300)), FEATURES, "target", settings, by=["series"]
    )
    scored_df = forests.predict(
        make_mirrored_series(planted(100, seed=1)), ["day", "target"]
    )
    assert scored_df.count() == 200
    assert mean_absolute_error(scored_df) < 3


def test_predict_handles_constant_single_row_unlabelled_and_unseen_series(spark):
    schema = "series string, day int, signal double, target double"
    train_rows = [("constant", day, float(day), 0.1) for day in range(7)]
    train_rows += [("single", 0, None, 5.0), ("single", 1, 1.0, None)]
    train_rows += [("unlabelled", 0, 1.0, None), ("unasked", 0, 1.0, 1.0)]
    forests = fit_forest(
        spark.createDataFrame(train_rows, schema), ["signal"], "target", by=["series"]
    )
    expected = {"constant": 0.1, "single": 5.0, "unlabelled": None, "new": None}
    test_df = spark.createDataFrame(
        [(name, 9, None, None) for name in expected], schema
    )
    assert {
        row["series"]: row["predicted"]
        for row in collect_rows(forests.predict(test_df, ["day"]))
    } == expected


def test_predictions_are_identical_after_repartition_and_reload(spark, tmp_path):
    train_df = spark.createDataFrame(planted(120))
    settings = ForestSettings(tree_count=170)
    expected = collect_rows(
        fit_forest(train_df, FEATURES, "target", settings).predict(train_df, ["day"]),
        "day",
    )

    fit_forest(train_df.repartition(7, "noise"), FEATURES, "target", settings).save(
        str(tmp_path)
    )
    loaded = FittedForests.load(spark, str(tmp_path))
    assert (loaded.features, loaded.grid) == (tuple(FEATURES), (settings,))
    assert (
        collect_rows(
            loaded.predict(train_df.select(*reversed(train_df.columns)), ["day"]), "day"
        )
        == expected
    )


def test_grid_search_scores_match_individually_fitted_forests(spark):
    pdf = planted(90).assign(fold=np.repeat([0, 1, 2], 30)).sort_values("target")
    grid = build_forest_grid(
        tree_count=(10, 60),
        max_depth=(1, 6),
        min_split_rows=(2, 12),
        max_features=("sqrt", "all"),
    )
    search = grid_search(spark.createDataFrame(pdf), ["day"], FEATURES, "target", grid)

    def compute_fold_mae(settings: ForestSettings, fold: int) -> float:
        train_pdf = pdf[pdf.fold != fold]
        validation_pdf = pdf[pdf.fold == fold]
        trees = grow_trees(
            train_pdf[FEATURES].to_numpy(),
            train_pdf.target.to_numpy(),
            range(settings.tree_count),
            settings,
        )
        prediction_sums = sum_tree_predictions(
            trees, settings.tree_count, validation_pdf[FEATURES].to_numpy(), settings
        )
        return np.abs(
            prediction_sums / settings.tree_count - validation_pdf.target
        ).mean()

    scores = collect_rows(search.scores, "mean_mae")
    assert len(scores) == len(grid)
    for row in scores:
        settings = ForestSettings(*list(row.values())[:5])
        fold_maes = [compute_fold_mae(settings, fold) for fold in range(3)]
        assert [row[f"mae_fold_{fold}"] for fold in range(3)] == pytest.approx(
            fold_maes
        )
        assert (row["training_rows"], row["mean_mae"]) == (
            90,
            pytest.approx(np.mean(fold_maes)),
        )
    assert [row["is_best"] for row in scores] == [True] + [False] * (len(grid) - 1)
    assert (
        search.model.grid
        == (search.best,)
        == (ForestSettings(*list(scores[0].values())[:5]),)
    )


def test_grid_search_with_fewer_rows_than_folds_returns_model_but_no_scores(spark):
    train_df = spark.createDataFrame(planted(2).assign(fold=[0, 1]))
    search = grid_search(
        train_df, ["day"], FEATURES, "target", [ForestSettings(tree_count=5)]
    )
    assert search.scores.count() == 0
    assert None not in collect_column(
        search.model.predict(train_df, ["day"]), "predicted"
    )


def test_fits_long_series_without_truncation(spark):
    train_df = spark.range(150_000).selectExpr("id", "if(id < 140000, 0, 8) AS target")
    forests = fit_forest(train_df, ["id"], "target", ForestSettings(tree_count=1))
    assert collect_column(
        forests.predict(train_df.where("id IN (5, 149999)"), ["id"]), "predicted", "id"
    ) == [0, 8]


def test_pooled_forest_round_trip_preserves_features_and_predictions(spark, tmp_path):
    train_df = spark.createDataFrame(planted(200))
    model = fit_pooled_forest(
        train_df, FEATURES, "target", ForestSettings(tree_count=5, max_depth=4)
    )
    assert not PooledForest.is_stored(spark, str(tmp_path))
    model.save(str(tmp_path))
    loaded = PooledForest.load(spark, str(tmp_path))
    assert (loaded.features, loaded.least, loaded.greatest) == (
        tuple(FEATURES),
        model.least,
        model.greatest,
    )
    rescored_df = loaded.predict(train_df.select(*reversed(train_df.columns)))
    assert collect_column(rescored_df, "predicted", "day") == collect_column(
        model.predict(train_df), "predicted", "day"
    )


def test_pooled_forest_is_accurate_and_reproducible(spark):
    train_df = spark.createDataFrame(planted(2000))
    test_df = spark.createDataFrame(planted(200, seed=1))
    settings = ForestSettings(tree_count=10, max_depth=5, max_features="all")
    scored_df, rescored_df = (
        fit_pooled_forest(df, FEATURES, "target", settings).predict(test_df)
        for df in (train_df, train_df.repartition(3))
    )
    assert mean_absolute_error(scored_df) < 5
    assert collect_column(scored_df, "predicted", "day") == pytest.approx(
        collect_column(rescored_df, "predicted", "day")
    )
    assert (
        fit_pooled_forest(train_df.where("day < 0"), FEATURES, "target", settings)
        is None
    )


def test_large_training_set_is_aggregated_into_weighted_rows_preserving_totals(
    spark, tmp_path, monkeypatch
):
    original_fit = pooled_forest.RandomForestRegressor.fit
    fit_inputs = []

    def spy_fit(regressor, df):
        fit_inputs.append(df.drop("features"))
        return original_fit(regressor, df)

    monkeypatch.setattr(pooled_forest.RandomForestRegressor, "fit", spy_fit)
    train_df = spark.range(300_000).selectExpr(
        "id", "id % 10 * 7 AS signal", "id / 3 AS other", "double(NULL) AS noise"
    )
    train_df = train_df.selectExpr(
        "*", "if(signal > 30, 100, 0) + id % 7 / 4 AS target"
    )
    settings = ForestSettings(tree_count=3, max_depth=2, max_features="all")
    model, _ = (
        fit_pooled_forest(df, FEATURES, "target", settings)
        for df in (train_df, train_df.repartition(3))
    )
    assert fit_inputs[0].count() <= 10 * 32 * 16
    assert fit_inputs[0].collect() == fit_inputs[1].collect()
    total_weight, weighted_label_sum = (
        fit_inputs[0].selectExpr("sum(weight)", "sum(weight * label)").first()
    )
    assert (total_weight, weighted_label_sum) == (
        300_000,
        pytest.approx(train_df.agg(F.sum("target")).first()[0], rel=1e-12),
    )

    model.save(str(tmp_path))
    loaded = PooledForest.load(spark, str(tmp_path))
    sample_df = train_df.where("id % 1009 = 0")
    assert collect_rows(loaded.predict(sample_df), "id") == collect_rows(
        model.predict(sample_df), "id"
    )
    assert mean_absolute_error(loaded.predict(sample_df)) < 0.5
    roots = collect_rows(read_tree_nodes(spark, str(tmp_path)).where("id = 0"))
    assert [(root["feature"], root["threshold"]) for root in roots] == [(0, 31.5)] * 3
    assert len({root["rows"] for root in roots}) == 3


def test_binning_splits_remaining_rows_evenly_when_one_value_dominates(spark):
    edge_cases = "array(double('nan'), double('inf'), double('-inf'), -1, 0, 1)[id % 6]"
    df = spark.range(1000).selectExpr(
        "double(greatest(id - 909, 0)) AS sparse",
        "1e12 + id AS far",
        f"{edge_cases} AS odd",
    )
    feature_cols = [F.col(name) for name in df.columns]
    bins = np.array(
        collect_column(
            with_bins(
                df, "bins", feature_cols, compute_bin_edges(df, feature_cols, 10)
            ),
            "bins",
        ),
        int,
    )
    sparse, large_offset, edge_cases = (
        np.bincount(column - 1).tolist() for column in bins.T
    )
    assert (sparse, large_offset, edge_cases) == (
        [910] + [10] * 9,
        pytest.approx([100] * 10, abs=2),
        [167, 167, 166, 166, 334],
    )
