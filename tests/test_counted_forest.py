"""Tests for random forests on large datasets, which are fitted on count-weighted distinct rows."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    lit,
    nullif,
    pmod,
    std,
    when,
    xxhash64,
)

from shelfcast.forecasting import forest
from shelfcast.forecasting.forest import DemandModel, ForestSettings
from shelfcast.forecasting.horizon import FEATURES
from shelfcast.operators import counted_forest
from tests.support import day, collect_rows


def history(spark, num_rows):
    """Generate training data where units depend on views and cart adds, plus noise of variance 2."""
    views, carts, noise = (pmod(xxhash64("id", lit(n)), lit(n)) for n in (20, 4, 5))
    return spark.range(num_rows).select(
        lit(day(1)).alias("activity_date"),
        col("id").cast("string").alias("product_id"),
        views.alias("views"),
        carts.alias("cart_adds"),
        lit(50).alias("popularity"),
        (when(views > 11, 7).otherwise(0) + 2 * carts + noise).alias("units_sold"),
    )


def predictions(model, gold):
    return np.array(
        sorted(collect_rows(model.score(gold.select(*FEATURES).distinct())))
    )[:, -1]


def test_large_dataset_is_fitted_on_aggregated_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("fitted row by row")
    )
    gold = history(spark, 1_200_000)
    model = DemandModel.fit(gold)
    expected_means = [
        7 * (views > 11) + 2 * carts + 2 for views in range(20) for carts in range(4)
    ]
    actual = predictions(model, gold)
    assert actual == pytest.approx(expected_means, abs=0.05)
    assert model.pipeline.stages[1].getNumTrees == 100
    model.save(str(tmp_path))
    assert (predictions(DemandModel.load(spark, str(tmp_path)), gold) == actual).all()


def test_weighted_fit_is_partition_independent_and_matches_mllib(spark, monkeypatch):
    gold = history(spark, 8_000)
    settings = ForestSettings(trees=40, max_depth=3, max_bins=7)
    monkeypatch.setattr(forest, "_MAX_SINGLE_ROWS", 0)
    weighted_predictions = predictions(DemandModel.fit(gold, settings), gold)
    assert (
        predictions(DemandModel.fit(gold.repartition(7), settings), gold)
        == weighted_predictions
    ).all()

    def sample_without_bootstrap(cells, trees, seed):
        moments = array(
            *(F.sum(col("rows") * F.pow("label", power)) for power in range(3))
        )
        moments_df = cells.groupBy("cell").agg(moments.alias("moments"))
        moments_df = moments_df.withColumns(
            {"block": col("cell"), "cells": array("cell")}
        )
        return moments_df.withColumn("tree", explode(lit(list(range(trees)))))

    # Given the same sample, the bins, splits and leaves must match MLlib's exactly.
    monkeypatch.setattr(counted_forest, "_samples", sample_without_bootstrap)
    model = DemandModel.fit(gold, settings)
    assembler = model.pipeline.stages[0]
    tree = DecisionTreeRegressor(maxDepth=3, maxBins=7, labelCol="units_sold")
    mllib_model = DemandModel(Pipeline(stages=[assembler, tree]).fit(gold))
    assert predictions(model, gold) == pytest.approx(
        predictions(mllib_model, gold), abs=1e-9
    )


def test_tree_variance_matches_row_level_bootstrap(spark, monkeypatch):
    monkeypatch.setattr(forest, "_MAX_SINGLE_ROWS", 0)
    gold = history(spark, 10_000).withColumns({"views": lit(1), "cart_adds": lit(1)})
    assembler, forest_model, _ = DemandModel.fit(gold).pipeline.stages
    feature_vector = assembler.transform(gold).first().features
    tree_predictions = np.array(
        [tree.predict(feature_vector) for tree in forest_model.trees]
    )
    mean, stddev = gold.agg(avg("units_sold"), std("units_sold")).first()
    assert tree_predictions.mean() == pytest.approx(mean, abs=0.02)
    assert tree_predictions.std() == pytest.approx(stddev / 100, rel=0.25)


def test_weighted_fit_rejects_null_features(spark, monkeypatch):
    monkeypatch.setattr(forest, "_MAX_SINGLE_ROWS", 0)
    with pytest.raises(ValueError, match="null"):
        DemandModel.fit(
            history(spark, 100).withColumn("views", nullif("views", lit(3)))
        )
