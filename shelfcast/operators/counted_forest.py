"""A random forest regressor fitted on distinct rows weighted by their counts.

A Poisson bootstrap samples each row Poisson(1) times per tree, so ``n`` rows that no split can
separate are sampled Poisson(``n``) times. Sampling that count directly uses all the data and gives
the same distribution, but the cost scales with distinct rows rather than total rows. Each tree
only needs its sample's sums per cell, a combination of one bin per feature. This suits a small
number of features: a tree is grown from at most ``max_bins ** len(feature_cols)`` cells.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    exists,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from shelfcast.operators.layout import repartition_across_cores
from shelfcast.sources.scratch import create_scratch_folder

# Each block of cells is seeded separately, so this must not depend on the cluster size.
_NUM_BLOCKS = 64

_SAMPLE_SCHEMA = "tree int, block int, cells array<bigint>, moments array<double>"
_NODE_SCHEMA = (
    "tree int, id int, weight double, total double, squares double, "
    "gain double, feature int, threshold double, left_child int"
)


def fit_weighted_forest(
    forest: RandomForestRegressor, weighted_rows: DataFrame, feature_cols: Sequence[str]
) -> RandomForestRegressionModel:
    """Fit a random forest on pre-aggregated rows, using ``rows`` as the frequency weight.

    Args:
        forest: Estimator that supplies the tree count, depth, bins, seed and column names. Every
            tree uses a full-size bootstrap sample, and every split considers all features.
        feature_cols: Feature columns, in the order they are assembled into vectors for scoring.
    """
    label = forest.getLabelCol()
    if not weighted_rows.where(exists(array(*feature_cols, label), isnull)).isEmpty():
        raise ValueError("A forest cannot learn from null features or labels")
    thresholds = _compute_bin_thresholds(
        weighted_rows, feature_cols, forest.getMaxBins()
    )
    samples = _samples(
        _count_rows_per_cell(weighted_rows, thresholds, label),
        forest.getNumTrees(),
        forest.getSeed(),
    )
    nodes = _grow_trees(samples, list(thresholds.values()), forest.getMaxDepth())
    return _to_mllib_model(nodes, forest, len(feature_cols))


def _compute_bin_thresholds(
    weighted_rows: DataFrame, feature_cols: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Return the midpoints that split each feature's values into roughly equal-frequency bins."""

    def find_splits(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("value")
        values = counts.value.to_numpy(float)
        cum_counts = counts.rows.cumsum().to_numpy()
        splits = []
        for i in range(len(values) - 1):
            target = cum_counts[-1] * (len(splits) + 1) / bins
            if len(values) <= bins or abs(cum_counts[i] - target) < abs(
                cum_counts[i + 1] - target
            ):
                splits.append((values[i] + values[i + 1]) / 2)
        return pd.DataFrame({"feature": [counts.feature.iloc[0]], "cuts": [splits]})

    by_value = weighted_rows.unpivot(
        "rows", list(feature_cols), "feature", "value"
    ).groupBy("feature", "value")
    by_feature = by_value.agg(F.sum("rows").alias("rows")).groupBy("feature")
    thresholds = dict(
        by_feature.applyInPandas(
            find_splits, "feature string, cuts array<double>"
        ).collect()
    )
    return {feature: thresholds[feature] for feature in feature_cols}


def _count_rows_per_cell(
    weighted_rows: DataFrame, thresholds: dict[str, list[float]], label: str
) -> DataFrame:
    """Sum ``rows`` by ``label`` and ``cell``, a mixed-radix encoding of the feature bin indices."""
    cell = lit(0).cast("long")
    for feature, splits in thresholds.items():
        if splits:
            bin_edges = [-math.inf, *splits, math.inf]
            bin_col = f"_{feature}_bin"
            weighted_rows = Bucketizer(
                splits=bin_edges, inputCol=feature, outputCol=bin_col
            ).transform(weighted_rows)
            cell = cell * (len(splits) + 1) + col(bin_col).cast("long")
    group_keys = cell.alias("cell"), col(label).cast("double").alias("label")
    return weighted_rows.groupBy(*group_keys).agg(F.sum("rows").alias("rows"))


def _samples(cells: DataFrame, trees: int, seed: int) -> DataFrame:
    """Return each tree's bootstrap sample as the label count, sum and sum of squares per cell."""

    def bootstrap_block(counts: pd.DataFrame) -> pd.DataFrame:
        counts, block = counts.sort_values(["cell", "label"]), int(counts.block.iloc[0])
        cell_ids, starts = np.unique(counts.cell.to_numpy(), return_index=True)
        label_powers = counts.label.to_numpy() ** np.arange(3)[:, np.newaxis]
        samples = []
        for tree in range(trees):
            weights = np.random.default_rng([seed % 2**64, tree, block]).poisson(
                counts.rows.to_numpy()
            )
            moments = np.add.reduceat(label_powers * weights, starts, axis=1)
            samples.append((tree, block, cell_ids, moments.ravel()))
        return pd.DataFrame(samples)

    blocks = cells.withColumn("block", pmod(F.hash("cell"), lit(_NUM_BLOCKS)))
    return (
        repartition_across_cores(blocks, "block")
        .groupBy("block")
        .applyInPandas(bootstrap_block, _SAMPLE_SCHEMA)
    )


def _grow_trees(
    samples: DataFrame, thresholds: list[list[float]], max_depth: int
) -> DataFrame:
    """Grow one tree per sample, splitting by maximum variance reduction, and return the nodes."""
    grid_shape = [len(splits) + 1 for splits in thresholds]

    def find_best_split(
        bins: np.ndarray, moments: np.ndarray
    ) -> tuple[float, int, int]:
        best_split = 0.0, -1, -1
        for feature, bin_indices in enumerate(bins):
            cum_weight, cum_sum = (
                np.bincount(bin_indices, moment).cumsum() for moment in moments[:2]
            )
            (candidates,) = np.nonzero((cum_weight > 0) & (cum_weight < cum_weight[-1]))
            left_weight = cum_weight[candidates]
            right_weight = cum_weight[-1] - cum_weight[candidates]
            mean_diff = (
                cum_sum[candidates] / left_weight
                - (cum_sum[-1] - cum_sum[candidates]) / right_weight
            )
            gains = left_weight * right_weight * (mean_diff / cum_weight[-1]) ** 2
            if gains.max(initial=0.0) > best_split[0]:
                best_split = gains.max(), feature, candidates[gains.argmax()]
        return best_split

    def grow_tree(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks, tree = blocks.sort_values("block"), int(blocks.tree.iloc[0])
        bins = np.array(
            np.unravel_index(np.concatenate(list(blocks.cells)), grid_shape)
        )
        queue = [(0, bins, np.hstack([part.reshape(3, -1) for part in blocks.moments]))]
        nodes = []
        while queue:
            depth, bins, moments = queue.pop(0)
            gain, feature, split_bin = (
                find_best_split(bins, moments) if depth < max_depth else (0.0, -1, -1)
            )
            split = -1.0, -1, 0.0, -1
            if gain > 0:
                split = (
                    gain,
                    feature,
                    thresholds[feature][split_bin],
                    len(nodes) + len(queue) + 1,
                )
                for mask in (bins[feature] <= split_bin, bins[feature] > split_bin):
                    queue.append(
                        (depth + 1, bins.compress(mask, 1), moments.compress(mask, 1))
                    )
            nodes.append((tree, len(nodes), *moments.sum(axis=1), *split))
        return pd.DataFrame(nodes)

    return (
        repartition_across_cores(samples, "tree")
        .groupBy("tree")
        .applyInPandas(grow_tree, _NODE_SCHEMA)
    )


def _to_mllib_model(
    nodes: DataFrame, forest: RandomForestRegressor, num_features: int
) -> RandomForestRegressionModel:
    """Write the nodes in MLlib's persistence format and load them as a standard MLlib model."""
    spark = nodes.sparkSession
    model_dir = create_scratch_folder(spark, "forest")

    def build_metadata(model_type: str, params: dict[str, object]) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": forest.uid,
                "paramMap": params,
                "defaultParamMap": {},
                "numFeatures": num_features,
                "numTrees": forest.getNumTrees(),
            }
        )

    weight = greatest("weight", lit(1.0))
    left_child = col("left_child")
    mean = col("total") / weight
    is_leaf = left_child < 0
    node_data = struct(
        "id",
        mean.alias("prediction"),
        (col("squares") / weight - mean * mean).alias("impurity"),
        array("weight", "total", "squares").alias("impurityStats"),
        col("weight").cast("long").alias("rawCount"),
        "gain",
        left_child.alias("leftChild"),
        when(is_leaf, -1).otherwise(left_child + 1).alias("rightChild"),
        struct(
            col("feature").alias("featureIndex"),
            array_repeat("threshold", (~is_leaf).cast("int")).alias(
                "leftCategoriesOrThreshold"
            ),
            lit(-1).alias("numCategories"),
        ).alias("split"),
    )
    nodes.select("tree", node_data).toDF("treeID", "nodeData").write.parquet(
        f"{model_dir}/data"
    )
    trees_metadata = spark.range(forest.getNumTrees(), numPartitions=1).select(
        col("id").cast("int"), lit(build_metadata("DecisionTree", {})), lit(1.0)
    )
    trees_metadata.toDF("treeID", "metadata", "weights").write.parquet(
        f"{model_dir}/treesMetadata"
    )
    params = {param.name: value for param, value in forest.extractParamMap().items()}
    forest_metadata = spark.range(1, numPartitions=1).select(
        lit(build_metadata("RandomForest", params))
    )
    forest_metadata.write.text(f"{model_dir}/metadata")
    return RandomForestRegressionModel.load(model_dir)
