"""Random forest demand model that predicts daily units sold from traffic and popularity."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from shelfcast.forecasting.horizon import (
    FEATURES,
    PRODUCT_COLUMNS,
    SEED,
    future_features,
)
from shelfcast.functions.dates import DAYS_PER_WEEK
from shelfcast.functions.measures import safe_divide, deterministic_sum, total, wide
from shelfcast.functions.stock import with_stock_targets, round_estimate
from shelfcast.operators.counted_forest import fit_weighted_forest
from shelfcast.operators.layout import fixed_layout
from shelfcast.sources import folders
from shelfcast.sources.scratch import cached

_VERSION_PREFIX = "version="
_COMPLETE = "_COMPLETE"
_FITTED_ROWS_PER_CORE = 250_000
_MAX_CONCURRENT_FITS = 3

# MLlib stores and rescans a bootstrap weight per row and tree, so aggregate duplicates above this.
_MAX_SINGLE_ROWS = 1_000_000


class MissingModelError(FileNotFoundError):
    """Raised when no saved model exists at the given path."""


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. All features are considered at every split."""

    trees: int = 100
    max_depth: int = 8
    max_bins: int = 128
    seed: int = SEED


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class DemandModel:
    """A fitted random forest. With an empty training set, it has no pipeline and scores no rows."""

    pipeline: PipelineModel | None

    @classmethod
    def fit(
        cls, gold: DataFrame, settings: ForestSettings = DEFAULT_FOREST
    ) -> DemandModel:
        """Train on all given Gold rows to predict ``units_sold``. Training is deterministic."""
        with cache_training_set(gold) as examples:
            return cls.fit_prepared(examples, settings)

    @classmethod
    def fit_prepared(cls, examples: DataFrame, settings: ForestSettings) -> DemandModel:
        """Train on the output of :func:`cache_training_set`, which can be reused across fits."""
        min_label, max_label = examples.agg(
            F.min("units_sold"), F.max("units_sold")
        ).first()
        if min_label is None:
            return cls(None)
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        regressor = RandomForestRegressor(
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            seed=settings.seed,
            featureSubsetStrategy="all",
            bootstrap=True,
            cacheNodeIds=True,
            labelCol="units_sold",
            predictionCol="mean_of_trees",
        )
        if "rows" in examples.columns:
            forest = fit_weighted_forest(regressor, examples, FEATURES)
        else:
            forest = regressor.fit(assembler.transform(examples))
        # On tiny datasets a tree may get an empty bootstrap sample and always predict 0.
        clamp_expr = f"greatest(least(mean_of_trees, {max_label}), {min_label})"
        clamp = SQLTransformer(
            statement=f"SELECT *, {clamp_expr} AS prediction FROM __THIS__"
        )
        return cls(PipelineModel([assembler, forest, clamp]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DemandModel:
        """Load the latest complete model version, or raise :class:`MissingModelError`."""
        for version in reversed(_list_saved_versions(spark, path)):
            version_path = f"{path}/{_VERSION_PREFIX}{version}"
            if folders.exists(spark, f"{version_path}/{_COMPLETE}"):
                return cls(PipelineModel.load(version_path))
        raise MissingModelError(f"No demand model has been saved at {path}")

    @property
    def is_trained(self) -> bool:
        """Whether the model was fitted on a non-empty training set."""
        return self.pipeline is not None

    @property
    def features(self) -> list[str]:
        """The feature columns required for scoring, which are saved with the model."""
        return self.pipeline.stages[0].getInputCols()

    def save(self, path: str) -> None:
        """Save the model as the next version under ``path``.

        Earlier versions are retained, so a complete model remains available if this save fails.
        """
        if not self.is_trained:
            raise ValueError("A model without training rows cannot be saved")
        spark = SparkSession.active()
        version_path = f"{path}/{_VERSION_PREFIX}{max(_list_saved_versions(spark, path), default=0) + 1}"
        self.pipeline.save(version_path)
        folders.touch(spark, f"{version_path}/{_COMPLETE}")

    def score(self, rows: DataFrame, name: str = "expected_units") -> DataFrame:
        """Score each row and add the prediction as column ``name``."""
        if not self.is_trained:
            return rows.limit(0).withColumn(name, lit(None).cast("double"))
        prediction = round_estimate(col("prediction"))
        return self.pipeline.transform(rows).select(
            *rows.columns, prediction.alias(name)
        )

    def r2(self, gold: DataFrame) -> float | None:
        """Return the R-squared for ``units_sold``, or ``None`` if the label is constant."""
        return self.rows_and_r2(gold)[1]

    def rows_and_r2(self, gold: DataFrame) -> tuple[int, float | None]:
        """Compute the number of scored rows and their :meth:`r2` in a single pass."""
        weight, units = col("rows"), col("units_sold")
        squared_error = deterministic_sum(
            weight * F.pow(units - col("expected_units"), 2)
        )
        count = total(weight)
        units_sum = F.sum(wide(units) * weight)
        scaled_variance = (
            count * F.sum(wide(units) * units * weight) - units_sum * units_sum
        )
        r_squared = 1 - safe_divide(squared_error * count, scaled_variance)
        return tuple(self.score(aggregate_examples(gold)).agg(count, r_squared).first())


def _list_saved_versions(spark: SparkSession, path: str) -> list[int]:
    names = (
        name
        for name in folders.list_names(spark, path)
        if name.startswith(_VERSION_PREFIX)
    )
    return sorted(int(name.removeprefix(_VERSION_PREFIX)) for name in names)


def cache_training_set(gold: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache the features and labels of all Gold rows for the duration of a ``with`` block.

    Large inputs are reduced with :func:`aggregate_examples`; small ones keep individual rows in a
    deterministic layout. Integer labels sum exactly, so task order cannot affect tree splits.
    """
    if gold.count() > _MAX_SINGLE_ROWS:
        return cached(aggregate_examples(gold))
    key_hash = xxhash64("product_id", "activity_date").alias("origin")
    examples = gold.select(key_hash, *FEATURES, "units_sold")
    return fixed_layout(examples, examples.columns)


def get_fit_parallelism(spark: SparkSession, rows: int) -> int:
    """Return the number of forests to fit concurrently for the given training row count.

    Each fit holds the bootstrap weights for all its trees in memory. Running small fits
    concurrently uses otherwise idle cores, but large ones would spill to disk.
    """
    row_capacity = _FITTED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(1, min(_MAX_CONCURRENT_FITS, row_capacity // max(rows, 1)))


def aggregate_examples(gold: DataFrame) -> DataFrame:
    """Count ``rows`` per distinct combination of features and label to reduce scoring cost."""
    return gold.groupBy(*FEATURES, "units_sold").agg(F.count("*").alias("rows"))


def forecast_with_model(
    model: DemandModel, gold: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Forecast units and target stock per active product for the days after Gold's latest date."""
    scored_df = with_stock_targets(model.score(future_features(gold, days)))
    return scored_df.select(
        "forecast_date", *PRODUCT_COLUMNS, "predicted_units", "target_stock"
    )


def score_profiles(model: DemandModel, profiles: DataFrame) -> DataFrame:
    """Predict typical daily units and target stock for each row of ``feature_profiles``."""
    features_df = profiles.withColumnsRenamed(
        {f"mean_{feature}": feature for feature in FEATURES}
    )
    scored_df = model.score(features_df).select(
        "product_id", "is_default", "expected_units"
    )
    return with_stock_targets(scored_df)
