"""K-means segmentation of products into groups that can share a stocking policy."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, lit, log1p, sqrt, when

from shelfcast.forecasting.horizon import SEED
from shelfcast.functions.measures import (
    safe_divide,
    deterministic_sum,
    sum_measures,
    has_multiple_values,
)
from shelfcast.functions.nulls import null_to_zero
from shelfcast.operators.layout import fixed_layout
from shelfcast.operators.parallel import map_concurrently
from shelfcast.series.calendar import Calendar
from shelfcast.sources.scratch import materialize

_SEGMENT_FEATURES = ["log_units", "log_views", "cart_share"]


def demand_segments(
    calendar: Calendar, num_segments: int = 5, num_runs: int = 6, seed: int = SEED
) -> DataFrame:
    """Return each product's sales, traffic and cart share features with its k-means ``segment``.

    Features are standardised first. Of several seeded runs, the lowest-cost model is used.
    """
    views = col("views")
    cart_adds = col("cart_adds")
    totals_df = calendar.daily.groupBy("product_id").agg(
        *sum_measures("units_sold", "views", "cart_adds")
    )
    products_df = materialize(
        calendar.products()
        .join(totals_df, "product_id", "left")
        .fillna(0)
        .select(
            "product_id",
            log1p(greatest("units_sold", lit(0))).alias("log_units"),
            log1p(views).alias("log_views"),
            null_to_zero(safe_divide(cart_adds, views + cart_adds)).alias("cart_share"),
        )
    )
    features = _standardize_features(products_df)
    # Collapse products with identical features (most slow sellers) into weighted points.
    points_df = products_df.groupBy(*_SEGMENT_FEATURES).agg(count("*").alias("weight"))
    with fixed_layout(
        points_df.withColumn("features", features), _SEGMENT_FEATURES
    ) as train_df:
        num_points = train_df.count()
        if num_points < 2:
            return products_df.withColumn("segment", lit(0))

        def fit_kmeans(run_index: int) -> KMeansModel:
            return KMeans(
                k=min(num_segments, num_points),
                initMode="random",
                seed=seed + run_index,
                maxIter=100,
                tol=1e-3,
                weightCol="weight",
                predictionCol="segment",
            ).fit(train_df)

        models = map_concurrently(products_df.sparkSession, fit_kmeans, range(num_runs))
    # Round away floating-point noise so runs with the same clusters tie and the first is chosen.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9e}")
    )
    return best_model.transform(products_df.withColumn("features", features)).drop(
        "features"
    )


def _standardize_features(products_df: DataFrame) -> Column:
    """Return a vector of features scaled to mean 0 and variance 1; constant features become 0."""

    def mean_and_stddev(feature: str) -> Column:
        mean = deterministic_sum(col(feature)) / count("*")
        variance = deterministic_sum(F.pow(feature, 2)) / count("*") - F.pow(mean, 2)
        return array(
            mean, when(has_multiple_values(feature) & (variance > 0), sqrt(variance))
        )

    stats = products_df.agg(*map(mean_and_stddev, _SEGMENT_FEATURES)).first()
    scaled_features = [
        (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(_SEGMENT_FEATURES, stats, strict=True)
    ]
    return array_to_vector(array(*scaled_features))
