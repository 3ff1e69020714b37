"""Build forecast inputs: active products, their feature profiles and the forecast horizon.

These functions scan Gold more than once, so pass a materialized table rather than a lazy plan.
"""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from shelfcast.functions.dates import DAYS_PER_WEEK, DateRange
from shelfcast.functions.hashing import keyed_uniform
from shelfcast.functions.nulls import null_to_zero
from shelfcast.functions.stock import with_stock_targets
from shelfcast.operators.layout import repartition_across_cores
from shelfcast.silver.products import listed_products

SEED = 42

# Model features and their default values for products with no history.
DEFAULT_PROFILE = {"views": 20.0, "cart_adds": 5.0, "popularity": 50.0}
FEATURES = list(DEFAULT_PROFILE)

PRODUCT_COLUMNS = ["product_id", "product_name", "category", "unit_price"]
FORECAST_SCHEMA = (
    "forecast_date date, product_id string, product_name string, category string, "
    "unit_price double, predicted_units bigint, target_stock bigint"
)


def get_active_products(gold: DataFrame) -> DataFrame:
    """Return each distinct id, name, category and price in Gold, with the price cast to double."""
    products = gold.select(*PRODUCT_COLUMNS).distinct()
    return products.withColumn("unit_price", col("unit_price").cast("double"))


def feature_profiles(catalog: DataFrame, gold: DataFrame) -> DataFrame:
    """Compute the mean feature values in Gold for each listed product.

    If any mean is null, all features fall back to the default profile and ``is_default`` is true.
    """
    has_null_mean = reduce(or_, map(isnull, FEATURES))
    return (
        listed_products(catalog)
        .join(_compute_feature_means(gold), "product_id", "left")
        .select(
            "product_id",
            null_to_zero("gold_rows").alias("gold_rows"),
            *(
                when(has_null_mean, default).otherwise(col(name)).alias(f"mean_{name}")
                for name, default in DEFAULT_PROFILE.items()
            ),
            has_null_mean.alias("is_default"),
        )
    )


def future_features(
    gold: DataFrame,
    days: int = DAYS_PER_WEEK,
    variation: float = 0.15,
    seed: int = SEED,
    after: date | None = None,
) -> DataFrame:
    """Generate model inputs for the days following ``after`` (default: Gold's latest date).

    To simulate market noise, each value is the product's feature mean multiplied by its own
    seeded random factor, drawn uniformly between ``1 - variation`` and ``1 + variation``.
    """
    profiles = get_active_products(gold).join(
        _compute_feature_means(gold), "product_id"
    )
    products = repartition_across_cores(profiles, *PRODUCT_COLUMNS)

    def apply_noise(feature: str) -> Column:
        uniform_sample = keyed_uniform(
            seed, *PRODUCT_COLUMNS, "forecast_date", lit(feature)
        )
        return (col(feature) * (1 + variation * (2 * uniform_sample - 1))).alias(
            feature
        )

    return _explode_forecast_dates(products, gold, days, after).select(
        "forecast_date", "day_offset", *PRODUCT_COLUMNS, *map(apply_noise, FEATURES)
    )


def baseline_forecast(
    gold: DataFrame, days: int = DAYS_PER_WEEK, after: date | None = None
) -> DataFrame:
    """Forecast each product's demand as its mean units sold in Gold on the same weekday."""
    weekday = F.weekday("activity_date")
    mean_exprs = (
        avg(when(weekday == day, col("units_sold"))) for day in range(DAYS_PER_WEEK)
    )
    weekday_means = gold.groupBy("product_id").agg(array(*mean_exprs).alias("means"))
    products = get_active_products(gold).join(weekday_means, "product_id")
    estimates = _explode_forecast_dates(products, gold, days, after).select(
        "forecast_date",
        *PRODUCT_COLUMNS,
        null_to_zero(col("means")[F.weekday("forecast_date")]).alias("expected_units"),
    )
    return with_stock_targets(estimates)


def _compute_feature_means(gold: DataFrame) -> DataFrame:
    mean_exprs = (avg(feature).alias(feature) for feature in FEATURES)
    return gold.groupBy("product_id").agg(count("*").alias("gold_rows"), *mean_exprs)


def _explode_forecast_dates(
    products: DataFrame, gold: DataFrame, days: int, after: date | None
) -> DataFrame:
    cutoff_date = lit(after) if after else DateRange.of(gold, "activity_date").end
    return products.withColumn(
        "day_offset", explode(sequence(lit(1), lit(days)))
    ).withColumn("forecast_date", date_add(cutoff_date, "day_offset"))
