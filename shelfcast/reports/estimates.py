"""Approximate reports that use mergeable sketches where exact results need large shuffles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_append,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_date,
    xxhash64,
)

from shelfcast.functions.dates import DAYS_PER_WEEK, wall_clock_date, week_start
from shelfcast.functions.measures import from_cents, is_view, to_cents
from shelfcast.functions.nulls import all_not_null
from shelfcast.functions.parsing import MONEY_TYPE
from shelfcast.operators.skew import salted_join
from shelfcast.silver.products import product_categories

# 2^14 registers give HyperLogLog a standard error of 0.8%.
_HLL_PRECISION = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000

# With 10,000 counters, a count is overestimated by at most 0.022% of all views. A 0.075% threshold
# therefore keeps every product with at least 0.1% and none below 0.05%: fewer than 2,000 products.
_MAX_TRACKED_PRODUCTS = 10_000
_MIN_HOT_PRODUCT_SHARE = 0.00075
_MAX_HOT_PRODUCTS = 2_000


def estimate_weekly_reach(catalog: DataFrame, clicks: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct viewers per category.

    Views are joined to categories first, so each task shuffles one sketch per category and day.
    """
    views = clicks.filter(
        is_view() & all_not_null("user_id", "click_timestamp")
    ).select(
        "product_id",
        wall_clock_date("click_timestamp").alias("activity_date"),
        xxhash64("user_id").alias("viewer"),
    )
    daily_sketches = (
        salted_join(views, product_categories(catalog), ["product_id"])
        .groupBy("category", "activity_date")
        .agg(hll_sketch_agg("viewer", _HLL_PRECISION).alias("viewers"))
    )
    category_window = Window.partitionBy("category").orderBy(unix_date("activity_date"))
    week_window = category_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    return daily_sketches.select(
        "category",
        "activity_date",
        hll_sketch_estimate("viewers").alias("day_users"),
        hll_sketch_estimate(hll_union_agg("viewers").over(week_window)).alias(
            "week_users"
        ),
    )


def estimate_amount_quantiles(catalog: DataFrame, sales: DataFrame) -> DataFrame:
    """Estimate sale amount quantiles per category, plus a null-category row for all sales."""
    amounts = sales.select("product_id", to_cents(col("amount")).alias("cents"))
    lookup = product_categories(catalog)
    categories = lookup.groupBy("product_id").agg(
        collect_list("category").alias("categories")
    )
    group_keys = array_append(coalesce("categories", array()), lit(None).cast("string"))
    quantiles = percentile_approx(
        "cents", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        salted_join(amounts, categories, ["product_id"], "left")
        .withColumn("category", explode(group_keys))
        .groupBy("category")
        .agg(
            count("*").alias("sale_rows"),
            *(
                from_cents(quantiles[i]).cast(MONEY_TYPE).alias(p)
                for i, p in enumerate(_QUANTILES)
            ),
        )
    )


def find_hot_products(clicks: DataFrame) -> DataFrame:
    """Find products with roughly 0.1% or more of a week's views.

    Each task keeps one frequent-items sketch per week, and only the sketches are shuffled.
    """
    heavy_hitters = call_function(
        "approx_top_k",
        col("product_id"),
        lit(_MAX_HOT_PRODUCTS),
        lit(_MAX_TRACKED_PRODUCTS),
    )
    weekly_top_k = (
        clicks.filter(is_view())
        .filter(all_not_null("product_id", "click_timestamp"))
        .groupBy(week_start(wall_clock_date("click_timestamp")).alias("week_start"))
        .agg(heavy_hitters.alias("heaviest"), count("*").alias("week_views"))
    )
    return weekly_top_k.select(
        "week_start",
        inline("heaviest").alias("product_id", "estimated_views"),
        "week_views",
    ).filter(col("estimated_views") >= _MIN_HOT_PRODUCT_SHARE * col("week_views"))
