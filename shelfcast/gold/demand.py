"""Gold demand table: daily sales per product, with traffic and category popularity.

The rules for which dates a product gets a row for are easy to get wrong:

* A product with a valid sale gets rows for its sale days only. Click-only days are excluded.
* A product with no sales gets rows for its click days, with zero units.
* A product's undated sales are summed into one total, added as an extra row on each click day.

Nothing is deduplicated. Duplicate catalogue ids, or multiple readings for a category and day,
cause join fan-out; the reports in ``shelfcast.quality`` show where this happens.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, inline, lit, struct, when

from shelfcast.functions.dates import wall_clock_date
from shelfcast.functions.measures import (
    from_cents,
    is_cart_add,
    is_view,
    to_cents,
    sum_measures,
    traffic_counts,
)
from shelfcast.operators.skew import salted_join
from shelfcast.silver.cleaning import SilverTables

# The popularity assumed for a category and day without a reading, on a scale of 0 to 100.
DEFAULT_POPULARITY = 50

GOLD_SCHEMA = (
    "activity_date date, product_id string, product_name string, category string, "
    "unit_price decimal(10,2), units_sold bigint, revenue decimal(20,2), views bigint, "
    "cart_adds bigint, popularity int"
)
PRODUCT_DAY_KEYS = ["product_id", "activity_date"]
MEASURES = ("units_sold", "revenue", "views", "cart_adds")
ACTIVITY_MEASURES = (
    "sale_rows",
    "units_sold",
    "cents",
    "click_rows",
    "views",
    "cart_adds",
)


def aggregate_daily_sales(sales_df: DataFrame) -> DataFrame:
    """Sum units and recorded revenue per day and product, including groups with null keys."""
    return sales_df.groupBy(
        wall_clock_date("sale_date").alias("sale_day"), "product_id"
    ).agg(
        F.sum("quantity").alias("units_sold"),
        from_cents(F.sum(to_cents(col("amount")))).alias("revenue"),
    )


def daily_clicks(clicks_df: DataFrame) -> DataFrame:
    """Count views and cart adds per day and product. Groups with only other actions get zeros."""
    day = wall_clock_date("click_timestamp").alias("click_day")
    return clicks_df.groupBy(day, "product_id").agg(*traffic_counts())


def aggregate_daily_activity(
    sales_df: DataFrame, clicks_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``ACTIVITY_MEASURES`` per product and day, with a null date for undated rows.

    Both feeds are partially aggregated map-side and combined in a single shuffle. The result has
    one row per product and day, so hot keys do not skew downstream per-product operations.
    """
    sales_activity_df = sales_df.select(
        *scope,
        "product_id",
        wall_clock_date("sale_date").alias("activity_date"),
        lit(1).alias("sale_rows"),
        col("quantity").alias("units_sold"),
        to_cents(col("amount")).alias("cents"),
    )
    click_activity_df = clicks_df.select(
        *scope,
        "product_id",
        wall_clock_date("click_timestamp").alias("activity_date"),
        lit(1).alias("click_rows"),
        is_view().cast("int").alias("views"),
        is_cart_add().cast("int").alias("cart_adds"),
    )
    return sum_activity(
        sales_activity_df.unionByName(click_activity_df, allowMissingColumns=True),
        scope,
    )


def sum_activity(activity_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum partial activity records, such as those from several deliveries, per product and day."""
    return activity_df.groupBy(*scope, *PRODUCT_DAY_KEYS).agg(
        *sum_measures(*ACTIVITY_MEASURES)
    )


def sales_summary_aggregates() -> dict[str, Column]:
    """Return the expressions to sum per product to determine which of its days appear in Gold."""
    is_undated = col("activity_date").isNull()
    return {
        "has_sold": (col("sale_rows") > 0).cast("long"),
        "undated_rows": when(is_undated, col("sale_rows")).otherwise(0),
        "undated_units": when(is_undated, col("units_sold")).otherwise(0),
        "undated_cents": when(is_undated, col("cents")).otherwise(0),
    }


def daily_demand(silver: SilverTables, scope: Sequence[str] = ()) -> DataFrame:
    """Build the Gold demand table from the Silver tables.

    Args:
        scope: Additional grouping and join keys present in all four tables, such as a shop id.
    """
    activity_df = aggregate_daily_activity(silver.sales, silver.clicks, scope)
    return build_gold_from_activity(activity_df, silver.catalog, silver.trends, scope)


def build_gold_from_activity(
    activity_df: DataFrame,
    catalog_df: DataFrame,
    trends_df: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build Gold from the complete output of :func:`aggregate_daily_activity`."""
    product_window = Window.partitionBy(*scope, "product_id")
    summary_columns = {
        name: F.sum(value).over(product_window)
        for name, value in sales_summary_aggregates().items()
    }
    return build_demand_rows(
        activity_df.withColumns(summary_columns), catalog_df, trends_df, scope
    )


def build_demand_rows(
    activity_df: DataFrame,
    catalog_df: DataFrame,
    trends_df: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build Gold rows from activity rows with per-product :func:`sales_summary_aggregates` sums."""
    is_sale_day = col("sale_rows") > 0
    is_click_day = (col("click_rows") > 0) & (
        (col("has_sold") == 0) | (col("undated_rows") > 0)
    )

    def build_candidate(condition: Column, units_col: str, cents_col: str) -> Column:
        return struct(
            condition.alias("kept"),
            col(units_col).alias("units"),
            col(cents_col).alias("sum"),
        )

    candidates = array(
        build_candidate(is_sale_day, "units_sold", "cents"),
        build_candidate(is_click_day, "undated_units", "undated_cents"),
    )
    product_days_df = (
        activity_df.filter(
            col("activity_date").isNotNull() & (is_sale_day | is_click_day)
        )
        .select(*scope, *PRODUCT_DAY_KEYS, "views", "cart_adds", inline(candidates))
        .filter("kept")
    )
    # Salt the join: a product has few daily rows but can have any number of catalogue duplicates.
    return (
        salted_join(catalog_df, product_days_df, [*scope, "product_id"])
        .join(
            select_trend_readings(trends_df, scope),
            [*scope, "category", "activity_date"],
            "left",
        )
        .select(
            *scope,
            "activity_date",
            "product_id",
            "product_name",
            "category",
            col("price").alias("unit_price"),
            col("units").alias("units_sold"),
            from_cents(col("sum")).alias("revenue"),
            "views",
            "cart_adds",
            coalesce("popularity", lit(DEFAULT_POPULARITY)).alias("popularity"),
        )
    )


def select_trend_readings(trends_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select the Silver trend columns, renamed to match the Gold schema."""
    return trends_df.select(
        *scope,
        col("associated_category").alias("category"),
        col("collection_date").alias("activity_date"),
        col("popularity_index").alias("popularity"),
    )


def sort_newest_first(gold_df: DataFrame) -> DataFrame:
    """Sort Gold for display: by date descending, then by product."""
    return gold_df.orderBy(desc("activity_date"), "product_id")
