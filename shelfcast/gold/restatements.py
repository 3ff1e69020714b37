"""Compute the changes that a delivery made to Gold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from shelfcast.functions.measures import money_total
from shelfcast.gold.demand import (
    aggregate_daily_activity,
    build_demand_rows,
    sales_summary_aggregates,
    sum_activity,
)
from shelfcast.gold.incremental import (
    get_affected_rows,
    get_newly_sold_products,
    summarize_product_sales,
)
from shelfcast.silver.cleaning import SilverTables
from shelfcast.sources.scratch import materialize

_DELTA_MEASURES = {
    "units_delta": "units_sold",
    "revenue_delta": "revenue",
    "views_delta": "views",
    "cart_adds_delta": "cart_adds",
    "popularity_delta": "popularity",
}


def compare_gold(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return deltas (new minus old) for each day and product whose row count or sums differ.

    ``change_type`` is ``added``, ``removed`` or ``changed``.
    """
    sign = col("sign")
    signed_df = old_df.withColumn("sign", lit(-1)).unionByName(
        new_df.withColumn("sign", lit(1))
    )
    change_type = (
        when(F.min(sign) == 1, "added")
        .when(F.max(sign) == -1, "removed")
        .otherwise("changed")
    )
    deltas_df = signed_df.groupBy("activity_date", "product_id").agg(
        change_type.alias("change_type"),
        F.sum(sign).alias("rows_delta"),
        *(
            (money_total if measure == "revenue" else F.sum)(sign * col(measure)).alias(
                name
            )
            for name, measure in _DELTA_MEASURES.items()
        ),
    )
    return deltas_df.filter(
        greatest(*(col(name) != 0 for name in ("rows_delta", *_DELTA_MEASURES)))
    )


def compute_restatements(silver: SilverTables, history_filter: Column) -> DataFrame:
    """Compare Gold built from all rows with Gold from nightly rows matching ``history_filter``.

    Sales and clicks are read once. Both versions are then built from the same daily aggregates,
    and only for the product-days that the new rows may have changed.
    """
    sales_df, clicks_df = (
        df.withColumn("known", history_filter) for df in (silver.sales, silver.clicks)
    )
    activity_df = materialize(
        aggregate_daily_activity(sales_df, clicks_df, scope=["known"])
    )
    old_activity_df = activity_df.filter("known")
    new_activity_df = activity_df.filter("NOT known")
    restated_products_df = get_newly_sold_products(
        new_activity_df, summarize_product_sales(old_activity_df)
    )
    new_trends_df = silver.trends.filter(~history_filter)
    affected_df = get_affected_rows(
        activity_df,
        activity_df,
        silver.catalog,
        new_activity_df,
        new_trends_df,
        restated_products_df,
    )
    affected_df = materialize(affected_df)

    def build_gold(
        product_days_df: DataFrame, history_df: DataFrame, trends_df: DataFrame
    ) -> DataFrame:
        enriched_df = product_days_df.join(
            summarize_product_sales(history_df), "product_id", "left"
        )
        return build_demand_rows(
            enriched_df.fillna(0, list(sales_summary_aggregates())),
            silver.catalog,
            trends_df,
        )

    old_gold_df = build_gold(
        affected_df.filter("known"),
        old_activity_df,
        silver.trends.filter(history_filter),
    )
    return compare_gold(
        old_gold_df, build_gold(sum_activity(affected_df), activity_df, silver.trends)
    )
