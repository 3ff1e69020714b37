"""Integrity reports on rows that the Gold join silently duplicates or drops."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, translate, trim, when

from shelfcast.functions.measures import from_cents, to_cents, sum_measures
from shelfcast.functions.nulls import all_not_null
from shelfcast.gold.demand import aggregate_daily_activity, build_gold_from_activity
from shelfcast.silver.cleaning import SilverTables
from shelfcast.silver.products import listed_products
from shelfcast.sources.scratch import materialize


def repeated_keys(catalog: DataFrame, sales: DataFrame, trends: DataFrame) -> DataFrame:
    """Find duplicate product ids, order ids and (category, day) keys.

    ``copies`` is the row count per key and ``versions`` is the distinct row count.
    """
    null_date = lit(None).cast("date")
    return (
        _find_duplicate_keys(catalog, "catalog", "product_id", None)
        .unionByName(_find_duplicate_keys(sales, "sales", "order_id", None))
        .withColumn("key_day", null_date)
        .unionByName(
            _find_duplicate_keys(
                trends, "trends", "associated_category", "collection_date"
            )
        )
        .select("feed", "key_text", "key_day", "copies", "versions")
    )


def _find_duplicate_keys(
    df: DataFrame, feed: str, text_col: str, date_col: str | None
) -> DataFrame:
    key_aliases = {text_col: "key_text"} | ({date_col: "key_day"} if date_col else {})
    keyed = (
        df.drop("landed_on")
        .filter(all_not_null(*key_aliases))
        .withColumnsRenamed(key_aliases)
    )
    return (
        keyed.groupBy(*keyed.columns)
        .count()
        .groupBy(*key_aliases.values())
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
        .filter(col("copies") > 1)
        .withColumn("feed", lit(feed))
    )


def unknown_products(
    catalog: DataFrame, sales: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Find product ids that have sales or clicks but are missing from the catalogue.

    ``likely_id`` is a catalogue id that differs only in leading or trailing spaces or ASCII case.
    """
    product_activity = (
        aggregate_daily_activity(sales, clicks)
        .filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            from_cents(F.sum("cents")).alias("revenue"),
            F.sum("click_rows").alias("click_rows"),
            F.min("activity_date").alias("first_day"),
            F.max("activity_date").alias("last_day"),
        )
    )
    known_products = listed_products(catalog)
    suggestions = known_products.groupBy(_normalize_id()).agg(
        F.min("product_id").alias("likely_id")
    )
    # Avoid an anti join: the optimizer may push it below the aggregation and shuffle every click.
    return (
        product_activity.join(
            known_products.withColumn("listed", lit(True)), "product_id", "left"
        )
        .filter(isnull("listed"))
        .select(*product_activity.columns, _normalize_id())
        .join(suggestions, "loose_id", "left")
        .drop("loose_id")
    )


def _normalize_id() -> Column:
    trimmed = trim("product_id")
    return translate(trimmed, string.ascii_lowercase, string.ascii_uppercase).alias(
        "loose_id"
    )


def reconcile_gold(silver: SilverTables) -> DataFrame:
    """Compare Silver and Gold revenue and views per product, flagging matches as ``balanced``.

    Common causes of a mismatch are reported in separate columns: the catalogue row count,
    undated revenue, and views on days without a sale.
    """
    activity = materialize(aggregate_daily_activity(silver.sales, silver.clicks))
    has_date = col("activity_date").isNotNull()
    silver_metrics = activity.select(
        "product_id",
        lit(1).alias("active_days"),
        col("cents").alias("silver_cents"),
        when(~has_date, col("cents")).alias("undated_cents"),
        col("views").alias("silver_views"),
        when(has_date & (col("sale_rows") == 0), col("views")).alias(
            "unsold_day_views"
        ),
    )
    gold_metrics = build_gold_from_activity(
        activity, silver.catalog, silver.trends
    ).select(
        "product_id",
        to_cents(col("revenue")).alias("gold_cents"),
        col("views").alias("gold_views"),
    )
    catalog_metrics = silver.catalog.filter(all_not_null("product_id")).select(
        "product_id", lit(1).alias("catalog_rows")
    )
    metrics = silver_metrics.unionByName(
        gold_metrics, allowMissingColumns=True
    ).unionByName(catalog_metrics, allowMissingColumns=True)
    totals = metrics.groupBy("product_id").agg(*sum_measures(*metrics.columns[1:]))
    is_balanced = (col("gold_cents") == col("silver_cents")) & (
        col("gold_views") == col("silver_views")
    )
    return totals.filter(col("active_days") > 0).select(
        "product_id",
        "catalog_rows",
        *(
            from_cents(col(f"{prefix}_cents")).alias(f"{prefix}_revenue")
            for prefix in ("silver", "undated", "gold")
        ),
        "silver_views",
        "unsold_day_views",
        "gold_views",
        is_balanced.alias("balanced"),
    )
