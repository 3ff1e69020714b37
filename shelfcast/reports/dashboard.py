"""Dashboard reports: KPIs, revenue breakdowns and next week's supplier orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    count_distinct,
    explode,
    format_number,
    format_string,
    lit,
    when,
)

from shelfcast.forecasting.horizon import PRODUCT_COLUMNS
from shelfcast.functions.measures import cart_rate, percent, sum_measures
from shelfcast.functions.nulls import all_not_null

# Buyer-facing column labels for the supplier order table.
ORDER_LABELS = {
    "product_id": "Code Article",
    "product_name": "Nom du Produit",
    "category": "Catégorie",
    "unit_price": "Prix Unitaire (€)",
    "predicted_units": "Demande Totale Estimée (7j)",
    "target_stock": "Stock Cible Recommandé (Inclus Marge Sécurité)",
}


def kpi_summary(gold: DataFrame) -> DataFrame:
    """Return revenue, units, views and cart rate across Gold, as numbers and display labels."""

    def append_unit(text: Column, unit: str) -> Column:
        return concat(text, lit(f" {unit}"))

    totals = gold.agg(*sum_measures("revenue", "units_sold", "views", "cart_adds"))
    return totals.select(
        "revenue",
        "units_sold",
        "views",
        cart_rate().alias("cart_rate"),
        append_unit(format_number("revenue", 2), "€").alias("revenue_label"),
        append_unit(format_number("units_sold", 0), "pcs").alias("units_label"),
        append_unit(format_number("views", 0), "clics").alias("views_label"),
        append_unit(format_string("%.2f", cart_rate()), "%").alias("rate_label"),
    )


def revenue_by_day(gold: DataFrame) -> DataFrame:
    """Return revenue for each date in Gold, oldest first."""
    return (
        gold.groupBy("activity_date")
        .agg(*sum_measures("revenue"))
        .orderBy("activity_date")
    )


def revenue_by_category(gold: DataFrame) -> DataFrame:
    """Return revenue and revenue share per category, excluding null categories from both."""
    revenues = (
        gold.filter(all_not_null("category"))
        .groupBy("category")
        .agg(*sum_measures("revenue"))
    )
    total = revenues.agg(F.sum("revenue")).scalar()
    return revenues.withColumn("share_pct", percent(col("revenue"), total)).orderBy(
        "category"
    )


def forecast_categories(forecast: DataFrame) -> DataFrame:
    """Return the categories for the dashboard menu, with their product counts."""
    return (
        forecast.filter(all_not_null("category"))
        .groupBy("category")
        .agg(count_distinct("product_id").alias("products"))
        .orderBy("category")
    )


def filter_category(forecast: DataFrame, category: str | None) -> DataFrame:
    """Filter on an exact category match, or return all rows if ``category`` is None."""
    return (
        forecast if category is None else forecast.filter(col("category") == category)
    )


def forecast_by_day(forecast: DataFrame, category: str | None = None) -> DataFrame:
    """Sum predicted units by category and day, with daily totals under a null category.

    If ``category`` is given, other categories are omitted but still count toward the totals.
    """
    total_key = array(lit(None).cast("string"))
    row_category = col("category")
    selected = (
        row_category
        if category is None
        else when(row_category == category, row_category)
    )
    group_keys = array_union(total_key, array(selected))
    return (
        forecast.withColumn("category", explode(group_keys))
        .groupBy("category", "forecast_date")
        .agg(*sum_measures("predicted_units"))
        .orderBy("category", "forecast_date")
    )


def order_matrix(forecast: DataFrame, category: str | None = None) -> DataFrame:
    """Sum the forecast per product into the supplier order table, optionally for one category.

    Daily values are rounded before summing, and stock on hand is not subtracted. Products with
    a null name, category or price cannot be ordered and are excluded.
    """
    return (
        filter_category(forecast, category)
        .filter(all_not_null(*PRODUCT_COLUMNS))
        .groupBy(*PRODUCT_COLUMNS)
        .agg(*sum_measures("predicted_units", "target_stock"))
        .orderBy(*PRODUCT_COLUMNS)
    )


def with_order_labels(orders: DataFrame) -> DataFrame:
    """Rename the order table's columns to their display labels."""
    return orders.withColumnsRenamed(ORDER_LABELS)
