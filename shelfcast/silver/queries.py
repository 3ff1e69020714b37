"""Silver-layer queries over a directory of raw feed tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.shop import Shop
from shelfcast.silver import cleaning, landing, products
from shelfcast.silver.deliveries import get_delivery_dates, build_load_filters
from shelfcast.silver.orders import OrderTable
from shelfcast.sources.feeds import SALES, read_landing_files
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import replace_table


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product catalog with normalized names and typed prices."""
    return Shop(spark, data_dir).catalog


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed sales records with a positive amount."""
    return Shop(spark, data_dir).sales.drop("landed_on")


def clean_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return popularity records with dates parsed from mixed formats."""
    return Shop(spark, data_dir).trends.drop("landed_on")


def clean_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clickstream events with parsed timestamps."""
    return Shop(spark, data_dir).clicks.drop("landed_on")


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of sales rejected by cleaning, with reasons."""
    rejected_df = cleaning.get_rejected_sales(Shop(spark, data_dir).raw(SALES))
    return replace_table(
        rejected_df, f"{create_scratch_folder(spark, 'quarantine')}/sales"
    )


def feed_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and any failure reason for each landing file."""
    return landing.validate_files(read_landing_files(spark, data_dir)).drop("values")


def sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sales deliveries into a table and return the current row for each order.

    The last delivery is merged twice to simulate a replay after a restart.
    """
    shop = Shop(spark, data_dir)
    order_table = OrderTable(spark, create_scratch_folder(spark, "orders"))
    loads = list(build_load_filters(get_delivery_dates(shop.raw(SALES)), 1).items())
    for load_name, load_filter in [*loads, loads[-1]]:
        order_table.merge(shop.sales.filter(load_filter), load_name)
    return order_table.read()


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered catalog updates into a table and return the current catalog."""
    shop = Shop(spark, data_dir)
    catalog_table = products.CatalogTable(
        spark, f"{create_scratch_folder(spark, 'catalog')}/current"
    )
    catalog_table.load(shop.catalog)
    for load_filter in build_load_filters(
        get_delivery_dates(shop.catalog_updates), 1
    ).values():
        catalog_table.merge(shop.catalog_updates.filter(load_filter))
    return catalog_table.read()


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all product versions with their validity periods (SCD Type 2)."""
    shop = Shop(spark, data_dir)
    history_df = products.catalog_history(shop.catalog, shop.catalog_updates)
    return replace_table(
        history_df, f"{create_scratch_folder(spark, 'catalog')}/history"
    )
