"""Data quality reports computed from a directory of raw feed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.quality import gate, integrity, lateness, presence, prices, profiling
from shelfcast.shop import Shop
from shelfcast.silver.products import catalog_history
from shelfcast.sources.feeds import SALES, read_landing_files


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate counts and result for sales before and after cleaning."""
    shop = Shop(spark, data_dir)
    raw = gate.build_gate_report(gate.with_typed_amount(shop.raw(SALES)))
    silver = gate.build_gate_report(shop.sales)
    return raw.select(lit("raw").alias("stage"), "*").union(
        silver.select(lit("silver"), "*")
    )


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each feed file in each drop, and whether the drop is complete."""
    return presence.audit_drops(read_landing_files(spark, data_dir))


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and distinct counts, max length and mode for each raw column."""
    return profiling.profile_feeds(Shop(spark, data_dir).raw)


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate catalog IDs, order IDs and trend dates, which inflate Gold."""
    shop = Shop(spark, data_dir)
    return integrity.repeated_keys(shop.catalog, shop.sales, shop.trends)


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product IDs in sales or clicks that are missing from the catalog, and thus from Gold."""
    shop = Shop(spark, data_dir)
    return integrity.unknown_products(shop.catalog, shop.sales, shop.clicks)


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue and views per product between Silver and Gold."""
    return integrity.reconcile_gold(Shop(spark, data_dir).silver)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per feed, to size the nightly run's lookback window."""
    return lateness.late_arrivals(Shop(spark, data_dir).silver)


def sales_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose amount differs from quantity times the list price on the sale date."""
    shop = Shop(spark, data_dir)
    history = catalog_history(shop.catalog, shop.catalog_updates)
    return prices.find_price_mismatches(shop.sales.drop("landed_on"), history)
