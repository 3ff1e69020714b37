"""Clickstream reports computed from a directory of raw feed tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.shop import Shop
from shelfcast.shoppers import attribution, carts, funnel, robots


def robot_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected bots: users with at least 100 page views and no cart adds in a day."""
    return robots.robot_traffic(Shop(spark, data_dir).clicks)


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session-level view-to-cart conversion rate for each product."""
    return funnel.session_funnel(Shop(spark, data_dir).clicks)


def sale_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each valid sale to the session of the last cart add in the prior five minutes."""
    shop = Shop(spark, data_dir)
    return attribution.attribute_sales(shop.sales.drop("landed_on"), shop.clicks)


def products_carted_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three carts, to be stocked together."""
    return carts.find_cart_pairs(Shop(spark, data_dir).clicks)


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of products connected by cart co-occurrence, for joint replenishment."""
    return carts.find_product_groups(Shop(spark, data_dir).clicks)
