"""Market basket analysis: pairs and groups of products added to the same cart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_distinct, explode

from shelfcast.functions.measures import is_cart_add, safe_divide, wide
from shelfcast.functions.nulls import all_not_null
from shelfcast.operators.components import connected_components
from shelfcast.operators.frequent_pairs import find_frequent_pairs
from shelfcast.operators.skew import salted_join
from shelfcast.sources.scratch import materialize

MIN_SHARED_CARTS = 3


def find_cart_pairs(
    clicks: DataFrame, min_support: int = MIN_SHARED_CARTS
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_support`` carts.

    A cart is the set of products added in one session. ``lift`` is the ratio of observed
    co-occurrences to those expected if the products were chosen independently.
    """
    lift = safe_divide(col("observed"), col("expected"))
    return (
        _find_pairs_with_lift(clicks, min_support)
        .withColumn("lift", lift)
        .drop("observed", "expected")
    )


def find_product_groups(
    clicks: DataFrame, min_support: int = MIN_SHARED_CARTS, lift_threshold: int = 2
) -> DataFrame:
    """Find connected components of frequent pairs with lift strictly above ``lift_threshold``.

    Each group is identified by its smallest product ID. Products with no edges are excluded.
    """
    exceeds_threshold = col("observed") > col("expected") * lift_threshold
    edges = materialize(
        _find_pairs_with_lift(clicks, min_support)
        .filter(exceeds_threshold)
        .select("product_a", "product_b")
    )
    degrees = (
        edges.select(explode(array(*edges.columns)).alias("node"))
        .groupBy("node")
        .count()
    )
    return (
        connected_components(edges)
        .join(degrees, "node")
        .toDF("product_id", "group_id", "group_size", "links")
    )


def _find_pairs_with_lift(clicks: DataFrame, min_support: int) -> DataFrame:
    """Return the frequent pairs, with lift as the exact fraction ``observed`` / ``expected``."""
    basket_items = materialize(
        clicks.filter(is_cart_add() & all_not_null("session_id", "product_id"))
        .select(col("session_id").alias("basket"), col("product_id").alias("item"))
        .distinct()
    )
    total_carts = basket_items.agg(count_distinct("basket")).scalar()
    # Materialize the counts so AQE can split join partitions skewed by best-selling products.
    item_counts = materialize(basket_items.groupBy("item").count())
    # Prune the long tail before pairing: an item below minimum support cannot be in a frequent pair.
    frequent_items = item_counts.filter(col("count") >= min_support).select("item")
    return (
        find_frequent_pairs(
            salted_join(basket_items, frequent_items, ["item"]), min_support
        )
        .toDF("product_a", "product_b", "shared_carts")
        .join(item_counts.toDF("product_a", "carts_a"), "product_a")
        .join(item_counts.toDF("product_b", "carts_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "shared_carts",
            "carts_a",
            "carts_b",
            (wide(col("shared_carts")) * total_carts).alias("observed"),
            (wide(col("carts_a")) * col("carts_b")).alias("expected"),
        )
    )
