"""Exact co-occurrence counts for frequent item pairs.

Pairs in small baskets are counted directly. Pair generation is quadratic in basket size, yet
one huge basket cannot make a pair frequent on its own. Large baskets therefore go through a
prefix filter (Chaudhuri, Ganti and Kaushik, ICDE 2006): each item defers its
``min_support - 1`` largest baskets. A frequent pair must still co-occur in a basket that neither
item deferred, so only those candidate pairs are checked against the deferred baskets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from shelfcast.functions.nulls import all_not_null
from shelfcast.operators.skew import salted_join
from shelfcast.sources.scratch import materialize

BLOCK_SIZE = 64

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose ``shared`` basket count is at least ``min_support``.

    Args:
        basket_items: Distinct, non-null ``basket`` and ``item`` rows. Scanned several times.
        block_size: Approximate number of items per block when splitting a basket. Affects
            performance only, not the result.
    """
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(sizes.filter(col("size") > block_size))
    if large_baskets.isEmpty():
        counts = _sum_pair_counts(
            _generate_pairs_within_groups(_collect_items(basket_items, "basket"))
        )
    else:
        counts = _count_with_large_baskets(
            basket_items, large_baskets, min_support, block_size
        )
    return counts.filter(col("shared") >= min_support)


def _count_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    joined = salted_join(basket_items, large_baskets, ["basket"], "left")
    small_df = joined.filter(isnull("size"))
    large_df = materialize(joined.filter(all_not_null("size")))
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    deferred = materialize(
        large_df.withColumn("rank", row_number().over(size_window))
        .filter(col("rank") < min_support)
        .groupBy("item")
        .agg(collect_list("basket").alias("aside"))
    )
    remaining = large_df.join(
        deferred.select("item", explode("aside").alias("basket")),
        ["item", "basket"],
        "left_anti",
    )
    blocks = _split_into_blocks(remaining, block_size)
    cooccurrences = (
        _generate_pairs_within_groups(_collect_items(small_df, "basket"))
        .union(_generate_pairs_within_groups(blocks))
        .union(_generate_cross_block_pairs(blocks))
    )
    candidates = materialize(_sum_pair_counts(cooccurrences))
    return _sum_pair_counts(
        candidates.union(_find_deferred_cooccurrences(candidates, deferred, large_df))
    )


def _collect_items(basket_items: DataFrame, *keys: str) -> DataFrame:
    return basket_items.groupBy(*keys).agg(
        sort_array(collect_list("item")).alias("items")
    )


def _split_into_blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    num_blocks = ceil(col("size") / block_size)
    hashed = basket_items.withColumns(
        {"blocks": num_blocks, "block": pmod(xxhash64("item"), num_blocks)}
    )
    return materialize(_collect_items(hashed, "basket", "blocks", "block"))


def _generate_pairs_within_groups(groups: DataFrame) -> DataFrame:
    exploded = groups.filter(size("items") > 1).select(
        "items", posexplode("items").alias("position", "item_a")
    )
    later_items = F.slice("items", col("position") + 2, size("items"))
    return exploded.select(
        "item_a", explode(later_items).alias("item_b"), lit(1).alias("shared")
    )


def _generate_cross_block_pairs(blocks: DataFrame) -> DataFrame:
    """Generate pairs that span two blocks of a basket, using a separate join key per block."""
    replicated_blocks = blocks.filter(col("block") > 0).select(
        "basket",
        explode(sequence(lit(0), col("block") - 1)).alias("block"),
        col("items").alias("others"),
    )
    return (
        replicated_blocks.hint("rebalance")
        .join(blocks, ["basket", "block"])
        .select(explode("items").alias("one"), "others")
        .select("one", explode("others").alias("other"))
        .select(least("one", "other"), greatest("one", "other"), lit(1))
    )


def _find_deferred_cooccurrences(
    candidates: DataFrame, deferred: DataFrame, large_df: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket that either item deferred."""
    probes = candidates
    for item_col in _PAIR_COLUMNS:
        probes = probes.join(
            deferred.toDF(item_col, f"aside_{item_col}"), item_col, "left"
        )
    baskets = array_union(
        *(coalesce(f"aside_{item_col}", array()) for item_col in _PAIR_COLUMNS)
    )
    probes = probes.select(*_PAIR_COLUMNS, explode(baskets).alias("basket"))
    for item_col in _PAIR_COLUMNS:
        basket_items = large_df.select("basket", col("item").alias(item_col))
        probes = probes.join(basket_items, ["basket", item_col], "left_semi")
    return probes.select(*_PAIR_COLUMNS, lit(1))


def _sum_pair_counts(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))
