"""Gold and its daily aggregates, computed from a directory of raw feed tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import DateRange
from shelfcast.gold import demand
from shelfcast.gold.incremental import IncrementalGold
from shelfcast.gold.restatements import compute_restatements
from shelfcast.gold.storage import (
    backfill_gold,
    get_gold_table,
    publish_gold,
    read_gold,
)
from shelfcast.quality.lateness import drop_late_rows
from shelfcast.shop import Shop
from shelfcast.silver.deliveries import build_load_filters
from shelfcast.sources.scratch import create_scratch_folder


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per day and product, including products not in the catalogue."""
    return demand.aggregate_daily_sales(Shop(spark, data_dir).sales)


def daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views and cart adds per day and product, including days without a sale."""
    return demand.daily_clicks(Shop(spark, data_dir).clicks)


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold as Parquet and read it back, sorted by date descending."""
    path = f"{create_scratch_folder(spark, 'gold')}/daily_demand"
    publish_gold(Shop(spark, data_dir).gold, path)
    return demand.sort_newest_first(read_gold(spark, path))


def incremental_gold(
    spark: SparkSession, data_dir: str, num_nights: int = 3
) -> DataFrame:
    """Build Gold from an initial load, then merge the latest nightly deliveries in order.

    The last delivery is replayed to simulate a restart.
    """
    shop = Shop(spark, data_dir)
    gold = IncrementalGold(spark, create_scratch_folder(spark, "gold"))
    loads = list(build_load_filters(shop.nights, num_nights).items())
    for delivery_id, load_filter in [*loads, loads[-1]]:
        gold.merge(shop.silver.delivered(load_filter), delivery_id)
    return gold.read()


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold product-days that the latest delivery added, removed or changed."""
    shop = Shop(spark, data_dir)
    return compute_restatements(
        shop.silver, build_load_filters(shop.nights, 1)["history"]
    )


def gold_backfill(spark: SparkSession, data_dir: str, num_days: int = 14) -> DataFrame:
    """Build Gold from on-time rows, then backfill the latest days to include late-arriving data."""
    shop = Shop(spark, data_dir)
    table = get_gold_table(
        spark, f"{create_scratch_folder(spark, 'gold')}/daily_demand"
    )
    table.replace(demand.daily_demand(drop_late_rows(shop.silver)))
    backfill_range = DateRange.of(shop.sales, "sale_date").ending(num_days)
    backfill_gold(
        replace(shop.silver, clicks=shop.clicks_during(backfill_range)),
        table.path,
        backfill_range,
    )
    return table.read()
