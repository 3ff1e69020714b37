"""Gold table storage: Parquet partitioned by date and sorted by product."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.functions.dates import DateRange, wall_clock_date
from shelfcast.gold.demand import GOLD_SCHEMA, PRODUCT_DAY_KEYS, daily_demand
from shelfcast.silver.cleaning import SilverTables
from shelfcast.sources.logged_tables import KeyedTable
from shelfcast.sources.tables import PartitionedTable, require_table

log = logging.getLogger(__name__)


def get_gold_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the Gold table at ``path``. Full rebuilds, backfills and merges share this layout."""
    partitioned_table = PartitionedTable(
        spark, path, GOLD_SCHEMA, "activity_date", sort_by=("product_id",)
    )
    return KeyedTable(partitioned_table, PRODUCT_DAY_KEYS)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read the Gold table. Raises ``MissingTableError`` if it has never been published."""
    require_table(spark, path)
    return get_gold_table(spark, path).read()


def publish_gold(gold_df: DataFrame, path: str) -> int:
    """Overwrite the Gold table and return its row count."""
    get_gold_table(gold_df.sparkSession, path).replace(gold_df)
    row_count = read_gold(gold_df.sparkSession, path).count()
    log.info("Published %d Gold rows at %s", row_count, path)
    return row_count


def backfill_gold(silver: SilverTables, path: str, date_range: DateRange) -> None:
    """Rebuild the partitions in ``date_range`` from Silver, leaving all others untouched.

    Only clicks within the range are aggregated. Sales are read in full, since a sale on any date
    determines whether a product's click-only days belong in Gold.
    """
    if not date_range:
        return
    clicks_df = silver.clicks.filter(
        date_range.holds(wall_clock_date("click_timestamp"))
    )
    gold_df = daily_demand(
        SilverTables(silver.catalog, silver.sales, silver.trends, clicks_df)
    )
    backfill_df = gold_df.filter(date_range.holds(col("activity_date")))
    get_gold_table(gold_df.sparkSession, path).replace_partitions(
        backfill_df, date_range.days()
    )
    log.info(
        "Backfilled Gold from %s to %s at %s", date_range.first, date_range.last, path
    )
