"""Update Gold incrementally by merging deliveries instead of rebuilding history."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelfcast.functions.dates import week_start
from shelfcast.functions.measures import sum_measures
from shelfcast.functions.nulls import all_not_null
from shelfcast.gold.demand import (
    ACTIVITY_MEASURES,
    PRODUCT_DAY_KEYS,
    aggregate_daily_activity,
    build_gold_from_activity,
    build_demand_rows,
    select_trend_readings,
    sales_summary_aggregates,
    sum_activity,
)
from shelfcast.gold.storage import get_gold_table
from shelfcast.quality.gate import enforce_quality_gate
from shelfcast.silver.cleaning import SilverTables
from shelfcast.silver.products import listed_products, product_categories
from shelfcast.sources import folders
from shelfcast.sources.scratch import cached
from shelfcast.sources.tables import BatchTable

log = logging.getLogger(__name__)

_TRENDS_SCHEMA = (
    "associated_category string, collection_date date, popularity_index int"
)

# Stored activity is clustered by week and then by product hash bucket, so that Parquet
# statistics enable data skipping for both date filters and product filters.
_NUM_PRODUCT_BUCKETS = 4096


class IncrementalGold:
    """A Gold table at ``gold_path`` that always matches a full rebuild of all merged deliveries.

    Raw history is never reread, and a merge writes only the product-days that it changes
    (see ``KeyedTable``). Alongside Gold, the folder stores this state for each delivery:

    * ``activity``: aggregates per product and day, including the days excluded from Gold;
    * ``trends``: trend readings;
    * ``sellers``: products with a first or an undated sale, which affects all their days;
    * ``applied``: a commit marker, written last. Without it the delivery's other records are
      ignored, so an interrupted merge is recovered by retrying the delivery.

    The first delivery is the initial load, and nothing else may write to the table. A merge
    assumes the catalogue is unchanged; if it has changed, call :meth:`rebuild` afterwards.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.gold_path = f"{folder}/daily_demand"
        self._spark = spark
        self._markers = f"{folder}/applied"
        self._gold = get_gold_table(spark, self.gold_path)
        self._trends = BatchTable(spark, f"{folder}/trends", _TRENDS_SCHEMA)
        self._activity = BatchTable(
            spark,
            f"{folder}/activity",
            f"product_id string, activity_date date, {_counts(['group', *ACTIVITY_MEASURES])}",
        )
        self._sellers = BatchTable(
            spark,
            f"{folder}/sellers",
            f"product_id string, {_counts(sales_summary_aggregates())}",
        )

    def read(self) -> DataFrame:
        """Read the current Gold rows."""
        return self._gold.read()

    def applied(self) -> list[str]:
        """Return the ids of the deliveries merged so far."""
        return folders.list_names(self._spark, self._markers)

    def merge(self, delivery: SilverTables, delivery_id: str) -> bool:
        """Enforce the quality gate and merge a delivery. Return False if it was already merged."""
        applied_ids = self.applied()
        if delivery_id in applied_ids:
            log.info("Delivery %s is already in Gold", delivery_id)
            return False
        if not self._gold.is_new() and not folders.exists(
            self._spark, self._activity.path
        ):
            raise ValueError(
                f"{self.gold_path} was not built by merges, so none can continue it"
            )
        enforce_quality_gate(delivery.sales)

        activity_df = aggregate_daily_activity(delivery.sales, delivery.clicks).filter(
            all_not_null("product_id")
        )
        activity_df = self._activity.append(_cluster_activity(activity_df), delivery_id)
        trends_df = self._trends.append(delivery.trends, delivery_id)
        restated_products_df = self._sellers.append(
            get_newly_sold_products(activity_df, self._sellers.read(applied_ids)),
            delivery_id,
        )
        if applied_ids:
            self._restate(
                delivery.catalog,
                activity_df,
                trends_df,
                restated_products_df,
                [*applied_ids, delivery_id],
            )
        else:
            self._gold.replace(
                build_gold_from_activity(activity_df, delivery.catalog, trends_df)
            )

        folders.touch(self._spark, f"{self._markers}/{delivery_id}")
        log.info("Merged delivery %s into Gold", delivery_id)
        return True

    def compact(self) -> None:
        """Compact merged changes into the date partitions so plain Parquet readers see them."""
        self._gold.compact()

    def rebuild(self, catalog_df: DataFrame) -> None:
        """Rebuild Gold from the stored aggregates after a catalogue change or table corruption."""
        delivery_ids = self.applied()
        if not delivery_ids:
            raise ValueError(f"No delivery has been merged into {self.gold_path}")
        activity_df = sum_activity(self._activity.read(delivery_ids))
        self._gold.replace(
            build_gold_from_activity(
                activity_df, catalog_df, self._trends.read(delivery_ids)
            )
        )

    def _restate(
        self,
        catalog_df: DataFrame,
        activity_df: DataFrame,
        trends_df: DataFrame,
        restated_products_df: DataFrame,
        delivery_ids: list[str],
    ) -> None:
        """Recompute the product-days that a delivery may have changed and merge them into Gold."""
        history_df = self._activity.read(delivery_ids)
        buckets = [
            bucket
            for (bucket,) in restated_products_df.select(_product_bucket())
            .distinct()
            .collect()
        ]
        restated_history_df = history_df.filter(col("group").isin(buckets))
        affected_df = sum_activity(
            get_affected_rows(
                history_df,
                restated_history_df,
                catalog_df,
                activity_df,
                trends_df,
                restated_products_df,
            )
        )
        summary_columns = list(sales_summary_aggregates())
        sales_summary_df = (
            self._sellers.read(delivery_ids)
            .groupBy("product_id")
            .agg(*sum_measures(*summary_columns))
        )
        with cached(affected_df):
            enriched_df = affected_df.join(
                sales_summary_df, "product_id", "left"
            ).fillna(0, summary_columns)
            updates_df = build_demand_rows(
                enriched_df, catalog_df, self._trends.read(delivery_ids)
            )
            self._gold.merge(updates_df, affected_df.select(*PRODUCT_DAY_KEYS))


def get_affected_rows(
    history_df: DataFrame,
    restated_history_df: DataFrame,
    catalog_df: DataFrame,
    activity_df: DataFrame,
    trends_df: DataFrame,
    restated_products_df: DataFrame,
) -> DataFrame:
    """Return the ``history_df`` rows for the product-days that a delivery may change in Gold.

    Args:
        restated_history_df: A subset of ``history_df`` with all rows of the restated products.
        activity_df: The delivery's activity.
        trends_df: The delivery's trend readings.
        restated_products_df: Products with a first or an undated sale in the delivery.
    """
    new_readings_df = select_trend_readings(trends_df)
    affected_keys_df = activity_df.select(*PRODUCT_DAY_KEYS).union(
        product_categories(catalog_df)
        .join(new_readings_df, "category")
        .select(*PRODUCT_DAY_KEYS)
    )
    dates_df = activity_df.select("activity_date").union(
        new_readings_df.select("activity_date")
    )
    affected_dates = [day for (day,) in dates_df.distinct().collect() if day]
    affected_days_df = (
        history_df.filter(col("activity_date").isin(affected_dates))
        .join(affected_keys_df, PRODUCT_DAY_KEYS, "left_semi")
        .join(restated_products_df, "product_id", "left_anti")
    )
    dated_history_df = restated_history_df.filter(all_not_null("activity_date"))
    restated_rows_df = dated_history_df.join(
        restated_products_df, "product_id", "left_semi"
    )
    affected_df = affected_days_df.unionByName(restated_rows_df)
    return affected_df.join(listed_products(catalog_df), "product_id", "left_semi")


def summarize_product_sales(activity_df: DataFrame) -> DataFrame:
    """Sum the ``sales_summary_aggregates`` for each product with a sale in ``activity_df``."""
    sales_by_product = activity_df.filter(col("sale_rows") > 0).groupBy("product_id")
    return sales_by_product.agg(
        *(
            F.sum(value).alias(name)
            for name, value in sales_summary_aggregates().items()
        )
    )


def get_newly_sold_products(
    activity_df: DataFrame, previously_sold_df: DataFrame
) -> DataFrame:
    """Return sales summaries for products with a first or an undated sale in ``activity_df``."""
    sold_ids_df = previously_sold_df.select(col("product_id").alias("seller"))
    join_condition = (col("product_id") == col("seller")) & (col("undated_rows") == 0)
    return summarize_product_sales(activity_df).join(
        sold_ids_df, join_condition, "left_anti"
    )


def _product_bucket() -> Column:
    return pmod(xxhash64("product_id"), lit(_NUM_PRODUCT_BUCKETS))


def _cluster_activity(activity_df: DataFrame) -> DataFrame:
    cluster_keys = [week_start(col("activity_date")), col("group")]
    bucketed_df = activity_df.withColumn("group", _product_bucket())
    return bucketed_df.repartitionByRange(*cluster_keys).sortWithinPartitions(
        *cluster_keys
    )


def _counts(column_names: Iterable[str]) -> str:
    return ", ".join(f"{name} bigint" for name in column_names)
