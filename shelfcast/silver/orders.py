"""Deduplication of sales by order ID, so resent or corrected sales are not double-counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.silver.cleaning import SALES_SCHEMA
from shelfcast.sources.logged_tables import UpsertTable
from shelfcast.sources.tables import BatchTable, PartitionedTable

_SCHEMA = f"{SALES_SCHEMA}, landed_on date"
_PRECEDENCE = ("landed_on", "amount", "quantity", "sale_date", "product_id")


class OrderTable:
    """Stores the latest row per order by ``landed_on``, breaking ties by the highest amount.

    Each delivery appends only its own deduplicated rows. The table is partitioned by the latest
    row's ``landed_on``, so compaction rewrites only the partitions containing a corrected order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        base_table = PartitionedTable(
            spark, f"{folder}/orders", _SCHEMA, "landed_on", ("order_id",)
        )
        self._orders = UpsertTable(base_table, "order_id", _PRECEDENCE)
        self._without_id = BatchTable(
            spark, f"{folder}/sales_without_order_id", _SCHEMA
        )

    def merge(self, sales: DataFrame, delivery_id: str) -> None:
        """Upsert a delivery of valid sales. This operation is idempotent."""
        has_id = col("order_id").isNotNull()
        self._without_id.append(sales.filter(~has_id), delivery_id)
        self._orders.merge(sales.filter(has_id))

    def read(self) -> DataFrame:
        """Return the current row for each order."""
        return self._orders.read()

    def set_aside(self) -> DataFrame:
        """Return the sales quarantined because they have no order ID to merge on."""
        return self._without_id.read()
