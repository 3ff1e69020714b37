"""Stock levels derived from warehouse stock reports.

Failed counts (null ``on_hand``) are ignored. If a day has several reports, the latest to arrive
is used. Every function here aggregates the reports per warehouse before any further processing.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lag, lit, max_by, unix_date

from shelfcast.functions.nulls import all_not_null, null_to_zero
from shelfcast.operators.layout import estimate_partition_count

_PRODUCT_WAREHOUSE_KEYS = ["product_id", "warehouse_id"]


def get_daily_stock_levels(reports: DataFrame) -> DataFrame:
    """Return ``on_hand`` per product, warehouse and ``stock_on``, partitioned by product.

    Negative quantities are preserved.
    """
    latest_on_hand = max_by("on_hand", "report_id").cast("long").alias("on_hand")
    num_partitions = estimate_partition_count(reports.sparkSession, reports.count())
    # Repartition first: map-side aggregation would hold a task's entire input in memory unless
    # days have duplicate reports.
    repartitioned_df = _filter_valid_reports(reports).repartition(
        num_partitions, *_PRODUCT_WAREHOUSE_KEYS, "stock_on"
    )
    return (
        repartitioned_df.groupBy(*_PRODUCT_WAREHOUSE_KEYS, "stock_on")
        .agg(latest_on_hand)
        .repartition(num_partitions, "product_id")
    )


def get_stock_on_hand(reports: DataFrame, as_of_date: Column) -> DataFrame:
    """Sum each reported product's ``on_hand`` across warehouses at the end of ``as_of_date``.

    A warehouse's latest quantity is carried forward indefinitely, and is treated as 0 if negative.
    """
    latest_on_hand = max_by("on_hand", _recency_key()).alias("on_hand")
    warehouse_stock_df = (
        _filter_valid_reports(reports)
        .filter(col("stock_on") <= as_of_date)
        .groupBy(*_PRODUCT_WAREHOUSE_KEYS)
        .agg(latest_on_hand)
    )
    return warehouse_stock_df.groupBy("product_id").agg(
        F.sum(_available_stock()).alias("on_hand")
    )


def get_stock_history(reports: DataFrame) -> DataFrame:
    """Return the :func:`get_stock_on_hand` total for every reported product and ``stock_on``."""
    previous_stock = lag(_available_stock()).over(
        Window.partitionBy(*_PRODUCT_WAREHOUSE_KEYS).orderBy("stock_on")
    )
    date_window = Window.partitionBy("product_id").orderBy("stock_on")
    return (
        get_daily_stock_levels(reports)
        .withColumn("change", _available_stock() - null_to_zero(previous_stock))
        .groupBy("product_id", "stock_on")
        .agg(F.sum(F.sum("change")).over(date_window).alias("on_hand"))
    )


def _filter_valid_reports(reports: DataFrame) -> DataFrame:
    return reports.filter(all_not_null("product_id", "on_hand"))


def _recency_key() -> Column:
    """Build a numeric sort key that orders reports by date, then report ID, then quantity.

    Spark can use hash aggregation for a numeric key, whereas a struct key makes it sort all of a
    task's rows. The key reserves 20 digits for the report ID and 10 for the quantity.
    """

    def shift_digits(value: Column, default: int, digits: int) -> Column:
        return coalesce(value, lit(Decimal(default))) * lit(Decimal(10**digits))

    date_component = shift_digits(unix_date("stock_on"), -(10**7), 30)
    return (
        date_component + shift_digits(col("report_id"), -(10**19), 10) + col("on_hand")
    )


def _available_stock() -> Column:
    return greatest("on_hand", lit(0))
