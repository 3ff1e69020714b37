"""Inventory audits that compare reported stock with receipts: reconciliation and aging."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    desc_nulls_last,
    expr,
    inline,
    lag,
    least,
    lit,
    max_by,
    size,
    struct,
)

from shelfcast.functions.dates import DateRange
from shelfcast.functions.measures import MONEY_TOTAL_TYPE
from shelfcast.functions.nulls import all_not_null, null_to_zero
from shelfcast.inventory.purchases import aggregate_daily_receipts
from shelfcast.inventory.stock import get_daily_stock_levels, get_stock_on_hand
from shelfcast.operators.layout import estimate_partition_count
from shelfcast.series.calendar import Calendar


def stock_reconciliation(
    calendar: Calendar, reports: DataFrame, orders: DataFrame
) -> DataFrame:
    """Find stock changes between consecutive full counts that receipts and sales do not explain.

    A full count is a calendar day with a stock level from every warehouse that ever reports the
    product. ``unexplained_units`` is negative for a loss.
    """
    product_window = Window.partitionBy("product_id")
    warehouse_count = size(collect_set("warehouse_id").over(product_window))
    full_counts_df = (
        get_daily_stock_levels(reports)
        .withColumn("warehouses", warehouse_count)
        .filter(calendar.span.holds(col("stock_on")))
        .groupBy("product_id", "stock_on", "warehouses")
        .agg(F.sum("on_hand").alias("closing_units"), count("*").alias("figures"))
        .filter("figures = warehouses")
        .drop("figures", "warehouses")
    )
    receipts_df = aggregate_daily_receipts(orders).selectExpr(
        "product_id", "received_on stock_on", "net_units"
    )
    sales_df = calendar.daily.selectExpr(
        "product_id", "activity_date stock_on", "units_sold"
    )
    row_count = reports.count() + orders.count() + sales_df.count()
    events_df = full_counts_df.unionByName(receipts_df, True).unionByName(
        sales_df, True
    )
    events_df = events_df.repartition(
        estimate_partition_count(reports.sparkSession, row_count), "product_id"
    )

    # The default window frame includes all events of the current day.
    date_window = product_window.orderBy("stock_on")
    running_totals = {
        name: null_to_zero(F.sum(name).over(date_window))
        for name in ("net_units", "units_sold")
    }
    snapshots_df = events_df.withColumns(running_totals).filter(
        all_not_null("closing_units")
    )
    deltas_df = snapshots_df.select(
        "product_id",
        "stock_on",
        lag("stock_on").over(date_window).alias("previous_on"),
        lag("closing_units").over(date_window).alias("opening_units"),
        (col("net_units") - lag("net_units").over(date_window)).alias("received_units"),
        (col("units_sold") - lag("units_sold").over(date_window)).alias("units_sold"),
        "closing_units",
    )
    unexplained_units = expr(
        "closing_units - opening_units - received_units + units_sold"
    )
    return (
        deltas_df.withColumn("unexplained_units", unexplained_units)
        .filter("unexplained_units <> 0")
        .join(calendar.products(), "product_id")
    )


def compute_stock_aging(
    catalog_versions: DataFrame, reports: DataFrame, orders: DataFrame
) -> DataFrame:
    """Break down stock as of the latest report date by receipt date, valued at list price.

    Assumes FIFO, so the stock on hand comes from the most recent receipts. Units that no receipt
    accounts for have a null ``received_on``.

    Args:
        catalog_versions: Output of ``catalog_history``. A product's latest version sets its price.
    """
    as_of_date = DateRange.of(reports, "stock_on").end
    prices_df = catalog_versions.groupBy("product_id").agg(
        max_by("price", "version_no").alias("price")
    )
    lot = struct("received_on", col("arrived_units").alias("lot"))
    lots_df = (
        aggregate_daily_receipts(orders)
        .filter((col("received_on") <= as_of_date) & (col("arrived_units") > 0))
        .groupBy("product_id")
        .agg(collect_list(lot).alias("lots"))
    )
    undated_lot = struct(
        lit(None).cast("date").alias("received_on"), col("on_hand").alias("lot")
    )
    newest_first_window = Window.partitionBy("product_id").orderBy(
        desc_nulls_last("received_on")
    )
    unallocated_units = col("on_hand") - (
        F.sum("lot").over(newest_first_window) - col("lot")
    )
    return (
        get_stock_on_hand(reports, as_of_date)
        .join(prices_df, "product_id")
        .join(lots_df, "product_id", "left")
        .withColumn("lots", array_append(coalesce("lots", array()), undated_lot))
        .select("product_id", "on_hand", "price", inline("lots"))
        .withColumn("units", least("lot", unallocated_units))
        .filter(col("units") > 0)
        .select(
            "product_id",
            "received_on",
            datediff(as_of_date, "received_on").alias("age_days"),
            "units",
            (col("units") * col("price")).cast(MONEY_TOTAL_TYPE).alias("list_value"),
        )
    )
