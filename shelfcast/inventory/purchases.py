"""Supplier order metrics: receipts, open orders and on-time delivery."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from shelfcast.functions.measures import safe_divide, total
from shelfcast.functions.nulls import all_not_null, null_to_zero


def get_open_orders(orders: DataFrame, as_of_date: Column) -> DataFrame:
    """Return ``open_units`` per product and ``due_on`` at the end of ``as_of_date``.

    Cancelled orders are excluded, and an overdelivery on one order does not offset another.
    """
    receipts_to_date = F.filter(
        _valid_receipts(), lambda receipt: receipt["received_on"] <= as_of_date
    )
    received_units = aggregate(
        receipts_to_date["units"], lit(0).cast("long"), lambda acc, x: acc + x
    )
    open_units = null_to_zero("ordered_units") - null_to_zero(received_units)
    return (
        orders.filter(
            all_not_null("product_id")
            & (col("ordered_on") <= as_of_date)
            & _is_not_cancelled()
        )
        .select(
            "purchase_id", "product_id", _due_date(), open_units.alias("open_units")
        )
        .filter(col("open_units") > 0)
        .distinct()
        .groupBy("product_id", "due_on")
        .agg(F.sum("open_units").alias("open_units"))
    )


def aggregate_daily_receipts(orders: DataFrame) -> DataFrame:
    """Sum ``arrived_units`` and ``net_units`` (net of returns) per product and ``received_on``.

    Includes receipts for orders that were later cancelled.
    """
    exploded_df = orders.filter(all_not_null("product_id")).select(
        "purchase_id",
        "product_id",
        posexplode(_valid_receipts()).alias("place", "receipt"),
    )
    deduplicated_df = exploded_df.select(
        "purchase_id", "place", "product_id", "receipt.*"
    ).distinct()
    return deduplicated_df.groupBy("product_id", "received_on").agg(
        F.sum(greatest("units", lit(0))).alias("arrived_units"),
        F.sum("units").alias("net_units"),
    )


def compute_supplier_reliability(orders: DataFrame) -> DataFrame:
    """Compute completion, on-time and lead time metrics for each supplier's due orders.

    An order is due if its due date is on or before the latest order or receipt date in the table.
    It is completed on the first day that ends with all its units received, regardless of later
    returns. ``median_days`` and ``p90_days`` are observed lead times, not interpolated values.
    """
    last_activity_date = greatest("ordered_on", array_max("receipts.received_on"))
    as_of_date = orders.agg(F.max(last_activity_date)).scalar()
    order_count = col("count")
    actual_lead_days = col("wait")
    histogram_df = (
        orders.filter(
            _is_not_cancelled()
            & (col("ordered_units") > 0)
            & (_due_date() <= as_of_date)
        )
        .withColumn("wait", datediff(_completion_date(), "ordered_on"))
        .select("purchase_id", "supplier_id", "lead_days", "wait")
        .distinct()
        # Aggregating to a histogram reduces even the largest supplier to a few hundred rows.
        .groupBy("supplier_id", "lead_days", "wait")
        .count()
    )
    completed_count = when(actual_lead_days.isNotNull(), order_count)
    supplier_window = Window.partitionBy("supplier_id")
    cumulative_df = histogram_df.withColumns(
        {
            "no_slower": F.sum(completed_count).over(supplier_window.orderBy("wait")),
            "completed": F.sum(completed_count).over(supplier_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(100 * col("no_slower") >= percent * col("completed"), actual_lead_days)
        )

    on_time_count = total(when(actual_lead_days <= col("lead_days"), order_count))
    return cumulative_df.groupBy("supplier_id").agg(
        F.sum(order_count).alias("due_orders"),
        total(completed_count).alias("completed_orders"),
        on_time_count.alias("on_time_orders"),
        safe_divide(on_time_count, F.sum(order_count)).alias("on_time_share"),
        safe_divide(F.sum(order_count * col("lead_days")), F.sum(order_count)).alias(
            "mean_promised_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def _is_not_cancelled() -> Column:
    return ~col("cancelled").eqNullSafe(True)


def _due_date() -> Column:
    return date_add("ordered_on", "lead_days").alias("due_on")


def _valid_receipts() -> Column:
    """Return an order's receipts with non-null ``received_on`` and ``units``."""
    return F.filter(
        "receipts", lambda r: r["received_on"].isNotNull() & r["units"].isNotNull()
    )


def _completion_date() -> Column:
    # Returns sort first within a day, so the running total cannot reach the ordered quantity
    # and then drop below it on the same day.
    def add_receipt(acc: Column, receipt: Column) -> Column:
        received_units = acc["units"] + receipt["units"]
        completed_on = when(
            received_units >= col("ordered_units"), receipt["received_on"]
        )
        return struct(
            received_units.alias("units"),
            coalesce(acc["day"], completed_on).alias("day"),
        )

    initial_state = struct(lit(0), lit(None)).cast("struct<units: long, day: date>")
    return aggregate(sort_array(_valid_receipts()), initial_state, add_receipt)["day"]
