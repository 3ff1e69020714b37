"""Replenishment planning from a stored forecast, stock on hand and open orders.

Plans are computed as of the day before the first forecast date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, greatest, lag, lit, when

from shelfcast.functions.dates import DateRange
from shelfcast.functions.measures import sum_measures
from shelfcast.functions.nulls import null_to_zero
from shelfcast.inventory.purchases import get_open_orders
from shelfcast.inventory.stock import get_stock_on_hand
from shelfcast.reports.dashboard import order_matrix


def net_order_plan(
    forecast: DataFrame, reports: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute the ``order_units`` each product in the order matrix needs to reach target stock.

    ``on_hand`` is null if no warehouse has reported the product, and is then treated as 0.
    ``open_units`` includes all open orders, regardless of due date.
    """
    as_of_date = _planning_date(forecast)
    open_orders_df = (
        get_open_orders(orders, as_of_date)
        .groupBy("product_id")
        .agg(*sum_measures("open_units"))
    )
    net_requirement = col("target_stock") - null_to_zero("on_hand") - col("open_units")
    return (
        _get_stock_targets(forecast)
        .join(get_stock_on_hand(reports, as_of_date), "product_id", "left")
        .join(open_orders_df, "product_id", "left")
        .fillna(0, "open_units")
        .withColumn("order_units", greatest(net_requirement, lit(0)))
    )


def stock_projection(
    forecast: DataFrame, reports: DataFrame, orders: DataFrame
) -> DataFrame:
    """Project daily stock over the forecast horizon for each reported product in the order matrix.

    Open orders are assumed to arrive on their due date; overdue and undated ones are excluded.
    Unmet demand is reported as ``short_units`` and is not backordered. ``runout_date`` is the
    product's first date with unmet demand.
    """
    as_of_date = _planning_date(forecast)
    join_keys = ["product_id", "forecast_date"]
    demand_df = forecast.groupBy(*join_keys).agg(
        F.max("predicted_units").alias("predicted_units")
    )
    arrivals_df = get_open_orders(orders, as_of_date).toDF(*join_keys, "arriving_units")
    # Avoid a semi join: Spark would push it below the aggregates and shuffle and sort all reports.
    planned_products_df = _get_stock_targets(forecast).select("product_id")
    opening_stock_df = get_stock_on_hand(reports, as_of_date).join(
        planned_products_df, "product_id"
    )

    product_window = Window.partitionBy("product_id")
    date_window = product_window.orderBy("forecast_date")
    net_change = col("arriving_units") - col("predicted_units")
    # Cumulative lost demand equals the largest deficit in the running balance to date.
    balance = col("balance")
    cumulative_lost = col("lost")
    return (
        demand_df.join(arrivals_df, join_keys, "left")
        .fillna(0, ["predicted_units", "arriving_units"])
        .join(opening_stock_df, "product_id")
        .withColumn("balance", col("on_hand") + F.sum(net_change).over(date_window))
        .withColumn("lost", greatest(-F.min(balance).over(date_window), lit(0)))
        .select(
            *join_keys,
            "predicted_units",
            "arriving_units",
            (balance + cumulative_lost).alias("closing_units"),
            (cumulative_lost - lag(cumulative_lost, default=0).over(date_window)).alias(
                "short_units"
            ),
            F.min(when(cumulative_lost > 0, col("forecast_date")))
            .over(product_window)
            .alias("runout_date"),
        )
    )


def _planning_date(forecast: DataFrame) -> Column:
    return date_sub(DateRange.of(forecast, "forecast_date").start, 1)


def _get_stock_targets(forecast: DataFrame) -> DataFrame:
    # Rows with a duplicate catalog ID forecast the same demand, so take the max, not the sum.
    by_product = order_matrix(forecast).groupBy("product_id")
    return by_product.agg(F.max("target_stock").alias("target_stock"))
