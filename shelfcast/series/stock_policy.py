"""Backtests of the flat safety stock margin against each product's sales history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    greatest,
    lit,
    size,
    sort_array,
)

from shelfcast.functions.dates import DAYS_PER_WEEK
from shelfcast.functions.measures import safe_divide
from shelfcast.functions.stock import SAFETY_FACTOR, target_stock, whole_units
from shelfcast.series.calendar import Calendar, running_total, trailing_total
from shelfcast.series.history import BASELINE_DAYS


def margin_backtest(calendar: Calendar, factor: float = SAFETY_FACTOR) -> DataFrame:
    """Compute shortfall and excess per product when stocking the four-week mean plus a margin.

    Each day is evaluated independently; no stock carries over.
    """
    trailing_mean = trailing_total("so_far", BASELINE_DAYS) / BASELINE_DAYS
    backtest_days = (
        calendar.every_day()
        .withColumn("so_far", running_total("units_sold"))
        .withColumn("mean", trailing_mean)
        .filter(calendar.span.offset(col("activity_date")) >= BASELINE_DAYS)
    )
    demand = greatest("units_sold", lit(0))
    shortfall = demand - target_stock(whole_units(col("mean")), factor)
    return (
        backtest_days.groupBy("product_id")
        .agg(
            count("*").cast("int").alias("tested_days"),
            F.sum(demand).alias("demand_units"),
            count_if(shortfall > 0).cast("int").alias("short_days"),
            F.sum(greatest(shortfall, lit(0))).alias("short_units"),
            F.sum(greatest(-shortfall, lit(0))).alias("excess_units"),
        )
        .withColumn(
            "fill_rate", 1 - safe_divide(col("short_units"), col("demand_units"))
        )
    )


def service_level_stock(calendar: Calendar, service_pct: int = 95) -> DataFrame:
    """Compute the stock per product that covers ``service_pct`` percent of rolling 7-day windows.

    For comparison, also returns the flat-margin stock and the fraction of windows it covers.
    """
    rolling_totals = (
        calendar.every_day()
        .withColumn("so_far", running_total("units_sold"))
        .withColumn("units", trailing_total("so_far", DAYS_PER_WEEK, days_back=0))
        .filter(calendar.span.offset(col("activity_date")) >= DAYS_PER_WEEK - 1)
        .groupBy("product_id")
        .agg(
            sort_array(collect_list("units")).alias("runs"),
            F.sum("units").alias("units"),
        )
    )
    num_windows = size("runs")
    percentile_units = element_at(
        "runs", ceil(num_windows * service_pct / 100).cast("int")
    )
    # Apply the margin before dividing so floating-point error does not round up a whole number.
    flat_stock = whole_units(col("units") * SAFETY_FACTOR / num_windows)
    return rolling_totals.select(
        "product_id",
        num_windows.alias("windows"),
        (col("units") / num_windows).alias("mean_week_units"),
        greatest(percentile_units, lit(0)).alias("service_stock"),
        flat_stock.alias("flat_stock"),
        (size(F.filter("runs", lambda units: units <= flat_stock)) / num_windows).alias(
            "flat_service"
        ),
    )
