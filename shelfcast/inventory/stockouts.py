"""Stockout detection from stock reports, and evaluation of the sales-based estimate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from shelfcast.functions.measures import sum_measures
from shelfcast.gold.demand import PRODUCT_DAY_KEYS
from shelfcast.inventory.stock import get_stock_history
from shelfcast.series.calendar import Calendar


def find_stockout_periods(calendar: Calendar, reports: DataFrame) -> DataFrame:
    """Find periods of consecutive calendar days when a product had no opening or closing stock.

    Stock is unknown, not 0, before a product's first report. Each period has its total ``views``,
    ``cart_adds`` and ``units_sold``, and is ``ongoing`` if it ends on the calendar's last day.
    """
    date_window = Window.partitionBy("product_id").orderBy("stock_on")
    is_out_of_stock = col("on_hand") == 0
    first_day = col("first_day")
    last_day = col("last_day")
    restocked_on = lead("stock_on").over(date_window)
    periods_df = (
        get_stock_history(reports)
        .withColumn(
            "turns", ~is_out_of_stock.eqNullSafe(lag(is_out_of_stock).over(date_window))
        )
        .filter("turns")
        .withColumn("first_day", greatest(date_add("stock_on", 1), calendar.span.start))
        .withColumn("last_day", least(date_sub(restocked_on, 1), calendar.span.end))
        .filter(is_out_of_stock & (first_day <= last_day))
        .join(calendar.products(), "product_id")
    )
    return (
        _explode_period_dates(periods_df)
        .join(calendar.daily, PRODUCT_DAY_KEYS, "left")
        .groupBy("product_id", "first_day", "last_day")
        .agg(
            count("*").cast("int").alias("out_days"),
            (last_day == calendar.span.end).alias("ongoing"),
            *sum_measures("views", "cart_adds", "units_sold"),
        )
    )


def evaluate_lost_sales_estimate(
    actual_periods: DataFrame, lost_sales: DataFrame
) -> DataFrame:
    """Label actual stockouts ``found`` or ``missed``, and unmatched estimates ``false_alarm``.

    An actual period matches one in ``lost_sales`` if they overlap by at least one day.

    Returns:
        ``product_id``, ``first_day``, ``last_day`` and ``outcome``.
    """
    period_keys = ["product_id", "first_day", "last_day"]
    estimated_df = lost_sales.select(
        "product_id", "stockout_start", "stockout_end"
    ).distinct()
    all_periods_df = actual_periods.select(*period_keys, lit(True).alias("real")).union(
        estimated_df.withColumn("real", lit(False))
    )
    # Periods from the same source never overlap, so a product-day that appears twice belongs to
    # both an actual and an estimated period.
    is_overlap = count("*").over(Window.partitionBy(*PRODUCT_DAY_KEYS)) > 1
    is_actual = col("real")
    is_matched = F.max("shared")
    outcome = (
        when(is_actual & is_matched, "found")
        .when(is_actual, "missed")
        .when(~is_matched, "false_alarm")
    )
    period_days_df = _explode_period_dates(all_periods_df).withColumn(
        "shared", is_overlap
    )
    outcomes_df = period_days_df.groupBy(*period_keys, "real").agg(
        outcome.alias("outcome")
    )
    return outcomes_df.filter(col("outcome").isNotNull()).drop("real")


def _explode_period_dates(periods: DataFrame) -> DataFrame:
    return periods.withColumn(
        "activity_date", explode(sequence("first_day", "last_day"))
    )
