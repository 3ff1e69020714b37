"""Demand pattern classification and price elasticity per product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    when,
)

from shelfcast.functions.measures import safe_divide, total, wide
from shelfcast.series.calendar import Calendar

# Average demand interval (ADI) and squared CV thresholds from Syntetos, Boylan and Croston (2005).
_ADI_THRESHOLD = 1.32
_CV_SQUARED_THRESHOLD = 0.49


def demand_patterns(calendar: Calendar) -> DataFrame:
    """Classify each product's demand as smooth, erratic, intermittent, lumpy or none.

    ``mean_interval`` is calendar days divided by days with demand, and ``size_variation`` is the
    squared coefficient of variation of units on those days. Exponential smoothing suits smooth
    demand; the intermittent demand forecast is a better fit for the other patterns.
    """
    units = when(col("units_sold") > 0, wide(col("units_sold")))
    demand_days = count(units)
    squared_sum = F.sum(units) * F.sum(units)
    is_intermittent = col("mean_interval") > _ADI_THRESHOLD
    is_erratic = col("size_variation") > _CV_SQUARED_THRESHOLD
    pattern = (
        when(col("demand_days") == 0, "none")
        .when(is_intermittent, when(is_erratic, "lumpy").otherwise("intermittent"))
        .otherwise(when(is_erratic, "erratic").otherwise("smooth"))
    )
    return (
        calendar.active_days()
        .groupBy("product_id")
        .agg(
            demand_days.cast("int").alias("demand_days"),
            safe_divide(lit(len(calendar.span)), demand_days).alias("mean_interval"),
            safe_divide(
                demand_days * F.sum(units * units) - squared_sum, squared_sum
            ).alias("size_variation"),
        )
        .withColumn("pattern", pattern)
    )


def price_change_effect(
    calendar: Calendar, history: DataFrame, max_days: int = 28
) -> DataFrame:
    """Compute mean daily units before and after each list price change, and the arc elasticity.

    Each period covers up to ``max_days`` calendar days of its own catalog version. ``elasticity``
    is the relative change in units divided by that in price, using the midpoint method. It is
    null if nothing sold, and unreliable for low-volume products.
    """
    version_window = Window.partitionBy("product_id").orderBy("version_no")
    start_date = greatest(
        lag("valid_from").over(version_window),
        date_sub("valid_from", max_days),
        calendar.span.start,
    )
    end_date = least(
        date_sub("valid_to", 1), date_add("valid_from", max_days - 1), calendar.span.end
    )
    # A product relisted after a delisting has no previous price to compare with.
    is_contiguous = lag("valid_to").over(version_window) == col("valid_from")
    price_changes = history.select(
        "product_id",
        col("valid_from").alias("changed_on"),
        when(is_contiguous, lag("price").over(version_window)).alias("old_price"),
        col("price").alias("new_price"),
        datediff("valid_from", start_date).alias("days_before"),
        (datediff(end_date, "valid_from") + 1).alias("days_after"),
    ).filter("old_price <> new_price AND days_before > 0 AND days_after > 0")

    offset = col("offset")
    comparison_days = price_changes.withColumn(
        "offset", explode(sequence(-col("days_before"), col("days_after") - 1))
    ).withColumn("activity_date", date_add("changed_on", offset))

    def mean_units(in_period: Column, days_column: str) -> Column:
        return total(when(in_period, col("units_sold"))) / col(days_column)

    def relative_change(old: str, new: str) -> Column:
        return safe_divide(col(new) - col(old), col(new) + col(old))

    elasticity = safe_divide(
        relative_change("units_before", "units_after"),
        relative_change("old_price", "new_price"),
    )
    return (
        comparison_days.join(calendar.daily, ["product_id", "activity_date"], "left")
        .groupBy(*price_changes.columns)
        .agg(
            mean_units(offset < 0, "days_before").alias("units_before"),
            mean_units(offset >= 0, "days_after").alias("units_after"),
        )
        .withColumn("elasticity", elasticity)
    )
