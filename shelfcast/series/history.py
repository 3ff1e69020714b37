"""Lag features and spike detection based on each product's daily history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, sqrt, stddev_samp, unix_date, when

from shelfcast.functions.dates import DAYS_PER_WEEK
from shelfcast.functions.measures import safe_divide, wide
from shelfcast.functions.nulls import null_to_zero
from shelfcast.series.calendar import Calendar, by_day, running_total, trailing_total

BASELINE_DAYS = 28


def build_lag_features(calendar: Calendar) -> DataFrame:
    """Build lag and rolling features per product and day, using only prior days.

    A feature is null unless its full lookback window lies within the calendar.
    """
    units = col("units_sold")
    day = col("activity_date")
    history_window = by_day().rowsBetween(Window.unboundedPreceding, -1)
    daily = calendar.every_day().withColumns(
        {
            "units_so_far": running_total("units_sold"),
            "views_so_far": running_total("views"),
            "carts_so_far": running_total("cart_adds"),
            "stddev": stddev_samp(units).over(by_day().rowsBetween(-BASELINE_DAYS, -1)),
            "last_sale": F.max(when(units > 0, day)).over(history_window),
        }
    )

    def mask_warmup(warmup_days: int, feature: Column) -> Column:
        return when(calendar.span.offset(day) >= warmup_days, feature)

    mean = trailing_total("units_so_far", BASELINE_DAYS) / BASELINE_DAYS
    return daily.select(
        "product_id",
        day,
        units,
        lag(units, 1).over(by_day()).alias("units_lag_1"),
        lag(units, DAYS_PER_WEEK).over(by_day()).alias("units_lag_7"),
        mask_warmup(BASELINE_DAYS, mean).alias("units_mean_28"),
        mask_warmup(BASELINE_DAYS, col("stddev")).alias("units_stddev_28"),
        mask_warmup(DAYS_PER_WEEK, trailing_total("views_so_far", DAYS_PER_WEEK)).alias(
            "views_7"
        ),
        mask_warmup(DAYS_PER_WEEK, trailing_total("carts_so_far", DAYS_PER_WEEK)).alias(
            "cart_adds_7"
        ),
        datediff(day, "last_sale").alias("days_since_sale"),
    )


def detect_demand_spikes(
    calendar: Calendar, min_units: int = 5, z_threshold: int = 3
) -> DataFrame:
    """Find product-days with at least ``min_units`` sold and a z-score above ``z_threshold``.

    The baseline is the previous four weeks. Inactive days add nothing to its sum or sum of
    squares, so they are never generated. The comparison uses integer arithmetic and is exact.
    """
    if min_units < 1:
        raise ValueError("min_units must be at least 1")
    n = BASELINE_DAYS
    units = col("units_sold")
    day = col("activity_date")
    prior_window = (
        Window.partitionBy("product_id").orderBy(unix_date(day)).rangeBetween(-n, -1)
    )
    daily = calendar.active_days().withColumns(
        {
            "sum": null_to_zero(F.sum(units).over(prior_window)),
            "squares": null_to_zero(F.sum(wide(units) * units).over(prior_window)),
        }
    )
    # The deviation from the mean is scaled by n, and the variance by n * (n - 1).
    scaled_dev = wide(units) * n - col("sum")
    scaled_var = col("squares") * n - wide(col("sum")) * col("sum")
    is_spike = (scaled_dev > 0) & (
        scaled_dev * scaled_dev * (n - 1) > scaled_var * (z_threshold**2 * n)
    )
    stddev = sqrt(scaled_var.cast("double") / (n * (n - 1)))
    return daily.filter(
        (units >= min_units) & (calendar.span.offset(day) >= n) & is_spike
    ).select(
        "product_id",
        day,
        units,
        (col("sum") / n).alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        safe_divide(scaled_dev, stddev * n).alias("z_score"),
    )
