"""Estimation of sales lost to stock-outs.

Stock-outs are inferred without inventory data, as runs of days on which a product still had
views but no sales for longer than chance explains. Uncorrected, these days look like falling
demand and reduce the next order, which makes another stock-out more likely.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    greatest,
    inline,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from shelfcast.functions.measures import (
    MONEY_TOTAL_TYPE,
    safe_divide,
    total,
    sum_measures,
)
from shelfcast.functions.nulls import all_not_null, null_to_zero
from shelfcast.series.calendar import Calendar, by_day
from shelfcast.series.history import BASELINE_DAYS


def estimate_lost_sales(
    calendar: Calendar, max_p_value: float = 0.001, min_traffic_share: float = 0.5
) -> DataFrame:
    """Estimate lost sales for each product-day with views during a likely stock-out.

    Each zero-sales run is compared with the product's baseline: the four weeks on either side.
    ``chance`` is the p-value, the probability that no sale would fall in the run if sales were
    randomly distributed across views. A run with a low enough p-value counts as a stock-out.

    Args:
        max_p_value: Maximum p-value at which a run counts as a stock-out.
        min_traffic_share: Minimum ratio of daily views during the run to baseline daily views.

    Returns:
        The run's ``stockout_start``, ``stockout_end`` and ``chance``, the day's ``views``, and
        the ``lost_units`` and ``lost_revenue`` expected from those views at baseline rates.
    """
    day = col("activity_date")
    baseline_views = col("usual_views")
    run_views = col("run_views")
    p_value = F.pow(
        safe_divide(baseline_views, baseline_views + run_views), "usual_sales"
    )
    has_enough_traffic = run_views * col(
        "usual_days"
    ) >= min_traffic_share * baseline_views * col("run_days")
    stockouts = (
        _with_baseline_totals(_build_sale_cycles(calendar))
        .filter((baseline_views > 0) & has_enough_traffic & (p_value <= max_p_value))
        .select(
            "product_id",
            inline("run"),
            date_add(day, 1).alias("stockout_start"),
            date_add(day, "run_days").alias("stockout_end"),
            p_value.alias("chance"),
            safe_divide(greatest("usual_units", lit(0)), baseline_views).alias(
                "units_per_view"
            ),
            safe_divide(col("usual_revenue"), baseline_views).alias("revenue_per_view"),
        )
    )
    return stockouts.select(
        "product_id",
        "activity_date",
        "stockout_start",
        "stockout_end",
        "views",
        "chance",
        (col("views") * col("units_per_view")).alias("lost_units"),
        (col("views") * col("revenue_per_view"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("lost_revenue"),
    )


def _build_sale_cycles(calendar: Calendar) -> DataFrame:
    """Return one row per product and sale date, with the zero-sales ``run`` that follows it."""
    day = col("activity_date")
    views = col("views")
    has_no_sales = col("sale_rows") == 0
    next_sale = coalesce(lead(day).over(by_day()), date_add(calendar.span.end, 1))
    return (
        calendar.active_days()
        .withColumn("sold_on", F.max(when(~has_no_sales, day)).over(by_day()))
        .filter(all_not_null("sold_on"))
        .groupBy("product_id", "sold_on")
        .agg(
            *sum_measures("sale_rows", "units_sold", "revenue", "views"),
            total(when(has_no_sales, views)).alias("run_views"),
            collect_list(when(has_no_sales & (views > 0), struct(day, views))).alias(
                "run"
            ),
        )
        .withColumnRenamed("sold_on", "activity_date")
        .withColumn("run_days", datediff(next_sale, day) - 1)
    )


def _with_baseline_totals(cycles: DataFrame) -> DataFrame:
    """Add totals over the baseline windows around each cycle, excluding its own zero-sales run."""
    product_window = Window.partitionBy("product_id")
    cycle_start = unix_date("activity_date")
    preceding = product_window.orderBy(cycle_start).rangeBetween(-BASELINE_DAYS, 0)
    following = product_window.orderBy(cycle_start + col("run_days")).rangeBetween(
        1, BASELINE_DAYS
    )

    def sum_baseline(value: Column | str) -> Column:
        return F.sum(value).over(preceding) + null_to_zero(F.sum(value).over(following))

    return cycles.withColumns(
        {
            "usual_sales": sum_baseline("sale_rows"),
            "usual_units": sum_baseline("units_sold"),
            "usual_revenue": sum_baseline("revenue"),
            "usual_views": sum_baseline("views") - col("run_views"),
            "usual_days": sum_baseline(col("run_days") + 1) - col("run_days"),
        }
    )
