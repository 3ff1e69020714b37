"""Daily time series for every listed product, including the inactive days that Gold omits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode_outer,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from shelfcast.functions.dates import DateRange, wall_clock_date
from shelfcast.functions.measures import from_cents, total
from shelfcast.functions.nulls import all_not_null, null_to_zero
from shelfcast.gold.demand import MEASURES, PRODUCT_DAY_KEYS, aggregate_daily_activity
from shelfcast.silver.products import listed_products, product_categories
from shelfcast.sources.scratch import materialize


@dataclass(frozen=True)
class Calendar:
    """Daily series for all listed products, from the shop's first valid sale to its last.

    Most product-days are zero, so storage is sparse. Jobs use only the active days where
    possible; :meth:`every_day` zero-fills the gaps after the last shuffle.

    Attributes:
        daily: Measures for each product-day with activity in ``span``, covering both
            listed and unlisted products.
    """

    span: DateRange
    catalog: DataFrame
    daily: DataFrame

    @classmethod
    def of_sales(cls, catalog: DataFrame, sales: DataFrame) -> Calendar:
        """Build a calendar of ``units_sold`` only, in a single scan of the sales."""
        daily = sales.groupBy(
            "product_id", wall_clock_date("sale_date").alias("activity_date")
        ).agg(total("quantity").alias("units_sold"))
        daily = materialize(daily.filter(all_not_null("activity_date")))
        return cls(DateRange.of(daily, "activity_date"), catalog, daily)

    @classmethod
    def of_activity(
        cls, catalog: DataFrame, sales: DataFrame, clicks: DataFrame
    ) -> Calendar:
        """Build a calendar of units, revenue and traffic, with ``sale_rows`` on active days."""
        return cls.during(
            DateRange.of(sales, "sale_date"),
            catalog,
            aggregate_daily_activity(sales, clicks),
        )

    @classmethod
    def during(
        cls, date_range: DateRange, catalog: DataFrame, activity: DataFrame
    ) -> Calendar:
        """Build a calendar for ``date_range`` from the output of ``aggregate_daily_activity``."""
        daily = (
            activity.filter(date_range.holds(col("activity_date")))
            .withColumn("revenue", from_cents(col("cents")))
            .select(*PRODUCT_DAY_KEYS, "sale_rows", *MEASURES)
        )
        return cls(date_range, catalog, daily)

    def stored(self) -> Calendar:
        """Return a copy with ``daily`` materialized, for jobs that read it repeatedly."""
        return Calendar(self.span, self.catalog, materialize(self.daily))

    def products(self) -> DataFrame:
        """Return the listed products, or no rows if the date range is empty."""
        return listed_products(self.catalog).filter(lit(bool(self.span)))

    def active_days(self) -> DataFrame:
        """Return product-days with activity. A product with none gets a single row of nulls."""
        return self.products().join(self.daily, "product_id", "left")

    def every_day(self) -> DataFrame:
        """Return one row per product and day, with gaps zero-filled, partitioned by product."""
        day = col("activity_date")
        # Expand each active day to cover the inactive days up to the next active one.
        start = when(lag(day).over(by_day()).isNotNull(), day).otherwise(
            self.span.start
        )
        end = coalesce(date_sub(lead(day).over(by_day()), 1), self.span.end)
        filled = (
            self.active_days()
            .withColumn("days", sequence(start, end))
            .withColumn("day", explode_outer("days"))
        )
        return filled.select(
            "product_id",
            col("day").alias("activity_date"),
            *(
                when(col("day") == day, col(name)).otherwise(0).alias(name)
                for name in MEASURES
                if name in self.daily.columns
            ),
        )

    def category_units(self) -> DataFrame:
        """Sum ``units_sold`` for every category and day. A product counts in all its categories."""
        lookup = product_categories(self.catalog)
        category_sales = self.daily.join(lookup, "product_id").select(
            "category", "activity_date", "units_sold"
        )
        zero_rows = (
            lookup.select("category")
            .distinct()
            .select("*", self.span.each_day(), lit(0))
        )
        return (
            category_sales.union(zero_rows)
            .groupBy("category", "activity_date")
            .agg(F.sum("units_sold").alias("units_sold"))
        )


def by_day() -> WindowSpec:
    """Return a date-ordered product window. At daily grain, the calendar bounds partition size."""
    return Window.partitionBy("product_id").orderBy("activity_date")


def running_total(measure: str) -> Column:
    """Return the cumulative sum of a measure per product, including the current day."""
    return F.sum(measure).over(
        by_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def trailing_total(cumulative_col: str, days: int, *, days_back: int = 1) -> Column:
    """Return the sum over ``days`` days of a gap-free series, ending ``days_back`` days ago.

    Subtracting two :func:`running_total` values costs the same for any window length,
    whereas a sliding frame would re-aggregate all its rows for every day.
    """
    end = (
        lag(cumulative_col, days_back).over(by_day())
        if days_back
        else col(cumulative_col)
    )
    return end - null_to_zero(lag(cumulative_col, days_back + days).over(by_day()))
