"""Measurement and filtering of late-arriving data."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, when

from shelfcast.functions.dates import wall_clock_date
from shelfcast.functions.measures import safe_divide
from shelfcast.functions.nulls import null_to_zero
from shelfcast.silver.cleaning import SilverTables

_EVENT_TIME_COLUMNS = {
    "sales": "sale_date",
    "trends": "collection_date",
    "clicks": "click_timestamp",
}


def delay_days(event_time_col: str) -> Column:
    """Return the arrival delay in days. Landing the day after the event date is on time (0)."""
    return datediff("landed_on", wall_clock_date(event_time_col)) - 1


def drop_late_rows(silver: SilverTables) -> SilverTables:
    """Filter late-arriving rows out of Silver. Rows without an event date are kept."""
    on_time_tables = {
        feed: getattr(silver, feed).filter(null_to_zero(delay_days(column)) <= 0)
        for feed, column in _EVENT_TIME_COLUMNS.items()
    }
    return SilverTables(silver.catalog, **on_time_tables)


def late_arrivals(silver: SilverTables) -> DataFrame:
    """Count rows per feed and delay, with the cumulative share of the feed's dated rows."""
    delays = (
        getattr(silver, feed).select(lit(feed), delay_days(column))
        for feed, column in _EVENT_TIME_COLUMNS.items()
    )
    counts = (
        reduce(DataFrame.union, delays)
        .toDF("feed", "delay_days")
        .groupBy("feed", "delay_days")
        .agg(count("*").alias("row_count"))
    )
    has_date = col("delay_days").isNotNull()
    dated_count = F.sum(when(has_date, col("row_count")))
    feed_window = Window.partitionBy("feed")
    share = safe_divide(
        dated_count.over(feed_window.orderBy("delay_days")),
        dated_count.over(feed_window),
    )
    return counts.withColumn("arrived_share", when(has_date, share))
