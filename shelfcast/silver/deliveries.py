"""Helpers for splitting stored feeds into their original nightly deliveries."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def get_delivery_dates(*feeds: DataFrame) -> list[date]:
    """Return the sorted, distinct ``landed_on`` dates across the feeds."""
    delivery_dates = reduce(
        DataFrame.union, (feed.select("landed_on") for feed in feeds)
    )
    return sorted(day for (day,) in delivery_dates.distinct().collect())


def build_load_filters(
    delivery_dates: list[date], num_incremental: int
) -> dict[str, Column]:
    """Build ``landed_on`` filters by load name: a ``history`` backfill, then one per recent date."""
    landed_on = col("landed_on")
    incremental_dates = delivery_dates[-num_incremental:]
    history_filter = (
        landed_on < incremental_dates[0] if incremental_dates else lit(True)
    )
    return {"history": history_filter} | {
        day.isoformat(): landed_on == day for day in incremental_dates
    }
