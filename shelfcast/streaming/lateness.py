"""Allowed lateness for clicks, and the watermark derived from it.

Lateness is evaluated per row, so results never depend on batch boundaries. The watermark is only
used to evict state. It is based on ``landed_on`` rather than the click timestamp; otherwise one
client's clock skew could advance it by years and cause all other clicks to be dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, timestamp_seconds, unix_seconds

from shelfcast.functions.dates import wall_clock_date, from_wall_seconds, wall_seconds
from shelfcast.silver.cleaning import clean_clicks

MAX_ARRIVAL_DELAY_DAYS = 3


def get_on_time_clicks(raw_clicks: DataFrame) -> DataFrame:
    """Clean clicks, drop undated or too-late ones, and add their wall-clock time as ``second``."""
    arrival_delay_days = datediff("landed_on", wall_clock_date("click_timestamp"))
    return (
        clean_clicks(raw_clicks)
        .filter(arrival_delay_days <= MAX_ARRIVAL_DELAY_DAYS)
        .withColumn("second", wall_seconds(col("click_timestamp")))
    )


def with_event_time(clicks: DataFrame, event_seconds: Column) -> DataFrame:
    """Add a watermarked ``event_time`` to on-time clicks that arrive in ``landed_on`` order.

    ``event_seconds`` may be up to an hour before the click, such as the start of its time bucket.
    """
    landed_at = timestamp_seconds(wall_seconds(col("landed_on").cast("timestamp_ntz")))
    watermarked = clicks.withColumn("landed_at", landed_at).withWatermark(
        "landed_at", f"{MAX_ARRIVAL_DELAY_DAYS} days 61 minutes"
    )
    # Stateful operators apply the watermark to whichever column carries its metadata.
    event_time = timestamp_seconds(event_seconds).alias(
        "event_time", metadata=watermarked.schema["landed_at"].metadata
    )
    return watermarked.select(*clicks.columns, event_time)


def to_wall_clock_time(event_time: Column) -> Column:
    """Convert an ``event_time`` back to wall-clock time."""
    return from_wall_seconds(unix_seconds(event_time))
