"""Detection of bot traffic, which distorts traffic metrics and model features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from shelfcast.functions.dates import wall_clock_date
from shelfcast.functions.measures import (
    is_cart_add,
    is_view,
    safe_divide,
    traffic_counts,
)
from shelfcast.functions.nulls import all_not_null
from shelfcast.operators.skew import salted_join
from shelfcast.sources.scratch import materialize

_USER_DAY_KEYS = ["user_id", "click_day"]


def robot_traffic(clicks: DataFrame, min_views: int = 100) -> DataFrame:
    """Return one row per known user and day with at least ``min_views`` views and no cart adds.

    Suspected bots are identified with simple counts. Distinct products and sessions are then
    counted for their views only, partitioned by those values rather than by user to avoid skew.
    """
    traffic = clicks.filter(is_view() | is_cart_add()).withColumn(
        "click_day", wall_clock_date("click_timestamp")
    )
    is_suspected_bot = (col("views") >= min_views) & (col("cart_adds") == 0)
    # Aggregate all other users into one row per day with a null user ID, for the daily total.
    daily_views = materialize(
        traffic.groupBy(*_USER_DAY_KEYS)
        .agg(*traffic_counts())
        .groupBy(when(is_suspected_bot, col("user_id")).alias("user_id"), "click_day")
        .agg(F.sum("views").alias("views"))
    )
    suspected_bots = daily_views.filter(all_not_null(*_USER_DAY_KEYS))
    distinct_counts = (
        salted_join(traffic, suspected_bots, _USER_DAY_KEYS)
        .groupBy(*_USER_DAY_KEYS, "views")
        .agg(
            count_distinct("product_id").alias("products"),
            count_distinct("session_id").alias("sessions"),
        )
    )
    daily_totals = daily_views.groupBy("click_day").agg(
        F.sum("views").alias("all_views")
    )
    return distinct_counts.join(daily_totals, "click_day").select(
        *_USER_DAY_KEYS,
        "views",
        "products",
        "sessions",
        safe_divide(col("views"), col("all_views")).alias("day_share"),
    )
