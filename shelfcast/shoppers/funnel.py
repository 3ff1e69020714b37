"""Session-level view-to-cart conversion funnel that respects event order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shelfcast.functions.dates import wall_seconds
from shelfcast.functions.measures import (
    is_cart_add,
    is_view,
    percent,
    safe_divide,
    total,
    sum_measures,
)
from shelfcast.functions.nulls import all_not_null
from shelfcast.operators.skew import salted_join
from shelfcast.sources.scratch import materialize

_SESSION_PRODUCT_KEYS = ["session_id", "product_id"]


def session_funnel(clicks: DataFrame) -> DataFrame:
    """Count sessions per product with a view, a cart add, and a cart add at or after the first view.

    Each session, regardless of length, is aggregated to its first view and its first and last
    cart add, which resolves nearly all of them. Only sessions with cart adds both before and
    after the first view need a second pass over their cart adds.
    """
    event_time = col("second")
    first_view = col("view")
    first_cart = col("first_cart")
    events = (
        clicks.filter(is_view() | is_cart_add())
        .filter(all_not_null(*_SESSION_PRODUCT_KEYS, "click_timestamp"))
        .withColumn("second", wall_seconds(col("click_timestamp")))
    )
    sessions = events.groupBy(*_SESSION_PRODUCT_KEYS).agg(
        F.min(when(is_view(), event_time)).alias("view"),
        F.min(when(is_cart_add(), event_time)).alias("first_cart"),
        F.max(when(is_cart_add(), event_time)).alias("last_cart"),
    )
    is_unresolved = (first_cart < first_view) & (first_view <= col("last_cart"))
    seconds_to_cart = when(first_cart >= first_view, first_cart - first_view)
    # Aggregate each product's resolved sessions into a single row with a null session ID.
    unresolved_session_id = when(is_unresolved, col("session_id")).alias("session_id")
    session_counts = materialize(
        sessions.groupBy(unresolved_session_id, "product_id").agg(
            count(first_view).alias("viewed_sessions"),
            count(first_cart).alias("carted_sessions"),
            count(seconds_to_cart).alias("converted_sessions"),
            F.sum(seconds_to_cart).alias("wait"),
            F.min(first_view).alias("view"),
        )
    )
    cart_adds = events.filter(is_cart_add()).select(*_SESSION_PRODUCT_KEYS, event_time)
    unresolved_sessions = materialize(
        session_counts.filter(all_not_null("session_id")).select(
            *_SESSION_PRODUCT_KEYS, first_view
        )
    )
    later_conversions = (
        salted_join(cart_adds, unresolved_sessions, _SESSION_PRODUCT_KEYS)
        .filter(event_time >= first_view)
        .groupBy(*_SESSION_PRODUCT_KEYS)
        .agg(
            lit(1).alias("converted_sessions"),
            F.min(event_time - first_view).alias("wait"),
        )
    )
    total_conversions = total("converted_sessions")
    return (
        session_counts.unionByName(later_conversions, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            *sum_measures("viewed_sessions", "carted_sessions", "converted_sessions"),
            percent(total_conversions, total("viewed_sessions")).alias(
                "conversion_pct"
            ),
            safe_divide(F.sum("wait"), total_conversions).alias("mean_seconds_to_cart"),
        )
    )
