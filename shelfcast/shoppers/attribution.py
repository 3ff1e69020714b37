"""Last-touch attribution of sales, which have no session ID, to add-to-cart events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, when

from shelfcast.functions.dates import from_wall_seconds, wall_seconds
from shelfcast.functions.measures import is_cart_add
from shelfcast.functions.nulls import all_not_null
from shelfcast.operators.as_of import as_of_join

# Time bucket size in lookback windows. About 1 in 12 cart adds is replicated to a second bucket.
_LOOKBACKS_PER_BUCKET = 12


def attribute_sales(
    sales: DataFrame, clicks: DataFrame, lookback_seconds: int = 300
) -> DataFrame:
    """Add the ``session_id`` and ``cart_time`` of the product's last cart add before each sale.

    The cart add may be up to ``lookback_seconds`` earlier; ties go to the smallest session ID.
    Cart adds are deduplicated to one per product and second, then joined within time buckets to
    avoid skew on best-selling products.
    """
    event_time = col("second")
    bucket_seconds = _LOOKBACKS_PER_BUCKET * lookback_seconds
    bucket = floor(event_time / bucket_seconds)
    last_bucket = floor((event_time + lookback_seconds) / bucket_seconds)
    cart_adds = (
        clicks.filter(is_cart_add())
        .filter(all_not_null("session_id", "click_timestamp"))
        .groupBy("product_id", wall_seconds(col("click_timestamp")).alias("second"))
        .agg(F.min("session_id").alias("session_id"))
        .withColumn("slot", explode(sequence(bucket, last_bucket)))
    )
    bucketed_sales = sales.withColumn(
        "second", wall_seconds(col("sale_date"))
    ).withColumn("slot", bucket)
    matched_cart_add = when(
        event_time - col("latest.second") <= lookback_seconds, col("latest")
    )
    return as_of_join(
        bucketed_sales, cart_adds, ["product_id", "slot"], "second"
    ).select(
        *sales.columns,
        matched_cart_add["session_id"].alias("session_id"),
        from_wall_seconds(matched_cart_add["second"]).alias("cart_time"),
    )
