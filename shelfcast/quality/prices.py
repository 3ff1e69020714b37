"""Validation of sale amounts against the list price effective on the sale date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shelfcast.functions.dates import wall_clock_date
from shelfcast.functions.measures import MONEY_TOTAL_TYPE
from shelfcast.operators.as_of import as_of_join


def with_list_price(sales: DataFrame, price_history: DataFrame) -> DataFrame:
    """Add the ``list_price`` effective on each sale's date, or null if there is none."""
    versions = price_history.select(
        "product_id", col("valid_from").alias("day"), "valid_to", "price"
    )
    sales_with_day = sales.withColumn("day", wall_clock_date("sale_date"))
    valid_to = col("latest.valid_to")
    price = when(valid_to.isNull() | (col("day") < valid_to), col("latest.price"))
    return as_of_join(sales_with_day, versions, ["product_id"], "day").select(
        *sales.columns, price.alias("list_price")
    )


def find_price_mismatches(sales: DataFrame, price_history: DataFrame) -> DataFrame:
    """Return sales whose amount is ``under`` or ``over`` quantity times list price.

    Sales that cannot be compared are included with status ``unchecked``.
    """
    difference = col("difference")
    status = (
        when(difference < 0, "under")
        .when(difference > 0, "over")
        .otherwise("unchecked")
    )
    expected_amount = col("quantity") * col("list_price")
    return (
        with_list_price(sales, price_history)
        .withColumn(
            "difference", (col("amount") - expected_amount).cast(MONEY_TOTAL_TYPE)
        )
        .filter(~difference.eqNullSafe(0))
        .withColumn("status", status)
    )
