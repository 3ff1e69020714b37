"""Aggregate and ratio definitions shared by all reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide

from shelfcast.functions.nulls import null_to_zero

MONEY_TOTAL_TYPE = "decimal(20,2)"

# The two clickstream actions that count as traffic. They are matched exactly.
VIEW_ACTION = "visite produit"
CART_ACTION = "ajout au panier"


def is_view() -> Column:
    """Return whether a click is a product view."""
    return col("action_type") == VIEW_ACTION


def is_cart_add() -> Column:
    """Return whether a click is an add-to-cart event."""
    return col("action_type") == CART_ACTION


def traffic_counts() -> list[Column]:
    """Return the ``views`` and ``cart_adds`` aggregates for click events."""
    return [
        count_if(is_view()).alias("views"),
        count_if(is_cart_add()).alias("cart_adds"),
    ]


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return null_to_zero(F.sum(value))


def money_total(value: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 for empty or all-null input."""
    return total(value).cast(MONEY_TOTAL_TYPE)


def sum_measures(*measures: str) -> list[Column]:
    """Sum each measure, keeping its column name. ``revenue`` keeps its money type."""
    return [
        (money_total if name == "revenue" else total)(name).alias(name)
        for name in measures
    ]


def deterministic_sum(value: Column) -> Column:
    """Sum doubles as decimals so the result is independent of row order."""
    return F.sum(value.cast("decimal(38,12)")).cast("double")


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, which Spark sums much faster than wide decimals."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount; the inverse of :func:`to_cents`."""
    return (cents.cast("decimal(20,0)") * lit(Decimal("0.01"))).cast(MONEY_TOTAL_TYPE)


def wide(count: Column) -> Column:
    """Cast to ``decimal(38,0)`` so large counts multiply exactly without overflow."""
    return count.cast("decimal(38,0)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a percentage, or null if the denominator is 0."""
    return safe_divide(numerator * 100, denominator)


def cart_rate() -> Column:
    """Return cart adds per 100 views, or 0 if there are no views. The rate can exceed 100."""
    return null_to_zero(percent(col("cart_adds"), col("views")))


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has at least two distinct non-null values."""
    return F.min(value) < F.max(value)
