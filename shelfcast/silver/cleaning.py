"""Transformations that clean raw feeds into Silver tables.

Cleaning is row-level, so it works for both batch and streaming. Rows are not deduplicated.
Only sales without a positive amount are dropped; any other malformed value fails the run.
Columns outside the feed's schema, such as ``landed_on``, are passed through as trailing columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    lit,
    raise_error,
    trim,
    when,
)

from shelfcast.functions.dates import DateRange
from shelfcast.functions.parsing import (
    empty_as_null,
    is_money_text,
    evaluate_once,
    sentence_case,
    try_epoch_or_date,
    try_integer,
    try_money,
    try_time,
)
from shelfcast.sources.feeds import CATALOG, CLICKS, SALES, TRENDS, Feed

SALES_SCHEMA = (
    "order_id string, sale_date timestamp_ntz, product_id string, quantity int, "
    "amount decimal(10,2)"
)

_STRICT_FIELDS: Mapping[Feed, Mapping[str, Callable[[Column], Column]]] = {
    CATALOG: {"price": try_money},
    SALES: {"sale_time": try_time, "quantity": try_integer},
    TRENDS: {"popularity": try_integer, "collected": try_epoch_or_date},
    CLICKS: {"click_time": try_time},
}


@dataclass(frozen=True)
class SilverTables:
    """The four cleaned tables."""

    catalog: DataFrame
    sales: DataFrame
    trends: DataFrame
    clicks: DataFrame

    def delivered(self, condition: Column) -> SilverTables:
        """Filter the nightly feeds by ``condition``, keeping the full catalog."""
        filtered_feeds = (
            df.filter(condition) for df in (self.sales, self.trends, self.clicks)
        )
        return SilverTables(self.catalog, *filtered_feeds)


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Convert product names to sentence case and round prices to cents."""
    return raw.select(
        _optional_text("product_id"),
        sentence_case(_optional_text("product_name")).alias("product_name"),
        _optional_text("category"),
        _parse_strict(CATALOG, "price").alias("price"),
        *_get_extra_columns(raw, CATALOG),
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Parse sales, keeping those whose amount is positive after rounding to cents."""
    amount = col("_money")
    valid_sales = raw.withColumn(
        "_money", evaluate_once(try_money(col("amount")))
    ).filter(amount > 0)
    return valid_sales.select(
        _optional_text("order_id"),
        evaluate_once(_parse_strict(SALES, "sale_time")).alias("sale_date"),
        _optional_text("product_id"),
        _parse_strict(SALES, "quantity").alias("quantity"),
        amount.alias("amount"),
        *_get_extra_columns(raw, SALES),
    )


def clean_trends(raw: DataFrame) -> DataFrame:
    """Parse popularity readings, accepting dates as epoch seconds or ISO strings."""
    return raw.select(
        "keyword",
        _parse_strict(TRENDS, "popularity").alias("popularity_index"),
        col("category").alias("associated_category"),
        _parse_strict(TRENDS, "collected").alias("collection_date"),
        *_get_extra_columns(raw, TRENDS),
    )


def clean_clicks(raw: DataFrame) -> DataFrame:
    """Parse click times into wall-clock timestamps."""
    return raw.select(
        "session_id",
        evaluate_once(_parse_strict(CLICKS, "click_time")).alias("click_timestamp"),
        "action_type",
        "user_id",
        "product_id",
        *_get_extra_columns(raw, CLICKS),
    )


def clean_clicks_during(raw: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the cleaned clicks in a date range.

    The timestamp strings sort chronologically, so the filter is pushed down to the scan and
    clicks outside the range are never parsed.
    """
    start = date_range.start.cast("string")
    end_exclusive = date_add(date_range.end, 1).cast("string")
    return clean_clicks(
        raw.filter((col("click_time") >= start) & (col("click_time") < end_exclusive))
    )


CLEANERS: Mapping[Feed, Callable[[DataFrame], DataFrame]] = {
    CATALOG: clean_catalog,
    SALES: clean_sales,
    TRENDS: clean_trends,
    CLICKS: clean_clicks,
}


def clean_feeds(read_raw: Callable[[Feed], DataFrame]) -> SilverTables:
    """Clean all four feeds, using ``read_raw`` to load each one."""
    return SilverTables(
        **{feed.name: clean(read_raw(feed)) for feed, clean in CLEANERS.items()}
    )


def get_rejected_sales(raw: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`clean_sales` drops, with an added ``reason`` column."""
    raw_amount = col("amount")
    reason = (
        when(raw_amount.isNull() | (trim(raw_amount) == ""), "missing")
        .when(~is_money_text(raw_amount), "not_a_number")
        .when(try_money(raw_amount).isNull(), "too_large")
        .otherwise("not_positive")
    )
    return raw.filter(~_is_valid_amount(raw_amount).eqNullSafe(True)).withColumn(
        "reason", reason
    )


def fails_cleaning(feed: Feed, get_field: Callable[[str], Column]) -> Column:
    """Build a predicate for records that would fail cleaning. ``get_field`` looks up raw values."""
    return reduce(
        or_, (_is_malformed(feed, name, get_field) for name in _STRICT_FIELDS[feed])
    )


def _is_valid_amount(raw_amount: Column) -> Column:
    return try_money(raw_amount) > 0


def _is_malformed(feed: Feed, name: str, get_field: Callable[[str], Column]) -> Column:
    raw_value = get_field(name)
    # Unlike JSON, CSV cannot distinguish an empty string from a missing value.
    is_present = raw_value != "" if feed.is_csv else raw_value.isNotNull()
    is_malformed = is_present & _STRICT_FIELDS[feed][name](raw_value).isNull()
    # The optimizer may evaluate a field before the amount filter, so recheck the amount here
    # to keep malformed values in dropped sales from failing the run.
    return (
        is_malformed & _is_valid_amount(get_field("amount"))
        if feed is SALES
        else is_malformed
    )


@cache
def _parse_strict(feed: Feed, name: str) -> Column:
    """Parse a field to its type. Malformed input raises an error regardless of ANSI mode."""
    message = concat(lit(f"Malformed {name} in the {feed.name} feed: "), col(name))
    return coalesce(
        _STRICT_FIELDS[feed][name](col(name)),
        when(_is_malformed(feed, name, col), raise_error(message)),
    )


@cache
def _optional_text(name: str) -> Column:
    return empty_as_null(col(name)).alias(name)


def _get_extra_columns(raw: DataFrame, feed: Feed) -> list[str]:
    return [column for column in raw.columns if column not in feed.fields]
