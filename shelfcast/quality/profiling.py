"""Data profiling for raw feeds and stored Silver tables."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
)

from shelfcast.functions.dates import wall_clock_date
from shelfcast.functions.measures import MONEY_TOTAL_TYPE, total
from shelfcast.functions.nulls import null_to_zero
from shelfcast.silver.cleaning import SilverTables
from shelfcast.sources.feeds import FEEDS, Feed

# Maps each Silver table to its (date column, column to sum).
_SUMMARY_COLUMNS = {
    "catalog": (None, "price"),
    "sales": ("sale_date", "amount"),
    "trends": ("collection_date", "popularity_index"),
    "clicks": ("click_timestamp", None),
}


def profile_feeds(read_feed: Callable[[Feed], DataFrame]) -> DataFrame:
    """Compute null, blank and exact distinct counts, max length and mode for each raw column.

    Each feed is read once and aggregated to value counts, from which all metrics are derived.
    """
    value_counts = reduce(
        DataFrame.union, (_value_counts(read_feed(feed), feed) for feed in FEEDS)
    )
    value, row_count = col("value"), col("rows")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("rank"), value))
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum(row_count).alias("total_rows"),
        total(when(value.isNull(), row_count)).alias("null_values"),
        total(when(trim(value) == "", row_count)).alias("blank_values"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        null_to_zero(-most_frequent["rank"]).alias("top_count"),
    )


def _value_counts(raw: DataFrame, feed: Feed) -> DataFrame:
    columns = list(feed.fields)
    counts = (
        raw.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )
    # Add a zero-count null row per column so that an empty feed still appears in the report.
    zero_rows = raw.sparkSession.range(1).select(
        explode(lit(columns)), lit(None), lit(0)
    )
    return counts.union(zero_rows).withColumn("table_name", lit(feed.table))


def summarize_silver(
    silver: SilverTables, raw_row_counts: Mapping[str, int]
) -> DataFrame:
    """Return raw and cleaned row counts, null count, date range and total per Silver table."""

    def summarize_table(
        name: str, date_column: str | None, value_column: str | None
    ) -> DataFrame:
        table: DataFrame = getattr(silver, name)
        day = wall_clock_date(date_column) if date_column else lit(None).cast("date")
        value = col(value_column) if value_column else lit(None).cast("int")
        return table.agg(
            lit(name).alias("table_name"),
            lit(raw_row_counts[name]).cast("long").alias("raw_rows"),
            count("*").alias("silver_rows"),
            sum(count_if(isnull(column)) for column in table.columns).alias(
                "null_cells"
            ),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.sum(value).cast(MONEY_TOTAL_TYPE).alias("value_total"),
        )

    summaries = (
        summarize_table(name, *columns) for name, columns in _SUMMARY_COLUMNS.items()
    )
    return reduce(DataFrame.union, summaries)
