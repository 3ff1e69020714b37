"""Global running totals and row numbers without a single-partition window."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from shelfcast.sources.scratch import materialize

_RANGE_COLUMN = "_range"


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named measure.

    Rows are range-partitioned by ``order_by``. Each partition is summed independently, then
    offset by the total of the preceding partitions; only one row per partition is collected.
    A constant measure of 1 gives row numbers. Measures must not be null, and ``order_by``
    should have no ties.
    """
    range_df = materialize(
        df.repartitionByRange(*order_by).withColumn(_RANGE_COLUMN, spark_partition_id())
    )
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    range_totals = {
        row[_RANGE_COLUMN]: row
        for row in range_df.groupBy(_RANGE_COLUMN).agg(*sums).collect()
    }
    running_window = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def get_offset(name: str) -> Column:
        subtotals = (
            range_totals[index][name] if index in range_totals else 0
            for index in range(max(range_totals, default=0))
        )
        return lit(list(accumulate(subtotals, initial=0)))[col(_RANGE_COLUMN)]

    running_totals = {
        name: F.sum(measure).over(running_window) + get_offset(name)
        for name, measure in measures.items()
    }
    return range_df.withColumns(running_totals).drop(_RANGE_COLUMN)
