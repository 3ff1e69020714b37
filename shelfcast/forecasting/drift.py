"""Detect feature drift between the latest week and the model's training history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    when,
)

from shelfcast.forecasting.horizon import FEATURES
from shelfcast.functions.dates import DAYS_PER_WEEK, DateRange
from shelfcast.functions.measures import safe_divide, total
from shelfcast.functions.nulls import all_not_null
from shelfcast.sources.scratch import materialize

_MONITORED_COLUMNS = [*FEATURES, "units_sold"]
_QUANTILES = 10
# Added to every bin count to avoid log(0) for empty bins.
_SMOOTHING = 0.5


def compute_feature_drift(gold: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """Compute each feature's population stability index (PSI) for the last ``days`` days.

    All earlier rows form the reference set, whose exact deciles define the bin edges. Gold is first
    aggregated to value counts; the values are small integers, so downstream data stays small.
    """
    daily_counts = materialize(
        gold.unpivot("activity_date", _MONITORED_COLUMNS, "feature", "value")
        .groupBy("activity_date", "feature", "value")
        .agg(count("*").alias("rows"))
    )
    is_recent = (
        DateRange.of(daily_counts, "activity_date")
        .ending(days)
        .holds(col("activity_date"))
    )
    value_counts = daily_counts.groupBy("feature", "value").agg(
        total(when(~is_recent, col("rows"))).alias("earlier"),
        total(when(is_recent, col("rows"))).alias("recent"),
    )
    # A zero-count null sentinel sorts last, preserving the top bin even when it is empty.
    sentinel_df = gold.sparkSession.range(1).select(
        explode(lit(_MONITORED_COLUMNS)), lit(None), lit(0), lit(0)
    )
    periods = ("earlier", "recent")
    bins = (
        _with_bins(value_counts.union(sentinel_df))
        .groupBy("feature", "bin")
        .agg(
            *(F.sum(period).alias(period) for period in periods),
            *(
                total(col("value") * col(period)).alias(f"{period}_sum")
                for period in periods
            ),
        )
    )

    def compute_bin_proportion(period: str) -> Column:
        smoothed_count = col(period) + _SMOOTHING
        return smoothed_count / F.sum(smoothed_count).over(
            Window.partitionBy("feature")
        )

    reference, recent = map(compute_bin_proportion, periods)
    return (
        bins.withColumn("psi", (recent - reference) * log(recent / reference))
        .groupBy("feature")
        .agg(
            count("*").cast("int").alias("bins"),
            *(
                safe_divide(F.sum(f"{period}_sum"), F.sum(period)).alias(
                    f"{period}_mean"
                )
                for period in periods
            ),
            F.sum("psi").alias("psi"),
        )
        .filter(all_not_null("earlier_mean", "recent_mean"))
    )


def _with_bins(value_counts: DataFrame) -> DataFrame:
    """Assign bins, with an edge wherever the cumulative reference count reaches a new decile."""
    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy(asc_nulls_last("value"))
    cumulative_count = F.sum("earlier").over(ordered_window)
    total_count = greatest(F.sum("earlier").over(feature_window), lit(1))

    def get_decile(row_count: Column) -> Column:
        return least(floor(row_count * _QUANTILES / total_count), lit(_QUANTILES - 1))

    is_bin_edge = get_decile(cumulative_count) > get_decile(
        cumulative_count - col("earlier")
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return value_counts.withColumn("is_cut", is_bin_edge).withColumn(
        "bin", count_if("is_cut").over(preceding_window)
    )
