"""Category-level demand analysis: weekday seasonality and correlation with web popularity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    date_add,
    explode,
    lit,
    max_by,
    sequence,
    stddev_pop,
    weekday,
    when,
)

from shelfcast.functions.dates import DAYS_PER_WEEK, DateRange
from shelfcast.functions.measures import safe_divide, has_multiple_values
from shelfcast.functions.nulls import all_not_null
from shelfcast.gold.demand import DEFAULT_POPULARITY, select_trend_readings
from shelfcast.series.calendar import Calendar

_CATEGORY_DAY_KEYS = ["category", "activity_date"]


def weekday_seasonality(calendar: Calendar) -> DataFrame:
    """Compute mean daily units and a seasonal index per category and weekday (Monday = 1).

    The index is the weekday mean divided by the category's overall daily mean.
    """
    weekday_totals = (
        calendar.category_units()
        .groupBy("category", (weekday("activity_date") + 1).alias("weekday_no"))
        .agg(
            count("*").cast("int").alias("day_count"),
            F.sum("units_sold").alias("units"),
        )
    )
    window = Window.partitionBy("category")
    weekday_mean = col("units") / col("day_count")
    overall_mean = F.sum("units").over(window) / F.sum("day_count").over(window)
    return weekday_totals.withColumns(
        {
            "mean_units": weekday_mean,
            "seasonal_index": safe_divide(weekday_mean, overall_mean),
        }
    ).drop("units")


def _expand_popularity_forward(trends: DataFrame, max_days: int) -> DataFrame:
    """Average popularity per category and ``reading_day``, then explode over lags 0 to ``max_days``."""
    return (
        select_trend_readings(trends)
        .filter(all_not_null("category", "activity_date", "popularity"))
        .groupBy("category", col("activity_date").alias("reading_day"))
        .agg(avg("popularity").alias("popularity"))
        .withColumn("lag_days", explode(sequence(lit(0), lit(max_days))))
        .withColumn("activity_date", date_add("reading_day", "lag_days"))
    )


def fill_trend_gaps(
    catalog: DataFrame,
    trends: DataFrame,
    date_range: DateRange,
    max_fill_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Return one popularity value per category and day, forward-filling up to ``max_fill_days``.

    ``origin`` marks each value as ``observed``, ``carried`` (forward-filled) or ``default``.
    """
    latest_readings = (
        _expand_popularity_forward(trends, max_fill_days)
        .groupBy(*_CATEGORY_DAY_KEYS)
        .agg(
            max_by("popularity", "reading_day").alias("popularity"),
            F.max("reading_day").alias("reading_day"),
        )
    )
    categories = catalog.filter(all_not_null("category")).select("category").distinct()
    date_spine = categories.withColumn("activity_date", date_range.each_day())
    origin = (
        when(col("reading_day").isNull(), "default")
        .when(col("reading_day") == col("activity_date"), "observed")
        .otherwise("carried")
    )
    return date_spine.join(latest_readings, _CATEGORY_DAY_KEYS, "left").select(
        *_CATEGORY_DAY_KEYS,
        coalesce("popularity", lit(DEFAULT_POPULARITY)).alias("popularity"),
        origin.alias("origin"),
        "reading_day",
    )


def trend_correlation(
    calendar: Calendar, trends: DataFrame, max_lag: int = DAYS_PER_WEEK
) -> DataFrame:
    """Correlate each category's daily units with its popularity ``lag_days`` earlier.

    Days without a reading are excluded. The correlation is null if either series is constant.
    """
    lagged_pairs = (
        calendar.category_units()
        .withColumn("lag_days", explode(sequence(lit(0), lit(max_lag))))
        .join(
            _expand_popularity_forward(trends, max_lag),
            [*_CATEGORY_DAY_KEYS, "lag_days"],
            "left",
        )
    )
    popularity = col("popularity")
    units = when(popularity.isNotNull(), col("units_sold"))
    correlation = safe_divide(
        covar_pop(units, popularity), stddev_pop(units) * stddev_pop(popularity)
    )
    return lagged_pairs.groupBy("category", "lag_days").agg(
        count(popularity).alias("pairs"),
        when(
            has_multiple_values(units) & has_multiple_values(popularity), correlation
        ).alias("correlation"),
    )
