"""Exponential smoothing forecasts, computed for all products at once.

Both methods are defined recursively over days, but are linear in the observations. They can
therefore be computed as weighted sums over the days with sales, without collecting or
zero-filling any product's time series.
"""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    greatest,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from shelfcast.functions.dates import DAYS_PER_WEEK
from shelfcast.functions.measures import safe_divide
from shelfcast.functions.nulls import null_to_zero
from shelfcast.functions.stock import round_estimate
from shelfcast.series.calendar import Calendar, by_day
from shelfcast.sources.tables import create_empty_dataframe

_SMOOTHED_SCHEMA = (
    "product_id string, forecast_date date, final_level double, expected_units double"
)


def compute_smoothing_weights(
    num_days: int, level_rate: float, effect_rate: float
) -> np.ndarray:
    """Compute each day's weight in the final state of additive Holt-Winters smoothing.

    Returns:
        An array with one row per day. Column ``k < 7`` holds the weights for the seasonal effect
        of days ``k``, ``k + 7``, etc. (zero-based); the last column holds those for the level.
    """
    level_idx = DAYS_PER_WEEK
    weights = np.zeros((num_days, DAYS_PER_WEEK + 1))
    # Iterate backwards; ``transition`` maps the state after each day to the final state.
    transition = np.eye(DAYS_PER_WEEK + 1)
    for day in range(num_days - 1, DAYS_PER_WEEK - 1, -1):
        effect_idx = day % DAYS_PER_WEEK
        # The level and seasonal effect change by fixed fractions of the forecast error
        # (units - level - effect).
        weights[day] = (
            level_rate * transition[:, level_idx]
            + effect_rate * (1 - level_rate) * transition[:, effect_idx]
        )
        transition[:, [level_idx, effect_idx]] -= weights[day][:, np.newaxis]
    # The level is initialized to the first week's mean, and each effect to its deviation from it.
    mean_contribution = (
        transition[:, level_idx] - transition[:, :DAYS_PER_WEEK].sum(axis=1)
    ) / DAYS_PER_WEEK
    weights[:DAYS_PER_WEEK] = transition[:, :DAYS_PER_WEEK].T + mean_contribution
    return weights


def smoothed_forecast(
    calendar: Calendar, level_rate: float = 0.2, effect_rate: float = 0.1
) -> DataFrame:
    """Forecast next week's daily units per product as a smoothed level plus weekday effects.

    Returns an empty DataFrame if the calendar spans less than a week.
    """
    spark = calendar.daily.sparkSession
    date_range = calendar.span
    if len(date_range) < DAYS_PER_WEEK:
        return create_empty_dataframe(spark, _SMOOTHED_SCHEMA)
    state_columns = [*(f"effect_{k}" for k in range(DAYS_PER_WEEK)), "final_level"]
    weights = compute_smoothing_weights(len(date_range), level_rate, effect_rate)
    weights_table = pa.table(
        [date_range.days(), *weights.T], names=["activity_date", *state_columns]
    )
    # Safe to broadcast: one row per calendar day, regardless of the number of products or sales.
    daily_weights = broadcast(spark.createDataFrame(weights_table))
    final_states = (
        calendar.daily.join(daily_weights, "activity_date")
        .groupBy("product_id")
        .agg(
            *(
                F.sum(col("units_sold") * col(column)).alias(column)
                for column in state_columns
            )
        )
    )
    forecast_days = [
        struct(
            lit(date_range.first + timedelta(day)).alias("forecast_date"),
            col(state_columns[day % DAYS_PER_WEEK]).alias("effect"),
        )
        for day in range(len(date_range), len(date_range) + DAYS_PER_WEEK)
    ]
    level = col("final_level")
    return (
        calendar.products()
        .join(final_states, "product_id", "left")
        .fillna(0.0)
        .select("product_id", level, inline(array(*forecast_days)))
        .select(
            "product_id",
            "forecast_date",
            level,
            round_estimate(greatest(level + col("effect"), lit(0.0))).alias(
                "expected_units"
            ),
        )
    )


def forecast_intermittent_demand(calendar: Calendar, alpha: float = 0.1) -> DataFrame:
    """Forecast demand per product with Croston's method: smoothed size / smoothed interval."""
    day_number = calendar.span.offset(col("activity_date")) + 1
    demand_number = row_number().over(by_day())
    unbounded_window = by_day().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_later_demands = count("*").over(unbounded_window) - demand_number
    demands = calendar.daily.filter(col("units_sold") > 0).withColumns(
        {
            "gap": day_number - lag(day_number, 1, 0).over(by_day()),
            # The first demand initializes the average; each later one decays all earlier weights.
            "weight": when(demand_number == 1, 1.0).otherwise(alpha)
            * F.pow(1 - alpha, num_later_demands),
        }
    )
    smoothed = demands.groupBy("product_id").agg(
        count("*").cast("int").alias("demand_days"),
        F.sum(col("weight") * col("units_sold")).alias("demand_size"),
        F.sum(col("weight") * col("gap")).alias("demand_interval"),
    )
    return (
        calendar.products()
        .join(smoothed, "product_id", "left")
        .fillna(0, "demand_days")
        .withColumn(
            "daily_rate",
            null_to_zero(safe_divide(col("demand_size"), col("demand_interval"))),
        )
    )
