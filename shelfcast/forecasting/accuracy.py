"""Compare forecasting methods on a holdout week and forecast next week with the most accurate."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    date_add,
    explode,
    greatest,
    lit,
    row_number,
)

from shelfcast.forecasting.forest import DemandModel
from shelfcast.forecasting.horizon import (
    PRODUCT_COLUMNS,
    get_active_products,
    baseline_forecast,
    future_features,
)
from shelfcast.forecasting.lagged import has_enough_weeks, forecast_with_lags
from shelfcast.functions.dates import DAYS_PER_WEEK, DateRange
from shelfcast.functions.measures import percent, deterministic_sum
from shelfcast.functions.nulls import null_to_zero
from shelfcast.functions.stock import with_stock_targets
from shelfcast.gold.demand import aggregate_daily_activity, build_gold_from_activity
from shelfcast.series.calendar import Calendar
from shelfcast.series.smoothing import forecast_intermittent_demand, smoothed_forecast
from shelfcast.silver.cleaning import SilverTables
from shelfcast.sources.scratch import materialize

FALLBACK_METHOD = "baseline"

_DECIMALS = 6


@dataclass(frozen=True)
class History:
    """Historical training data available to a forecasting method.

    Attributes:
        activity: Materialized daily sales and click totals per product. Gold and the calendar
            are both derived from it, so the feeds are read only once.
        cutoff: The last date before the forecast week. If unset, the forecast starts after
            the last date in the method's input, either Gold or the calendar.
    """

    activity: DataFrame
    trends: DataFrame
    calendar: Calendar
    cutoff: date | None = None

    @classmethod
    def of(cls, silver: SilverTables) -> "History":
        """Build the full history from the Silver tables."""
        activity = materialize(aggregate_daily_activity(silver.sales, silver.clicks))
        date_range = DateRange.of(
            activity.filter(col("sale_rows") > 0), "activity_date"
        )
        return cls(
            activity,
            silver.trends,
            Calendar.during(date_range, silver.catalog, activity),
        )

    def before(self, week: DateRange) -> "History":
        """Return the history before ``week``. Its date range still includes days with no sales."""
        cutoff = week.first and week.first - timedelta(1)
        start_date = self.calendar.span.first
        is_before_week = col("activity_date") < week.start
        date_range = (
            DateRange(start_date, cutoff)
            if week and start_date <= cutoff
            else DateRange()
        )
        calendar = replace(
            self.calendar,
            span=date_range,
            daily=self.calendar.daily.filter(is_before_week),
        )
        return History(
            self.activity.filter(is_before_week), self.trends, calendar, cutoff
        )

    @cached_property
    def gold(self) -> DataFrame:
        """The materialized Gold demand table for this history."""
        return materialize(
            build_gold_from_activity(self.activity, self.calendar.catalog, self.trends)
        )

    def forecast(self, method: str) -> DataFrame:
        """Forecast non-negative ``expected_units`` per ``product_id`` and ``forecast_date``."""
        # Duplicate catalogue ids produce multiple forecasts of the same demand, so take the max.
        grouped = METHODS[method](self).groupBy("product_id", "forecast_date")
        units = greatest(F.max("expected_units").cast("double"), lit(0.0))
        return grouped.agg(F.round(units, _DECIMALS).alias("expected_units"))


def _forecast_random_forest(past: History) -> DataFrame:
    return DemandModel.fit(past.gold).score(
        future_features(past.gold, after=past.cutoff)
    )


def _forecast_baseline(past: History) -> DataFrame:
    return baseline_forecast(past.gold, after=past.cutoff)


def _forecast_smoothed(past: History) -> DataFrame:
    return smoothed_forecast(past.calendar)


def _forecast_intermittent(past: History) -> DataFrame:
    rates = forecast_intermittent_demand(past.calendar).withColumnRenamed(
        "daily_rate", "expected_units"
    )
    return rates.withColumn(
        "forecast_date", _get_next_week(past.calendar.span).each_day()
    )


def _forecast_lagged(past: History) -> DataFrame:
    # The model holds out the calendar's last week, so extend the calendar by the forecast week.
    date_range = past.calendar.span
    return forecast_with_lags(
        replace(
            past.calendar,
            span=DateRange(date_range.first, _get_next_week(date_range).last),
        )
    )


def _forecast_seasonal_naive(past: History) -> DataFrame:
    last_week_df = past.calendar.daily.filter(
        past.calendar.span.ending(DAYS_PER_WEEK).holds(col("activity_date"))
    )
    shifted_df = last_week_df.withColumn(
        "forecast_date", date_add("activity_date", DAYS_PER_WEEK)
    )
    return shifted_df.withColumnRenamed("units_sold", "expected_units")


def _get_next_week(date_range: DateRange) -> DateRange:
    return date_range.ending(DAYS_PER_WEEK, days_back=-DAYS_PER_WEEK)


# Order matters: ties on error go to the method listed first.
METHODS: dict[str, Callable[[History], DataFrame]] = {
    "forest": _forecast_random_forest,
    "baseline": _forecast_baseline,
    "smoothed": _forecast_smoothed,
    "intermittent": _forecast_intermittent,
    "lag": _forecast_lagged,
    "last_week": _forecast_seasonal_naive,
}
_METHODS_REQUIRING_GOLD = ("forest", "baseline")


def evaluate_forecast_accuracy(history: History) -> DataFrame:
    """Backtest each method on the last trading week and return one row of metrics per method.

    Methods are trained on earlier dates and compared on weekly units per listed product, with
    missing forecasts treated as 0. The lag model is included only with at least six weeks of
    history. The result is empty if there is no history before the holdout week.

    Returns:
        ``method``, ``actual_units`` and ``expected_units``; ``error_pct``, the weighted absolute
        percentage error (WAPE) across products; ``target_stock``, ``short_units`` and
        ``excess_units``, the result of ordering the daily forecasts plus a flat safety margin;
        and ``chosen``, which flags the method with the lowest error.
    """
    calendar = history.calendar
    holdout_week = calendar.span.ending(DAYS_PER_WEEK)
    train_history = history.before(holdout_week)
    methods = [name for name in METHODS if name != "lag" or has_enough_weeks(calendar)]
    expected = col("expected_units")
    actual = col("actual_units")
    stock = col("target_stock")

    method_forecasts = (
        train_history.forecast(name).withColumn("method", lit(name)) for name in methods
    )
    forecasts = (
        with_stock_targets(reduce(DataFrame.union, method_forecasts))
        .groupBy("method", "product_id")
        .agg(
            deterministic_sum(expected).alias("expected_units"),
            F.sum(stock).alias("target_stock"),
        )
    )
    actuals = (
        calendar.daily.filter(holdout_week.holds(col("activity_date")))
        .groupBy("product_id")
        .agg(greatest(F.sum("units_sold"), lit(0)).alias("actual_units"))
    )
    error = deterministic_sum(F.abs(expected - actual))
    return (
        calendar.products()
        .filter(lit(bool(train_history.calendar.span)))
        .join(actuals, "product_id", "left")
        .withColumn("method", explode(lit(methods)))
        .join(forecasts, ["method", "product_id"], "left")
        .fillna(0)
        .groupBy("method")
        .agg(
            F.sum(actual).alias("actual_units"),
            deterministic_sum(expected).alias("expected_units"),
            percent(error, F.sum(actual)).alias("error_pct"),
            F.sum(stock).alias("target_stock"),
            F.sum(greatest(actual - stock, lit(0))).alias("short_units"),
            F.sum(greatest(stock - actual, lit(0))).alias("excess_units"),
            _is_lowest_error(error).alias("chosen"),
        )
    )


def _is_lowest_error(error: Column) -> Column:
    """Flag the method with the lowest error. Expects one row per method."""
    precedence = array_position(lit(list(METHODS)), col("method"))
    return row_number().over(Window.orderBy(error, precedence)) == 1


def forecast_with_method(history: History, method: str) -> DataFrame:
    """Forecast next week for every active product, filling missing predictions with 0."""
    uses_gold = method in _METHODS_REQUIRING_GOLD
    history_range = (
        DateRange.of(history.gold, "activity_date")
        if uses_gold
        else history.calendar.span
    )
    product_dates = get_active_products(history.gold).withColumn(
        "forecast_date", _get_next_week(history_range).each_day()
    )
    estimates = product_dates.join(
        history.forecast(method), ["product_id", "forecast_date"], "left"
    )
    forecast_df = with_stock_targets(
        estimates.withColumn("expected_units", null_to_zero("expected_units"))
    )
    return forecast_df.select(
        "forecast_date", *PRODUCT_COLUMNS, "predicted_units", "target_stock"
    )


def forecast_with_best_method(silver: SilverTables) -> tuple[str, DataFrame]:
    """Return the method :func:`evaluate_forecast_accuracy` picks and its full-history forecast."""
    history = History.of(silver)
    best_row = evaluate_forecast_accuracy(history).filter("chosen").first()
    method = best_row.method if best_row else FALLBACK_METHOD
    return method, forecast_with_method(history, method)
