"""Time-series reports computed from a directory of raw feed tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import DateRange
from shelfcast.series import history, patterns, seasonality, smoothing, stock_policy
from shelfcast.series.lost_sales import estimate_lost_sales
from shelfcast.shop import Shop
from shelfcast.silver.products import catalog_history


def demand_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales and traffic for every listed product, including inactive days."""
    return Shop(spark, data_dir).activity_calendar.every_day()


def demand_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag and rolling features per product and day, using only prior days."""
    return history.build_lag_features(Shop(spark, data_dir).activity_calendar)


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a product's sales far exceeded its trailing four-week baseline."""
    return history.detect_demand_spikes(Shop(spark, data_dir).sales_calendar)


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-of-week demand seasonality per category."""
    return seasonality.weekday_seasonality(Shop(spark, data_dir).sales_calendar)


def trend_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return popularity per category and trading day, forward-filled for up to a week."""
    shop = Shop(spark, data_dir)
    date_range = DateRange.of(shop.sales, "sale_date")
    return seasonality.fill_trend_gaps(shop.catalog, shop.trends, date_range)


def trend_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each category's sales with web popularity lagged by up to a week."""
    shop = Shop(spark, data_dir)
    return seasonality.trend_correlation(shop.sales_calendar, shop.trends)


def stock_margin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 50% safety margin per product, reporting shortage frequency and excess stock."""
    return stock_policy.margin_backtest(Shop(spark, data_dir).sales_calendar)


def service_level_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's weekly stock at a 95% service level and under the 50% margin."""
    return stock_policy.service_level_stock(Shop(spark, data_dir).sales_calendar)


def smoothed_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days per product using exponential smoothing with weekly seasonality."""
    return smoothing.smoothed_forecast(Shop(spark, data_dir).sales_calendar)


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a daily demand rate per product with a method suited to intermittent demand."""
    return smoothing.forecast_intermittent_demand(Shop(spark, data_dir).sales_calendar)


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's demand by frequency and variability, to choose a forecast method."""
    return patterns.demand_patterns(Shop(spark, data_dir).sales_calendar)


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily demand before and after each list price change."""
    shop = Shop(spark, data_dir)
    versions = catalog_history(shop.catalog, shop.catalog_updates)
    return patterns.price_change_effect(shop.sales_calendar, versions)


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the units and revenue lost on each day of a likely stock-out."""
    return estimate_lost_sales(Shop(spark, data_dir).activity_calendar)
