"""Business reports computed from a directory of raw feed tables.

The forecast reports here use the weekday baseline, so they do not require a trained model.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting.horizon import baseline_forecast
from shelfcast.functions.dates import DAYS_PER_WEEK, DateRange
from shelfcast.reports import dashboard, estimates, merchandising
from shelfcast.shop import Shop


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, units, views and cart rate, with their display labels."""
    return dashboard.kpi_summary(Shop(spark, data_dir).gold)


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revenue time series."""
    return dashboard.revenue_by_day(Shop(spark, data_dir).gold)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue and share of the total."""
    return dashboard.revenue_by_category(Shop(spark, data_dir).gold)


def forecast_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories in the forecast, with their product counts."""
    return dashboard.forecast_categories(
        baseline_forecast(Shop(spark, data_dir).stored_gold)
    )


def forecast_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next week's daily predicted units, per category and in total."""
    return dashboard.forecast_by_day(
        baseline_forecast(Shop(spark, data_dir).stored_gold)
    )


def order_matrix(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Return next week's demand and target stock per product."""
    return dashboard.order_matrix(
        baseline_forecast(Shop(spark, data_dir).stored_gold), category
    )


def rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 30-day KPIs for each date, with growth over the previous 30 days."""
    return merchandising.rolling_kpis(Shop(spark, data_dir).gold)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales and traffic per category, with subtotals and a grand total."""
    return merchandising.revenue_rollup(Shop(spark, data_dir).gold)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per category and week."""
    return merchandising.top_products(Shop(spark, data_dir).gold)


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class by cumulative revenue, to prioritize stock planning."""
    shop = Shop(spark, data_dir)
    return merchandising.abc_classes(shop.catalog, shop.sales)


def dormant_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with no sales in the last four weeks, and their traffic in that period."""
    shop = Shop(spark, data_dir)
    lookback = DateRange.of(shop.sales, "sale_date").ending(4 * DAYS_PER_WEEK)
    clicks = shop.clicks_during(lookback)
    return merchandising.dormant_products(shop.catalog, shop.sales, clicks, lookback)


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day distinct viewers per category."""
    shop = Shop(spark, data_dir)
    return estimates.estimate_weekly_reach(shop.catalog, shop.clicks)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale amount quantiles for use as outlier detection thresholds."""
    shop = Shop(spark, data_dir)
    return estimates.estimate_amount_quantiles(shop.catalog, shop.sales)


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with a disproportionate share of each week's views."""
    return estimates.find_hot_products(Shop(spark, data_dir).clicks)
