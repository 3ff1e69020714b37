"""Inventory reports and plans computed from a directory of raw tables.

The plans here use the weekday baseline forecast, so they do not require a trained model.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting.horizon import baseline_forecast
from shelfcast.inventory import audit, purchases, replenishment, stockouts
from shelfcast.series.lost_sales import estimate_lost_sales
from shelfcast.shop import Shop
from shelfcast.silver.products import catalog_history
from shelfcast.sources.scratch import materialize

log = logging.getLogger(__name__)


def net_order_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's order quantity: next week's target minus stock and open orders."""
    return replenishment.net_order_plan(*_load_planning_tables(Shop(spark, data_dir)))


def stock_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each product's stock through next week, including its stockout date."""
    return replenishment.stock_projection(*_load_planning_tables(Shop(spark, data_dir)))


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockouts with their traffic, and log how many the lost sales estimate detects."""
    periods_df, outcomes_df = _build_stockout_tables(Shop(spark, data_dir))
    outcome_counts = dict(outcomes_df.groupBy("outcome").count().collect())
    log.info(
        "The lost sales estimate finds %d stock-outs, misses %d and raises %d false alarms",
        *(
            outcome_counts.get(outcome, 0)
            for outcome in ("found", "missed", "false_alarm")
        ),
    )
    return periods_df


def lost_sales_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stockouts the lost sales estimate detected or missed, and its false positives."""
    return _build_stockout_tables(Shop(spark, data_dir))[1]


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock changes that neither supplier receipts nor recorded sales explain."""
    shop = Shop(spark, data_dir)
    return audit.stock_reconciliation(
        shop.sales_calendar, shop.stock_levels, shop.supplier_orders
    )


def supplier_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's on-time in-full (OTIF) rate and actual lead times."""
    return purchases.compute_supplier_reliability(Shop(spark, data_dir).supplier_orders)


def stock_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of the stock on hand and its value at list price."""
    shop = Shop(spark, data_dir)
    catalog_versions_df = catalog_history(shop.catalog, shop.catalog_updates)
    return audit.compute_stock_aging(
        catalog_versions_df, shop.stock_levels, shop.supplier_orders
    )


def _load_planning_tables(shop: Shop) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        materialize(baseline_forecast(shop.stored_gold)),
        shop.stock_levels,
        shop.supplier_orders,
    )


def _build_stockout_tables(shop: Shop) -> tuple[DataFrame, DataFrame]:
    calendar = shop.activity_calendar.stored()
    periods_df = materialize(
        stockouts.find_stockout_periods(calendar, shop.stock_levels)
    )
    return periods_df, stockouts.evaluate_lost_sales_estimate(
        periods_df, estimate_lost_sales(calendar)
    )
