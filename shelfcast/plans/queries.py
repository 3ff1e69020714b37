"""Entry points that run publishing jobs on raw feed tables, each in its own scratch warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.forecasting.horizon import baseline_forecast
from shelfcast.gold.storage import get_gold_table
from shelfcast.plans.affiliates import ingest_files, refresh_drops
from shelfcast.plans.dashboard import build_dashboard
from shelfcast.plans.forecast import plan_orders_by_best_method, publish_forecast
from shelfcast.plans.warehouse import Warehouse
from shelfcast.shop import Shop
from shelfcast.silver.landing import ValidatedFiles
from shelfcast.sources.feeds import CLICKS, SALES, read_landing_files
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import replace_table


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the seven-day forecast of units and target stock per product."""
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    get_gold_table(spark, warehouse.gold_path).replace(Shop(spark, data_dir).gold)
    return publish_forecast(spark, warehouse).forecast


def best_method_order_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier order table for the forecast method with the best backtest result."""
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    return plan_orders_by_best_method(Shop(spark, data_dir).silver, warehouse)


def dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard control totals with both source tables present and with each one missing."""
    folder = create_scratch_folder(spark, "dashboard")
    gold_path, forecast_path, missing_path = (
        f"{folder}/{name}" for name in ("gold", "forecast", "unpublished")
    )
    replace_table(
        baseline_forecast(replace_table(Shop(spark, data_dir).gold, gold_path)),
        forecast_path,
    )
    paths_by_state = {
        "complete": (gold_path, forecast_path),
        "no_forecast": (gold_path, missing_path),
        "no_gold": (missing_path, forecast_path),
    }

    def get_control_totals(state: str) -> DataFrame:
        dashboard = build_dashboard(spark, *paths_by_state[state])
        return dashboard.control_totals().select(lit(state).alias("state"), "*")

    return reduce(DataFrame.union, map(get_control_totals, paths_by_state))


def ingest_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid sales from all valid affiliate CSV files, recording the source drop and file."""
    files = read_landing_files(spark, data_dir)
    return ingest_files(files, SALES, create_scratch_folder(spark, "affiliates")).rows


def ingest_click_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest clicks from all valid affiliate JSON files, recording the source drop and file."""
    files = read_landing_files(spark, data_dir)
    return ingest_files(files, CLICKS, create_scratch_folder(spark, "affiliates")).rows


def refresh_each_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold for every complete, valid affiliate drop."""
    files = read_landing_files(spark, data_dir)
    return refresh_drops(files, create_scratch_folder(spark, "affiliates")).rows


def blocked_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing or invalid files that block each affiliate's drop and must be resent."""
    files = read_landing_files(spark, data_dir)
    return ValidatedFiles.of(files).blocked_drops(files)
