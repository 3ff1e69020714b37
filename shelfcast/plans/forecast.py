"""Jobs that build the forecast and supplier order table from the published Gold table."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.forecasting.accuracy import forecast_with_best_method
from shelfcast.forecasting.forest import (
    DEFAULT_FOREST,
    DemandModel,
    ForestSettings,
    forecast_with_model,
)
from shelfcast.forecasting.horizon import PRODUCT_COLUMNS
from shelfcast.gold.storage import read_gold
from shelfcast.operators.parallel import map_concurrently
from shelfcast.plans.refresh import DEFAULT_RETRY, RetryPolicy, refresh
from shelfcast.plans.warehouse import Warehouse
from shelfcast.reports.dashboard import order_matrix
from shelfcast.silver.cleaning import SilverTables
from shelfcast.sources.feed_files import FeedFolder
from shelfcast.sources.scratch import scratch_scope
from shelfcast.sources.tables import replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForecastRun:
    """The stored forecast and its run metrics."""

    forecast: DataFrame
    forecast_rows: int
    train_rows: int
    train_r2: float | None


def publish_forecast(
    spark: SparkSession, warehouse: Warehouse, settings: ForestSettings = DEFAULT_FOREST
) -> ForecastRun:
    """Train on the full Gold table, then save the model and overwrite the stored forecast.

    Raises:
        MissingTableError: Gold has not been published.
    """
    gold = read_gold(spark, warehouse.gold_path)
    model = DemandModel.fit(gold, settings)
    steps = [
        partial(model.rows_and_r2, gold),
        partial(
            replace_table, forecast_with_model(model, gold), warehouse.forecast_path
        ),
    ]
    if model.is_trained:
        steps.append(partial(model.save, warehouse.model_path))
    (train_rows, train_r2), forecast, *_ = map_concurrently(
        spark, lambda step: step(), steps
    )
    log.info("Trained the demand model on %d rows, R squared %s", train_rows, train_r2)

    run = ForecastRun(forecast, forecast.count(), train_rows, train_r2)
    log.info(
        "Published %d forecast rows at %s", run.forecast_rows, warehouse.forecast_path
    )
    return run


def plan_orders(
    spark: SparkSession,
    feeds: FeedFolder,
    warehouse: Warehouse,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> DataFrame:
    """Refresh and forecast, then publish and return the order table. Abort if the refresh fails."""
    refresh(spark, feeds, warehouse, retry)
    forecast = publish_forecast(spark, warehouse).forecast
    return replace_table(order_matrix(forecast), warehouse.order_plan_path)


def plan_orders_by_best_method(silver: SilverTables, warehouse: Warehouse) -> DataFrame:
    """Publish the forecast and order table using the method with the best backtest result.

    Returns:
        The stored order table, including a ``method`` column.
    """
    with scratch_scope():
        method, forecast = forecast_with_best_method(silver)
        forecast = replace_table(forecast, warehouse.forecast_path)
    log.info("The %s method won the backtest and forecasts next week", method)
    orders = order_matrix(forecast).select(
        *PRODUCT_COLUMNS, lit(method).alias("method"), "predicted_units", "target_stock"
    )
    return replace_table(orders, warehouse.order_plan_path)
