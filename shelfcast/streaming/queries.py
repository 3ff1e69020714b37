"""Queries that replay a folder of raw feed tables through a streaming job and return its result."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting.evaluation import last_week, split_train_test
from shelfcast.forecasting.forest import DemandModel
from shelfcast.shop import Shop
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.streaming.clicks import ClickDedup, HourlyTraffic, UserVisits, ViewToCart
from shelfcast.streaming.demand import DemandNowcast, LiveGold
from shelfcast.streaming.job import StreamJob
from shelfcast.streaming.replay import replay
from shelfcast.streaming.sales import QualityMonitor, SalesToSilver, StockAlerts


def stream_sales_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver sales, appended batch by batch across restarts."""
    return _replay_and_read(Shop(spark, data_dir), SalesToSilver)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid amount counts per delivery, with an alert if they exceed 10% of its rows."""
    return _replay_and_read(Shop(spark, data_dir), QualityMonitor)


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times when a product's weekly units exceeded the target from the previous week."""
    return _replay_and_read(Shop(spark, data_dir), StockAlerts)


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view and cart add counts per category and hour."""
    shop = Shop(spark, data_dir)
    return _replay_and_read(shop, HourlyTraffic, shop.catalog)


def stream_click_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated clickstream."""
    return _replay_and_read(Shop(spark, data_dir), ClickDedup)


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each identified user's visits, sessionized with a 30-minute inactivity gap."""
    return _replay_and_read(Shop(spark, data_dir), UserVisits)


def stream_view_to_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view with the first cart add that followed within ten minutes, if any."""
    return _replay_and_read(Shop(spark, data_dir), ViewToCart)


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold table, updated incrementally by streaming the three nightly feeds."""
    shop = Shop(spark, data_dir)
    return _replay_and_read(shop, LiveGold, shop.catalog)


def stream_demand_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's units per product and day, estimated from clicks alone."""
    shop = Shop(spark, data_dir)
    nowcast_range = last_week(shop.stored_gold)
    train_df, _ = split_train_test(shop.stored_gold, nowcast_range)
    return _replay_and_read(
        shop,
        DemandNowcast,
        DemandModel.fit(train_df),
        shop.catalog,
        shop.trends,
        nowcast_range,
    )


def _replay_and_read(
    shop: Shop, job_class: type[StreamJob], *job_args: object
) -> DataFrame:
    folder = create_scratch_folder(shop.spark, "stream")
    return replay(
        job_class(shop.spark, folder, *job_args), shop, f"{folder}/inbox"
    ).read()
