"""Command-line interface. Job errors propagate so that schedulers see a non-zero exit code."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting.forest import DemandModel, score_profiles
from shelfcast.forecasting.horizon import FORECAST_SCHEMA, feature_profiles
from shelfcast.functions.dates import DateRange
from shelfcast.gold.incremental import IncrementalGold
from shelfcast.gold.storage import backfill_gold, read_gold
from shelfcast.inventory.replenishment import net_order_plan, stock_projection
from shelfcast.plans.affiliates import refresh_drops
from shelfcast.plans.dashboard import build_dashboard
from shelfcast.plans.forecast import (
    plan_orders_by_best_method,
    plan_orders,
    publish_forecast,
)
from shelfcast.plans.refresh import DEFAULT_RETRY, RetryPolicy, rebuild_silver, refresh
from shelfcast.plans.warehouse import Warehouse
from shelfcast.quality.gate import enforce_quality_gate
from shelfcast.quality.profiling import summarize_silver
from shelfcast.registry import get_named_queries
from shelfcast.reports.dashboard import with_order_labels
from shelfcast.session import build_session
from shelfcast.shop import Shop
from shelfcast.silver.cleaning import clean_feeds
from shelfcast.silver.privacy import pseudonymize
from shelfcast.sources.feed_files import FeedFolder
from shelfcast.sources.feeds import read_landing_files
from shelfcast.sources.tables import read_table
from shelfcast.streaming.clicks import ClickDedup, HourlyTraffic, UserVisits, ViewToCart
from shelfcast.streaming.demand import DemandNowcast, LiveGold
from shelfcast.streaming.sales import QualityMonitor, SalesToSilver, StockAlerts

Command = Callable[[SparkSession, argparse.Namespace], None]

_STREAMS = {
    "sales-to-silver": SalesToSilver,
    "quality-monitor": QualityMonitor,
    "stock-alerts": StockAlerts,
    "click-dedup": ClickDedup,
    "user-visits": UserVisits,
    "view-to-cart": ViewToCart,
}
_CATALOG_STREAMS = {"hourly-traffic": HourlyTraffic, "daily-demand": LiveGold}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    options.command(build_session(options.master), options)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check the feed files, rebuild Silver, apply the quality gate and publish Gold."""
    refresh(
        spark,
        _build_feed_folder(options),
        _build_warehouse(options),
        _build_retry_policy(options),
    )


def _load_silver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild only the Silver tables from the feed files."""
    result = rebuild_silver(
        spark, _build_feed_folder(options), _build_warehouse(options)
    )
    summarize_silver(result.silver, result.raw_rows).show()


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill Gold for a date range from the stored Silver tables."""
    warehouse = _build_warehouse(options)
    silver = warehouse.read_silver(spark)
    enforce_quality_gate(silver.sales)
    backfill_gold(silver, warehouse.gold_path, _build_date_range(options))


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge feed files containing the catalogue and one incremental batch into Gold."""
    batch = clean_feeds(lambda feed: _build_feed_folder(options).read(spark, feed))
    gold = IncrementalGold(spark, _build_warehouse(options).gold_folder)
    gold.merge(batch, options.delivery)
    if options.rebuild:
        gold.rebuild(batch.catalog)
    if options.compact:
        gold.compact()


def _forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the demand model on the stored Gold table and publish it with a seven-day forecast."""
    publish_forecast(spark, _build_warehouse(options))


def _best_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backtest all methods on the Silver tables and publish the best one's forecast and orders."""
    warehouse = _build_warehouse(options)
    with_order_labels(
        plan_orders_by_best_method(warehouse.read_silver(spark), warehouse)
    ).show()


def _replenish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Subtract stock on hand and open supplier orders from the stored forecast's targets."""
    forecast = read_table(
        spark, _build_warehouse(options).forecast_path, FORECAST_SCHEMA
    )
    shop = Shop(spark, options.data)
    plan_fn = stock_projection if options.by_day else net_order_plan
    _write_or_show(
        plan_fn(forecast, shop.stock_levels, shop.supplier_orders), options.output
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the whole Silver catalogue with the saved model."""
    warehouse = _build_warehouse(options)
    model = DemandModel.load(spark, warehouse.model_path)
    catalog = warehouse.read_silver(spark).catalog
    gold = read_gold(spark, warehouse.gold_path)
    _write_or_show(
        score_profiles(model, feature_profiles(catalog, gold)), options.output
    )


def _order_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh, forecast and publish next week's supplier order table."""
    orders = plan_orders(
        spark,
        _build_feed_folder(options),
        _build_warehouse(options),
        _build_retry_policy(options),
    )
    with_order_labels(orders).show()


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the dashboard reports from the stored Gold and forecast tables."""
    warehouse = _build_warehouse(options)
    dashboard = build_dashboard(
        spark, warehouse.gold_path, warehouse.forecast_path, options.category
    )
    if options.output:
        dashboard.publish(options.output)
        return
    for name, report in dashboard.reports.items():
        if name not in dashboard.suppressed:
            print(name)
            (with_order_labels(report) if name == "order_matrix" else report).show()


def _affiliates(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish Gold for each complete affiliate drop and list the incomplete ones."""
    refresh_drops(
        read_landing_files(spark, options.data), options.folder
    ).refused.show()


def _pseudonymize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace user ids in the Silver clicks with tokens derived from a secret key."""
    secret = options.secret_file.read_text(encoding="utf-8").strip()
    _write_or_show(
        pseudonymize(_build_warehouse(options).read_silver(spark).clicks, secret),
        options.output,
    )


def _nowcast(spark: SparkSession, options: argparse.Namespace) -> None:
    """Estimate demand for a date range from streaming clicks using the saved model."""
    warehouse = _build_warehouse(options)
    model = DemandModel.load(spark, warehouse.model_path)
    silver = warehouse.read_silver(spark)
    job = DemandNowcast(
        spark,
        options.folder,
        model,
        silver.catalog,
        silver.trends,
        _build_date_range(options),
    )
    job.watch(options.inbox, every=options.every).awaitTermination()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on raw Parquet files as they arrive in the input directory."""
    if options.job in _STREAMS:
        job = _STREAMS[options.job](spark, options.folder)
    elif options.data:
        catalog = Shop(spark, options.data).catalog
        job = _CATALOG_STREAMS[options.job](spark, options.folder, catalog)
    else:
        raise SystemExit(f"The {options.job} job needs --data for its catalogue")
    job.watch(options.inbox, every=options.every).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the named queries on a folder of raw feed tables."""
    _write_or_show(
        get_named_queries()[options.name](spark, options.data), options.output
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _build_feed_folder(options: argparse.Namespace) -> FeedFolder:
    return FeedFolder(options.feeds, options.json_lines)


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(options.warehouse, options.table_prefix)


def _build_date_range(options: argparse.Namespace) -> DateRange:
    return DateRange(options.first_day, options.last_day)


def _build_retry_policy(options: argparse.Namespace) -> RetryPolicy:
    return RetryPolicy(options.retries, options.retry_delay)


def _build_parser() -> argparse.ArgumentParser:
    feeds, warehouse, retry, date_range, output, streaming = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    feeds.add_argument("--feeds", required=True, help="folder of the four feeds' files")
    feeds.add_argument(
        "--json-lines", action="store_true", help="JSON has an object per line"
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="root of the published tables"
    )
    warehouse.add_argument(
        "--table-prefix", default="silver_", help="start of Silver table names"
    )
    retry.add_argument(
        "--retries", type=int, default=DEFAULT_RETRY.retries, help="per stage"
    )
    retry.add_argument(
        "--retry-delay",
        type=float,
        default=DEFAULT_RETRY.delay_seconds,
        help="in seconds",
    )
    date_range.add_argument("first_day", type=date.fromisoformat)
    date_range.add_argument("last_day", type=date.fromisoformat)
    output.add_argument(
        "--output", help="folder for the result; by default, print its first rows"
    )
    streaming.add_argument(
        "--inbox", required=True, help="has a subfolder per feed, such as sales"
    )
    streaming.add_argument(
        "--folder", required=True, help="for the job's tables and checkpoint"
    )
    streaming.add_argument(
        "--every", help='such as "5 minutes"; by default, catch up and stop'
    )

    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Retail demand jobs on Spark."
    )
    parser.add_argument("--master", help="Spark master, such as local[*]")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("refresh", _refresh, feeds, warehouse, retry)
    add_command("load-silver", _load_silver, feeds, warehouse)
    add_command("backfill", _backfill, date_range, warehouse)
    merge = add_command("merge", _merge, feeds, warehouse)
    merge.add_argument("delivery", help="a name for the delivery, such as its date")
    merge.add_argument(
        "--rebuild", action="store_true", help="apply the catalogue to all days"
    )
    merge.add_argument(
        "--compact", action="store_true", help="fold the changes into the days"
    )
    add_command("forecast", _forecast, warehouse)
    add_command("best-plan", _best_plan, warehouse)
    replenish = add_command("replenish", _replenish, warehouse, output)
    replenish.add_argument(
        "--data", required=True, help="holds stock_levels and supplier_orders"
    )
    replenish.add_argument(
        "--by-day", action="store_true", help="project the stock day by day"
    )
    add_command("score", _score, warehouse, output)
    add_command("order-plan", _order_plan, feeds, warehouse, retry)
    dashboard = add_command("dashboard", _dashboard, warehouse, output)
    dashboard.add_argument(
        "--category", help="limit the forecast reports to this category"
    )
    affiliates = add_command("affiliates", _affiliates)
    affiliates.add_argument(
        "--data", required=True, help="folder that holds landing_files"
    )
    affiliates.add_argument("--folder", required=True, help="for the tables to publish")
    pseudonymize_parser = add_command("pseudonymize", _pseudonymize, warehouse, output)
    pseudonymize_parser.add_argument(
        "--secret-file", type=Path, required=True, help="holds the token key"
    )
    stream = add_command("stream", _stream, streaming)
    stream.add_argument("job", choices=[*_STREAMS, *_CATALOG_STREAMS])
    stream.add_argument(
        "--data", help="folder of raw feed tables that holds the catalogue"
    )
    add_command("nowcast", _nowcast, date_range, warehouse, streaming)
    query = add_command("query", _query, output)
    query.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("--data", required=True, help="folder of raw feed tables")
    return parser
