"""Nightly full refresh of Silver and Gold from the feed files."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shelfcast.gold.demand import daily_demand
from shelfcast.gold.storage import publish_gold
from shelfcast.operators.parallel import map_concurrently
from shelfcast.plans.warehouse import Warehouse
from shelfcast.quality.gate import enforce_quality_gate
from shelfcast.quality.presence import audit_folder, require_feeds
from shelfcast.silver.cleaning import CLEANERS, SilverTables
from shelfcast.sources.feed_files import FeedFolder
from shelfcast.sources.feeds import FEEDS, Feed
from shelfcast.sources.scratch import Scratch

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Retry count and delay between attempts for a failed stage."""

    retries: int = 2
    delay_seconds: float = 300.0

    def run(self, stage: str, func: Callable[[], Result]) -> Result:
        """Call ``func``, retrying on failure. An error in the final attempt is propagated."""
        for attempt in range(1, self.retries + 1):
            try:
                return func()
            except Exception as error:
                log.warning("Attempt %d to %s failed: %s", attempt, stage, error)
                time.sleep(self.delay_seconds)
        return func()


DEFAULT_RETRY = RetryPolicy()


@dataclass(frozen=True)
class SilverLoadResult:
    """The stored Silver tables and the raw input row count for each."""

    silver: SilverTables
    raw_rows: dict[str, int]


def rebuild_silver(
    spark: SparkSession, feeds: FeedFolder, warehouse: Warehouse
) -> SilverLoadResult:
    """Overwrite the four Silver tables with the cleaned contents of the feed files.

    All feeds are parsed first, so a corrupt file is detected before any table is modified.
    """
    tables, raw_counts = {}, {}

    def load_feed(feed: Feed, raw_df: DataFrame) -> None:
        observation = Observation()
        cleaned = CLEANERS[feed](raw_df.observe(observation, count("*").alias("rows")))
        tables[feed.name] = warehouse.replace_silver(feed, cleaned)
        raw_counts[feed.name] = observation.get["rows"]
        log.info("Rebuilt Silver %s from %d raw rows", feed.name, raw_counts[feed.name])

    with Scratch("zstd") as scratch:
        run_concurrently = partial(map_concurrently, spark, at_once=len(FEEDS))
        parsed = run_concurrently(
            lambda feed: (feed, feeds.read(spark, feed, scratch)), FEEDS
        )
        run_concurrently(lambda pair: load_feed(*pair), parsed)
    return SilverLoadResult(SilverTables(**tables), raw_counts)


def refresh(
    spark: SparkSession,
    feeds: FeedFolder,
    warehouse: Warehouse,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> int:
    """Check feeds, rebuild Silver, enforce the quality gate, publish Gold and return its row count.

    Every run is a full rebuild, so an interrupted run can be recovered by rerunning it.
    Readers see the previous Gold table until the last stage succeeds.
    """
    retry.run("check the feeds", lambda: require_feeds(audit_folder(spark, feeds)))
    silver = retry.run(
        "rebuild Silver", lambda: rebuild_silver(spark, feeds, warehouse)
    ).silver
    retry.run("pass the quality gate", lambda: enforce_quality_gate(silver.sales))
    gold = daily_demand(silver)
    row_count = retry.run(
        "publish Gold", lambda: publish_gold(gold, warehouse.gold_path)
    )
    log.info(
        "Refresh succeeded: Gold has %d rows and is ready for forecasting", row_count
    )
    return row_count
