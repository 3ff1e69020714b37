"""Batch ingestion of all affiliate shops' files, with failures isolated to their source."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.gold.demand import daily_demand
from shelfcast.quality.gate import enforce_quality_gate
from shelfcast.silver.landing import ValidatedFiles
from shelfcast.sources.feeds import Feed
from shelfcast.sources.tables import replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Stored outputs of a load: the loaded ``rows`` and the ``refused`` files with their reasons."""

    rows: DataFrame
    refused: DataFrame


def ingest_files(files: DataFrame, feed: Feed, folder: str) -> LoadResult:
    """Load a feed's valid files into a Silver table that records each row's source file."""
    validated = ValidatedFiles.of(files.filter(col("file_name") == feed.file_name))
    rejected = replace_table(
        validated.rejected(), f"{folder}/rejected_files/{feed.name}"
    )
    log.info("Rejected %d %s files", rejected.count(), feed.name)
    return LoadResult(
        replace_table(validated.load(feed), f"{folder}/silver/{feed.name}"), rejected
    )


def refresh_drops(files: DataFrame, folder: str) -> LoadResult:
    """Publish Gold, with ``drop_id``, for each drop whose four feed files are all valid.

    ``drop_id`` is added to every grouping and join key, so one query plan handles any number
    of shops while keeping their data separate.
    """
    validated = ValidatedFiles.of(files)
    blocked = replace_table(validated.blocked_drops(files), f"{folder}/blocked_drops")
    log.info("%d absent or bad files block their drops", blocked.count())
    silver = validated.silver_without(blocked)
    enforce_quality_gate(silver.sales)
    gold = daily_demand(silver, scope=["drop_id"])
    return LoadResult(
        replace_table(gold, f"{folder}/gold/daily_demand_by_drop"), blocked
    )
