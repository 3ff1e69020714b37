"""Replay historical data through a streaming job, for backfills or testing."""

import math
import sys
from collections.abc import Iterator
from datetime import date
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.dates import DateRange
from shelfcast.session import session_option
from shelfcast.shop import Shop
from shelfcast.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)

# Tracking the state row count costs a lookup per write, and a replay reports no progress metrics.
_TRACK_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)
# A no-data micro-batch would only evict state, which the next non-empty batch does anyway.
_NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"


def replay(
    job: Job,
    shop: Shop,
    input_dir: str,
    sittings: int = 3,
    batch_rows: int | None = None,
) -> Job:
    """Replay a shop's feeds through a job in arrival order, and return the job.

    The arrival dates are split into runs. Each run writes its rows to ``<input_dir>/<feed name>``,
    and the job resumes from its checkpoint, processes them and stops. Afterwards it can continue
    with new files in the same directory.

    Args:
        sittings: Minimum number of runs, provided there are enough arrival dates.
        batch_rows: Row limit for combining arrival dates into one run, so the job's state does
            not grow with the history. Defaults to the job's own limit.
    """
    raw_tables = {feed: shop.raw(feed) for feed in job.feeds}
    arrivals = reduce(
        DataFrame.union, (df.select("landed_on") for df in raw_tables.values())
    )
    counts_by_date = dict(sorted(arrivals.groupBy("landed_on").count().collect()))
    batch_rows = (
        batch_rows
        or job.replay_rows_per_core * shop.spark.sparkContext.defaultParallelism
    )
    for run_dates in _group_nights_into_runs(
        counts_by_date, math.ceil(len(counts_by_date) / sittings), batch_rows
    ):
        for feed, df in raw_tables.items():
            run_df = df.filter(col("landed_on").between(run_dates[0], run_dates[-1]))
            run_df.write.mode("append").parquet(
                f"{input_dir}/{feed.name}", compression="zstd"
            )
        # Files that mix arrival dates must form one batch; a single date's can come in any order.
        batch_bytes = sys.maxsize if len(run_dates) > 1 else None
        _process_available_files(
            job.for_backlog(DateRange(run_dates[0], run_dates[-1])),
            input_dir,
            batch_bytes,
        )
    return job


def _process_available_files(
    job: StreamJob, input_dir: str, batch_bytes: int | None
) -> None:
    with (
        session_option(job.spark, _TRACK_STATE_ROWS_SETTING, "false"),
        session_option(job.spark, _NO_DATA_BATCHES_SETTING, "false"),
    ):
        job.watch(input_dir, batch_bytes=batch_bytes).awaitTermination()


def _group_nights_into_runs(
    counts_by_date: dict[date, int], max_dates: int, max_rows: int
) -> Iterator[list[date]]:
    run_dates, total_rows = [], 0
    for arrival_date, count in counts_by_date.items():
        if run_dates and (len(run_dates) == max_dates or total_rows + count > max_rows):
            yield run_dates
            run_dates, total_rows = [], 0
        run_dates.append(arrival_date)
        total_rows += count
    if run_dates:
        yield run_dates
