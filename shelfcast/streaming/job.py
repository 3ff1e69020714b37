"""Base class and default Spark configuration for streaming jobs."""

from abc import ABC, abstractmethod
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.functions.dates import DateRange
from shelfcast.session import is_local, session_option
from shelfcast.sources.feeds import Feed, stream_feed

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_BATCH_BYTES_PER_CORE = 32 << 20


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint under one folder.

    Every sink is idempotent, so a batch that is replayed after a failure is counted only once.

    Attributes:
        feeds: The raw feeds that :meth:`start` takes as streams, in this order.
        replay_rows_per_core: Row limit per core for a replay batch, sized by the state it creates.
    """

    feeds: tuple[Feed, ...]
    replay_rows_per_core = 1_000_000

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.checkpoint = f"{folder}/checkpoint"

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Trigger at an interval such as ``"5 minutes"``, or process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(*streams).option("checkpointLocation", self.checkpoint)
        with ExitStack() as stack:
            for name, default in _default_options(
                self.spark, keeps_running=bool(every)
            ).items():
                value = self.spark.conf.get(name, default)
                stack.enter_context(session_option(self.spark, name, value))
            return writer.trigger(**trigger).start()

    def watch(
        self, input_dir: str, every: str | None = None, batch_bytes: int | None = None
    ) -> StreamingQuery:
        """Start the job on the raw Parquet files that arrive under ``<input_dir>/<feed name>``.

        State is evicted only between batches, so a backlog is processed a few files at a time,
        oldest first. A file must therefore not contain an earlier ``landed_on`` than an older file.

        Args:
            batch_bytes: Maximum bytes read per feed in each batch. Defaults to 32 MiB per core.
        """
        max_bytes = (
            batch_bytes
            or _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        streams = (
            stream_feed(self.spark, f"{input_dir}/{f.name}", f, max_bytes)
            for f in self.feeds
        )
        return self.start(*streams, every=every)

    def for_backlog(self, arrival_dates: DateRange) -> "StreamJob":
        """Return the job configured for one run over files that arrived within ``arrival_dates``.

        Later files must not arrive before the last of these dates, so a job may keep less state.
        """
        return self

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result for all data processed so far."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink."""


def _default_options(spark: SparkSession, keeps_running: bool) -> dict[str, str]:
    """Return the Spark options that a job uses unless the session overrides them."""
    options = {
        # Merging session windows within each task avoids shuffling every click from a bot.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        # Several days of click state would not fit on the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        # Only long-running jobs compact their changelogs into snapshots. An availableNow job
        # would have to replay every change since its first run on each start.
        _CHANGELOG_CHECKPOINTING_SETTING: str(keeps_running).lower(),
    }
    if is_local(spark):
        # Each shuffle partition has its own state store, and small partitions are not coalesced.
        options["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return options
