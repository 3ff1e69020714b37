"""Scratch storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import is_local, session_option
from shelfcast.sources.folders import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCOPE: ContextVar["Scratch | None"] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured for intermediate data.

    The setting is required except in local mode, which falls back to the system temp directory.
    """
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if folder:
        return folder.rstrip("/")
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared folder. It is deleted on application exit."""
    return _create_temporary_folder(spark, label).path


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write rows to a scratch table and read them back.

    This truncates the lineage of a result reused by several steps. The Parquet copy also provides
    size statistics for join planning and supports column pruning. It is retained until the
    enclosing :func:`scratch_scope` exits, or until application exit if there is no scope.
    """
    return (_SCOPE.get() or Scratch()).store(rows, partition_by)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete everything materialized in the block on exit. Write out results before exiting."""
    with Scratch() as scratch:
        token = _SCOPE.set(scratch)
        try:
            yield
        finally:
            _SCOPE.reset(token)


class Scratch:
    """A set of scratch tables, each deleted when released or when the context exits."""

    def __init__(self, compression: str | None = None) -> None:
        self._compression = compression
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(
        self, rows: DataFrame, partition_by: str | None = None, rows_per_file: int = 0
    ) -> DataFrame:
        """Write rows to Parquet and read them back, cleaning up their shuffle files immediately."""
        spark = rows.sparkSession
        folder = _create_temporary_folder(spark, "step")
        path = f"{folder.path}/rows"
        writer = rows.write.option("maxRecordsPerFile", rows_per_file)
        with session_option(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            writer.parquet(
                path, partitionBy=partition_by, compression=self._compression
            )
        stored_df = spark.read.schema(rows.schema).parquet(path)
        stored_df = stored_df.select(*rows.columns) if partition_by else stored_df
        self._folders[stored_df] = folder
        return stored_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()


def _create_temporary_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(
        spark, get_shared_folder(spark), f"shelfcast-{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows on the executors until the context exits. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
