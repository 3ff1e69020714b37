"""Tables stored as plain Parquet folders, readable by external tools."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfcast.session import session_option
from shelfcast.sources import folders

_WHOLE_TABLE_PARTITION = "edition=current"

# Used unless the session sets a codec. Compresses IDs and timestamps much better than Snappy.
_DEFAULT_CODEC = "zstd"


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been published."""


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*null_columns).limit(0)


def require_table(spark: SparkSession, path: str) -> None:
    """Raise :class:`MissingTableError` unless a table has been published at the path."""
    if not folders.exists(spark, path):
        raise MissingTableError(f"No table has been published at {path}")


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns of ``schema`` from a table, or raise :class:`MissingTableError`."""
    require_table(spark, path)
    return _read_folders(spark, path, schema, [path])


def _read_folders(
    spark: SparkSession, base_path: str, schema: str, paths: list[str]
) -> DataFrame:
    if not paths:
        return create_empty_dataframe(spark, schema)
    # Cap partition discovery parallelism; by default Spark runs one listing task per folder.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with session_option(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    ):
        df = spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
    return df.select(*StructType.fromDDL(schema).names)


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing. Other errors propagate."""
    try:
        return read_table(spark, path, schema)
    except MissingTableError:
        return create_empty_dataframe(spark, schema)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and return the stored rows. A failed job leaves existing data intact.

    The rows are written as a single partition, which Spark stages and commits once complete.
    """
    spark, (column, value) = rows.sparkSession, _WHOLE_TABLE_PARTITION.split("=")
    existing_partitions = [
        name
        for name in folders.list_names(spark, path)
        if name == _WHOLE_TABLE_PARTITION
    ]
    snapshot = folders.FolderSnapshot(spark, path, existing_partitions)
    _overwrite_partitions(rows.withColumn(column, lit(value)), path, column)
    for folder in snapshot.unchanged():
        _overwrite_folder(rows.limit(0), f"{path}/{folder}")
    return spark.read.schema(rows.schema).parquet(path).drop(column)


def _overwrite_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    codec = rows.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", _DEFAULT_CODEC
    )
    writer.parquet(path, partitionBy=partition_by, compression=codec)


def _overwrite_folder(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_named_table(rows: DataFrame, table_name: str, path: str) -> DataFrame:
    """Overwrite a table, register it in the Spark catalog and return the stored rows."""
    spark = rows.sparkSession
    stored_df = replace_table(rows, path)
    # Qualify the path, since the catalog resolves relative paths against its own directory.
    location = folders.qualify_path(spark, f"{path}/{_WHOLE_TABLE_PARTITION}")
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table_name})
    spark.catalog.createTable(table_name, location, "parquet", stored_df.schema)
    return stored_df


def read_whole_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`replace_table` with its original columns."""
    require_table(spark, path)
    return spark.read.parquet(f"{path}/{_WHOLE_TABLE_PARTITION}")


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by a date or integer column and updated by rewriting partitions.

    Writes use dynamic partition overwrite: new files are staged and committed only after
    the whole job succeeds, so a failed job leaves the table unchanged.

    Attributes:
        partition_by: The partition column, which must never be null.
        sort_by: The columns used to sort rows within each file.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str
    sort_by: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        """The table's column names in schema order."""
        return StructType.fromDDL(self.schema).names

    def is_new(self) -> bool:
        """Return whether the table has no partitions yet."""
        return not self._folders()

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame before the first write."""
        return read_table_or_empty(self.spark, self.path, self.schema)

    def read_partitions(self, partition_values: Iterable[object]) -> DataFrame:
        """Read the given partitions without listing files in any other partition."""
        paths = [
            f"{self.path}/{folder}" for folder in self._folders_of(partition_values)
        ]
        return _read_folders(self.spark, self.path, self.schema, paths)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._overwrite(rows, self._folders())

    def replace_partitions(
        self, rows: DataFrame, partition_values: Iterable[object]
    ) -> None:
        """Overwrite the given partitions with ``rows``, which must all belong to them."""
        self._overwrite(rows, self._folders_of(partition_values))

    def merge(self, rows: DataFrame, keys_df: DataFrame) -> None:
        """Delete the existing rows that match ``keys_df`` and insert ``rows``.

        ``keys_df`` must contain the key of every inserted row. Its columns form the merge key,
        which must include the partition column and contain no nulls. Only the partitions in
        ``keys_df`` are read and rewritten. The merge is idempotent.
        """
        partition_values = [
            value for (value,) in keys_df.select(self.partition_by).distinct().collect()
        ]
        if not partition_values:
            return
        unchanged_df = self.read_partitions(partition_values).join(
            keys_df, keys_df.columns, "left_anti"
        )
        self.replace_partitions(unchanged_df.unionByName(rows), partition_values)

    def _folders(self) -> list[str]:
        names = folders.list_names(self.spark, self.path)
        return [name for name in names if name.startswith(f"{self.partition_by}=")]

    def _folders_of(self, partition_values: Iterable[object]) -> list[str]:
        target_folders = {f"{self.partition_by}={value}" for value in partition_values}
        return [name for name in self._folders() if name in target_folders]

    def _overwrite(self, rows: DataFrame, target_folders: list[str]) -> None:
        snapshot = folders.FolderSnapshot(self.spark, self.path, target_folders)
        # Rebalancing splits large partitions across tasks. Keep small ones spread over all cores:
        # coalescing them into one task would serialize the writes without reducing the file count.
        with session_option(
            rows.sparkSession,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            "16k",
        ):
            rebalanced_df = rows.select(*self.columns).hint(
                "rebalance", self.partition_by
            )
            sorted_df = rebalanced_df.sortWithinPartitions(
                self.partition_by, *self.sort_by
            )
            _overwrite_partitions(sorted_df, self.path, self.partition_by)
        # Dynamic overwrite skips partitions with no incoming rows, so truncate those explicitly.
        for folder in snapshot.unchanged():
            empty_df = create_empty_dataframe(self.spark, self.schema).drop(
                self.partition_by
            )
            _overwrite_folder(empty_df, f"{self.path}/{folder}")


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one folder per batch, making batch replays idempotent."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, rows: DataFrame, batch_id: int | str) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return its stored rows."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", str(batch_id)):
            raise ValueError(
                f"A batch name becomes a folder name, which {batch_id!r} cannot be"
            )
        columns = StructType.fromDDL(self.schema).names
        return _overwrite_folder(rows.select(*columns), f"{self.path}/batch={batch_id}")

    def read(self, batch_ids: Iterable[int | str] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        if batch_ids is None:
            return read_table_or_empty(self.spark, self.path, self.schema)
        paths = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        return _read_folders(self.spark, self.path, self.schema, paths)
