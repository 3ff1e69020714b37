"""Merge-on-read tables whose merge cost scales with the incoming rows, not the table size.

Merges append to a change log in the table's ``_changes`` folder, and reads apply that log to the
base partitions. The log is compacted into the base after a set number of merges. Tools that read
the folder as plain Parquet ignore the log and see the table as of the last compaction.

Applying a change is idempotent, so a job interrupted at any point can safely be rerun.
Compacted changes are never read again and may be expired.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfcast.operators.upsert import deduplicate_by_key, upsert
from shelfcast.sources import folders
from shelfcast.sources.tables import BatchTable, PartitionedTable

MAX_PENDING_CHANGES = 16


class ChangeLogTable(ABC):
    """A ``base`` table with a sequentially numbered change log. Supports one writer at a time."""

    def __init__(
        self, base: PartitionedTable, log_schema: str, max_pending: int
    ) -> None:
        self.path = base.path
        self._base = base
        self._spark = base.spark
        self._max_pending = max_pending
        self._log = BatchTable(
            base.spark, f"{base.path}/_changes", f"{log_schema}, change int"
        )

    def is_new(self) -> bool:
        """Return whether the table has no base partitions and no pending changes."""
        return self._base.is_new() and not self.pending()

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        pending_ids = self.pending()
        return (
            self._overlay(self._log.read(pending_ids))
            if pending_ids
            else self._base.read()
        )

    def pending(self) -> range:
        """Return the IDs of changes that are committed but not yet compacted."""
        return range(self._last("folded") + 1, self._last("complete") + 1)

    def compact(self) -> None:
        """Compact pending changes into the affected base partitions."""
        if pending_ids := self.pending():
            self._fold(self._log.read(pending_ids))
            self._mark("folded", pending_ids[-1])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._base.replace(df)
        if pending_ids := self.pending():
            self._mark("folded", pending_ids[-1])

    def replace_partitions(
        self, df: DataFrame, partition_values: Iterable[object]
    ) -> None:
        """Overwrite the given partitions with ``df``. All rows must belong to those partitions."""
        self.compact()
        self._base.replace_partitions(df, partition_values)

    def _append(self, df: DataFrame) -> None:
        change_id = self._last("complete") + 1
        self._log.append(df.withColumn("change", lit(change_id)), change_id)
        self._mark("complete", change_id)
        if len(self.pending()) >= self._max_pending:
            self.compact()

    def _last(self, state: str) -> int:
        markers = folders.list_names(self._spark, f"{self._log.path}/{state}")
        return max(map(int, markers), default=0)

    def _mark(self, state: str, change_id: int) -> None:
        folders.touch(self._spark, f"{self._log.path}/{state}/{change_id}")

    @abstractmethod
    def _overlay(self, changes_df: DataFrame) -> DataFrame:
        """Return the base rows with the changes applied, without writing them."""

    @abstractmethod
    def _fold(self, changes_df: DataFrame) -> None:
        """Write the changes to the base table."""


class KeyedTable(ChangeLogTable):
    """A table whose merges replace all rows for the given keys."""

    def __init__(
        self,
        base: PartitionedTable,
        key: Sequence[str],
        max_pending: int = MAX_PENDING_CHANGES,
    ) -> None:
        super().__init__(base, f"{base.schema}, deletes boolean", max_pending)
        self._key = list(key)

    def merge(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Merge like :meth:`PartitionedTable.merge`, but write only the given rows and keys."""
        deletes_df = keys_df.withColumn("deletes", lit(True))
        inserts_df = df.withColumn("deletes", lit(False))
        self._append(inserts_df.unionByName(deletes_df, allowMissingColumns=True))

    def _overlay(self, changes_df: DataFrame) -> DataFrame:
        inserts_df, keys_df = self._net(changes_df)
        unchanged_df = self._base.read().join(keys_df, self._key, "left_anti")
        return inserts_df.unionByName(unchanged_df)

    def _fold(self, changes_df: DataFrame) -> None:
        self._base.merge(*self._net(changes_df))

    def _net(self, changes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Collapse the changes into the rows and keys of a single equivalent merge."""
        latest_df = (
            changes_df.filter("deletes")
            .groupBy(*self._key)
            .agg(F.max("change").alias("change"))
        )
        inserts_df = changes_df.filter("NOT deletes").join(
            latest_df, latest_df.columns, "left_semi"
        )
        return inserts_df.select(*self._base.columns), latest_df.drop("change")


class UpsertTable(ChangeLogTable):
    """A table that keeps one row per key: the highest by ``precedence`` across all merges."""

    def __init__(
        self,
        base: PartitionedTable,
        key: str,
        precedence: Sequence[str],
        max_pending: int = MAX_PENDING_CHANGES,
    ) -> None:
        super().__init__(base, base.schema, max_pending)
        self._key, self._precedence = key, precedence

    def merge(self, df: DataFrame) -> None:
        """Upsert rows. The operation is idempotent and independent of call order and batching."""
        deduplicated_df = self._winners(df)
        if self.is_new():
            self._base.replace(deduplicated_df)
        else:
            self._append(deduplicated_df)

    def _overlay(self, changes_df: DataFrame) -> DataFrame:
        base_df = self._base.read()
        updates_df = changes_df.drop("change")
        matched_df = base_df.join(updates_df, self._key, "left_semi")
        unchanged_df = base_df.join(updates_df, self._key, "left_anti")
        return self._winners(matched_df.unionByName(updates_df)).unionByName(
            unchanged_df
        )

    def _fold(self, changes_df: DataFrame) -> None:
        upsert(self._base, changes_df, self._key, self._precedence)

    def _winners(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            df.select(*self._base.columns), [self._key], self._precedence
        )
