"""Key-based deduplication of DataFrames and upserts into stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct

from shelfcast.functions.nulls import all_not_null
from shelfcast.sources.scratch import cached
from shelfcast.sources.tables import PartitionedTable


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``precedence`` values for each key; nulls sort lowest.

    The remaining columns break ties, so the result is independent of row order. Using an
    aggregate reduces heavily duplicated keys within each task before the shuffle.
    """
    tiebreakers = [
        column for column in df.columns if column not in (*keys, *precedence)
    ]
    deduplicated = df.groupBy(*keys).agg(
        F.max(struct(*precedence, *tiebreakers)).alias("winner")
    )
    return deduplicated.select(*keys, "winner.*").select(*df.columns)


def upsert(
    table: PartitionedTable, df: DataFrame, key: str, precedence: Sequence[str]
) -> None:
    """Upsert into a table with one row per key, keeping the row with the highest ``precedence``.

    Only partitions that gain or lose a row are rewritten, so replaying the same rows writes
    nothing. The result does not depend on how the calls are ordered or batched.
    """
    incoming = deduplicate_by_key(df.select(*table.columns), [key], precedence)
    if table.is_new():
        table.replace(incoming)
        return

    def pack_row(side: DataFrame, name: str) -> DataFrame:
        tiebreakers = [column for column in table.columns if column not in precedence]
        return side.select(key, struct(*precedence, *tiebreakers).alias(name))

    with cached(incoming):
        # The semi join lets a small batch be broadcast against the large target table.
        existing = table.read().join(incoming, key, "left_semi")
        joined = pack_row(incoming, "new").join(pack_row(existing, "old"), key, "left")
        changes = joined.filter(col("old").isNull() | (col("new") > col("old")))
        with cached(changes):
            partitions = array(
                *(col(side)[table.partition_by] for side in ("new", "old"))
            )
            changed_keys = changes.select(
                key, explode(partitions).alias(table.partition_by)
            )
            table.merge(
                changes.select("new.*"),
                changed_keys.filter(all_not_null(table.partition_by)),
            )
