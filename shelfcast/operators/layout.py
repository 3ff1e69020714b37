"""Helpers for partition sizing and deterministic partitioning."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import cached

_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 250_000


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Return a shuffle partition count that keeps task size bounded for the given row count.

    Spark sizes tasks by compressed bytes, which can mean millions of narrow rows to sort or hash.
    """
    min_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, math.ceil(rows / _ROWS_PER_PARTITION))


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise process in one task."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


@contextmanager
def fixed_layout(rows: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Cache rows, partitioned and sorted deterministically by their unique ``keys``.

    MLlib seeds its sampling per partition, so a seed alone does not make a fit reproducible
    across file layouts, cluster sizes or executor failures.
    """
    with cached(rows):
        num_partitions = max(
            _MIN_PARTITIONS, math.ceil(rows.count() / _ROWS_PER_PARTITION)
        )
        with cached(
            rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
        ) as partitioned:
            yield partitioned
