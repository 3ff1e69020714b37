"""Key salting for skewed joins whose input cannot be pre-aggregated."""

import math
from collections.abc import Sequence
from itertools import chain
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfcast.session import get_shuffle_partitions

SALT_COLUMN = "_lane"

_MAX_HOT_KEYS = 1_000
_MAX_TRACKED_KEYS = 10_000


def salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both DataFrames and their join keys, adding ``SALT_COLUMN`` if any key is hot.

    Each key gets salt buckets in proportion to its share of ``facts``. A fact row is assigned to
    one bucket, and lookup rows are replicated to all of their key's buckets. Key types must match
    on both sides.
    """
    hot_keys = estimate_salt_buckets(facts, keys)
    if not hot_keys:
        return facts, lookup, list(keys)
    key_hash = xxhash64(*keys)
    buckets_by_hash = create_map(*map(lit, chain.from_iterable(hot_keys.items())))
    num_buckets = when(key_hash.isin(*hot_keys), buckets_by_hash[key_hash]).otherwise(1)
    # Hashing the partition id spreads exact duplicates. The salt is independent of row order,
    # so a retried task assigns every row to the same bucket.
    salt = pmod(F.hash(*facts.columns, spark_partition_id()), num_buckets)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    return (
        facts.withColumn(SALT_COLUMN, salt),
        lookup.withColumn(SALT_COLUMN, all_salts),
        [*keys, SALT_COLUMN],
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Return the same rows as ``facts.join(lookup, keys, how)``, salting hot keys to reduce skew.

    Hot key detection is skipped if Spark will broadcast a side, as there is no shuffle to skew.
    """
    if not ((how == "inner" and _fits_broadcast(facts)) or _fits_broadcast(lookup)):
        facts, lookup, keys = salt_hot_keys(facts, lookup, keys)
    return facts.join(lookup, list(keys), how).drop(SALT_COLUMN)


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def estimate_salt_buckets(facts: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return salt bucket counts by key hash (``xxhash64``) for up to 1,000 hot keys.

    A key is hot if it would fill over half an average shuffle partition. Detection takes one pass
    with a frequent-items sketch. A missed key affects performance, not correctness.
    """
    top_keys = call_function(
        "approx_top_k", xxhash64(*keys), lit(_MAX_HOT_KEYS), lit(_MAX_TRACKED_KEYS)
    )
    row_count, key_counts = facts.agg(F.count("*"), top_keys).first()
    rows_per_bucket = max(
        row_count / (2 * get_shuffle_partitions(facts.sparkSession)), 1
    )
    return {
        key: math.ceil(count / rows_per_bucket)
        for key, count in key_counts
        if count > rows_per_bucket
    }
