"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, STOC 1972).

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same
integer id (a "name" in the paper). Adjacent pairs of ids are then assigned ids in the same way,
level by level, until each document is reduced to a single id. Ids come from comparing content,
so two documents end with the same level and id if and only if their texts are equal. Hashes
are used only to partition the sort.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    get,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from shelfcast.llm.documents import filter_documents, lower_ascii, get_texts_by_id
from shelfcast.operators.skew import estimate_salt_buckets, salted_join
from shelfcast.sources.scratch import Scratch, materialize

BLOCK_BYTES = 1024

# Number of independently sorted hash buckets (runs). An id encodes a bucket and a rank within it.
_RUNS = 1 << 24


def assign_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Assign each ``doc_id`` a (``level``, ``name``) key that uniquely identifies its text.

    Texts are compared ignoring ASCII case. Keys are not comparable across calls.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    id_count = size("names")
    with Scratch() as scratch:
        levels = [
            scratch.store(
                _assign_symbol_ids(
                    _split_into_blocks(get_texts_by_id(docs), block_bytes)
                )
            )
        ]
        max_blocks = levels[0].agg(F.max(id_count)).first()[0] or 1
        for _ in range((max_blocks - 1).bit_length()):
            levels.append(
                scratch.store(
                    _assign_symbol_ids(
                        _pair_adjacent_ids(levels[-1].filter(id_count > 1))
                    )
                )
            )
        final_ids = (
            level_ids.filter(id_count == 1).select(
                "doc_id", lit(level).alias("level"), col("names")[0].alias("name")
            )
            for level, level_ids in enumerate(levels)
        )
        return materialize(reduce(DataFrame.unionByName, final_ids).hint("rebalance"))


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case.

    Null and empty texts form one group. Rows with a null id are dropped and duplicate ids
    count once (see ``deduplicate_by_id``). ``block_bytes`` does not affect the result.

    Returns:
        ``doc_id``, ``keep_id`` (the largest id in its group), ``group_size`` and ``kept``.
    """
    content_ids = assign_content_ids(docs, block_bytes)
    groups = content_ids.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter(col("group_size") > 1))
    keep_id = coalesce("keep_id", "doc_id")
    return salted_join(content_ids, duplicate_groups, ["level", "name"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, preserving all columns."""
    return filter_documents(docs, find_exact_duplicates(docs))


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into one ``symbol`` row per block. Empty text yields one empty block."""
    encoded = texts.select(
        "doc_id", lower_ascii(col("text")).cast("binary").alias("bytes")
    )
    starts = sequence(lit(1), greatest(length("bytes"), lit(1)), lit(block_bytes))
    block = substring("bytes", col("position"), block_bytes)
    exploded = encoded.withColumn("position", explode(starts))
    return exploded.select("doc_id", "position", block.alias("symbol"))


def _pair_adjacent_ids(level_ids: DataFrame) -> DataFrame:
    """Emit one ``symbol`` row per pair of adjacent ids. An unpaired last id is padded with null."""
    starts = sequence(lit(0), size("names") - 1, lit(2))
    pair = struct(
        get("names", col("position")).alias("left"),
        get("names", col("position") + 1).alias("right"),
    )
    exploded = level_ids.withColumn("position", explode(starts))
    return exploded.select("doc_id", "position", pair.alias("symbol"))


def _assign_symbol_ids(symbols: DataFrame) -> DataFrame:
    """Assign symbol ids and collect them into ``names`` per ``doc_id``, ordered by position."""
    symbol = col("symbol")
    hot_id = col("early_name")
    is_hot = hot_id.isNotNull()
    # Hot symbols already have an id, so drop their content and spread them across buckets.
    bucketed = _with_hot_symbol_ids(symbols).withColumns(
        {
            "run": when(is_hot, _hash_bucket("doc_id", "position")).otherwise(
                _hash_bucket("symbol")
            ),
            "symbol": when(~is_hot, symbol),
        }
    )
    with_ids = bucketed.withColumn("name", coalesce(hot_id, _rank_based_id()))
    ordered_ids = sort_array(collect_list(struct("position", "name")))
    return with_ids.groupBy("doc_id").agg(ordered_ids["name"].alias("names"))


def _with_hot_symbol_ids(symbols: DataFrame) -> DataFrame:
    """Preassign a negative id (``early_name``) to symbols frequent enough to cause skew."""
    hot_hashes = estimate_salt_buckets(symbols, ["symbol"])
    if not hot_hashes:
        return symbols.withColumn("early_name", lit(None).cast("long"))
    hot_symbols = (
        symbols.filter(xxhash64("symbol").isin(*hot_hashes)).select("symbol").distinct()
    )
    hot_ids = hot_symbols.withColumn("run", _hash_bucket("symbol")).withColumn(
        "early_name", -_rank_based_id()
    )
    # Safe to broadcast: there are at most 1,000 hot hashes, and no symbol is longer than a block.
    return symbols.join(broadcast(hot_ids.drop("run")), "symbol", "left")


def _hash_bucket(*columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(_RUNS))


def _rank_based_id() -> Column:
    bucket_window = Window.partitionBy("run").orderBy(asc_nulls_last("symbol"))
    return dense_rank().over(bucket_window).cast("long") * _RUNS + col("run")
