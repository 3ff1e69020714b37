"""An incremental suffix array index using the logarithmic method (Bentley and Saxe, 1980).

Each new batch of documents gets its own sparse suffix array, which is merge-scanned against the
existing levels for suffixes that share a prefix. Levels with the same number of batches are then
merged, like carries in a binary counter. After n batches there are at most log2(n) + 1 levels,
and each suffix has been rewritten at most that many times.

All levels are partitioned into the same shards by prefix hash, and a task processes one shard at
a time. A level stores each distinct prefix once, so even a passage shared by a third of all
documents takes no more space there than any other.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from shelfcast.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    splitmix64,
    split_batches,
)
from shelfcast.llm.suffix_sampling import (
    FIRST,
    KNOWN,
    LATER,
    SamplingConfig,
    sort_suffixes,
    hash_prefixes,
    equals_previous,
)
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import Scratch

_MATCH_SCHEMA = "key long, doc_id long, start int, windows int, lead short"
_LEVEL_SCHEMA = f"shard int, suffixes binary, matches array<struct<{_MATCH_SCHEMA}>>"

# Role of a suffix page when adding a batch: new data, a level to merge, or a level to scan only.
_NEW, _MERGED, _SCANNED = 0, 1, 2


@dataclass(frozen=True)
class IndexLevel:
    """The suffix array and matches for a number of ``batches``, stored as one row per shard."""

    batches: int
    shards: DataFrame
    is_scratch: bool = True


class SuffixIndex:
    """A sharded suffix index made up of levels, ordered largest first.

    Args:
        scratch: Temporary storage for new levels. A level is released as soon as it is merged.
        n_shards: Number of shards. Aim for a few megabytes of the eventual corpus per shard.
    """

    def __init__(
        self,
        spark: SparkSession,
        scratch: Scratch,
        n_shards: int,
        sampling: SamplingConfig = SamplingConfig(),
    ) -> None:
        self._spark, self._scratch = spark, scratch
        self.shards, self.sampling = n_shards, sampling
        self.levels: list[IndexLevel] = []

    def add(self, texts: DataFrame) -> None:
        """Index a batch of ``doc_id`` and ``text``. Neither may be null, and ids must be new."""
        n_batches = 1
        levels_to_scan = list(self.levels)
        levels_to_merge = []
        while levels_to_scan and levels_to_scan[-1].batches == n_batches:
            levels_to_merge.append(levels_to_scan.pop())
            n_batches *= 2

        pages = [
            _build_suffix_pages(texts, self.sampling, self.shards).withColumn(
                "part", lit(_NEW)
            )
        ]
        pages += [
            level.shards.withColumn("part", lit(_MERGED)) for level in levels_to_merge
        ]
        null_matches = lit(None).cast(f"array<struct<{_MATCH_SCHEMA}>>")
        scan_only_columns = {"part": lit(_SCANNED), "matches": null_matches}
        pages += [
            level.shards.withColumns(scan_only_columns) for level in levels_to_scan
        ]
        all_pages = reduce(
            DataFrame.unionByName,
            pages[1:],
            pages[0].withColumn("matches", null_matches),
        )
        suffix_type = self.sampling.suffix_type

        def scan_shard(shard: pa.Table) -> pa.Table:
            return _scan_and_merge(shard, suffix_type)

        by_shard = all_pages.repartition(
            get_shuffle_partitions(self._spark), "shard"
        ).groupBy("shard")
        level = IndexLevel(
            n_batches,
            self._scratch.store(by_shard.applyInArrow(scan_shard, _LEVEL_SCHEMA)),
        )
        self._release(levels_to_merge)
        self.levels = [*levels_to_scan, level]

    def matches(self) -> DataFrame:
        """Return the suffixes that share a prefix with another. Each may appear once per batch.

        Rows contain the position fields of ``SamplingConfig.suffix_type`` and the prefix hash as
        ``key``. A null key marks windows that are already known to repeat earlier ones.
        """
        level_matches = (
            level.shards.select(inline("matches")) for level in self.levels
        )
        empty_df = self._spark.range(0).select(
            lit(None).cast(f"struct<{_MATCH_SCHEMA}>").alias("match")
        )
        return reduce(DataFrame.unionByName, level_matches, empty_df.select("match.*"))

    def clear(self) -> None:
        """Remove all batches from the index. The saved files of loaded levels are not deleted."""
        self._release(self.levels)
        self.levels = []

    def save(self, path: str) -> None:
        """Write the index to a new directory so it can be loaded and extended later."""
        for level in self.levels:
            level.shards.write.parquet(
                f"{path}/level-{level.batches}", compression="zstd"
            )
        layout = self._spark.range(1, numPartitions=1).select(
            lit(self.shards).alias("shards"),
            lit(self.sampling.window).alias("window"),
            lit(self.sampling.depth).alias("depth"),
            lit([level.batches for level in self.levels])
            .cast("array<int>")
            .alias("levels"),
        )
        layout.write.parquet(f"{path}/layout")

    @classmethod
    def load(cls, spark: SparkSession, scratch: Scratch, path: str) -> "SuffixIndex":
        """Load a saved index to resume indexing. The saved directory is never modified."""
        n_shards, window, depth, batch_counts = spark.read.parquet(
            f"{path}/layout"
        ).first()
        index = cls(spark, scratch, n_shards, SamplingConfig(window, depth))
        for n_batches in batch_counts:
            level_df = spark.read.schema(_LEVEL_SCHEMA).parquet(
                f"{path}/level-{n_batches}"
            )
            index.levels.append(IndexLevel(n_batches, level_df, is_scratch=False))
        return index

    def _release(self, levels: Sequence[IndexLevel]) -> None:
        self._scratch.release(*(level.shards for level in levels if level.is_scratch))


def _build_suffix_pages(
    texts: DataFrame, sampling: SamplingConfig, n_shards: int
) -> DataFrame:
    """Build a suffix array for each slice of the texts, partitioned into one sorted page per shard."""

    def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=2 * SLICE_BYTES):
            suffixes = sampling.suffix_array(
                batch["doc_id"].to_numpy(), *flatten_bytes(batch["text"])
            )
            # Matches within a slice need no scan, so their suffixes can be reported from any
            # shard. Only the first occurrence is also routed to the shard for its prefix.
            states = suffixes["state"]
            first_matches = suffixes[(states == FIRST) & (np.roll(states, -1) == LATER)]
            first_matches["state"] = LATER
            suffixes = np.concatenate([suffixes, first_matches])
            position_hashes = splitmix64(
                (suffixes["doc_id"] * 0x9E3779B1 + suffixes["start"]).view(np.uint64)
            )
            shard_keys = np.where(
                suffixes["state"] == FIRST, hash_prefixes(suffixes), position_hashes
            )
            shard_ids = (shard_keys % np.uint64(n_shards)).astype(np.int32)
            order = np.argsort(shard_ids, kind="stable")
            starts = np.flatnonzero(~equals_previous(shard_ids[order]))
            pages = to_binary_array(suffixes.take(order), np.append(starts, len(order)))
            yield pa.record_batch(
                [shard_ids[order[starts]], pages], ["shard", "suffixes"]
            )

    return texts.mapInArrow(build_pages, "shard int, suffixes binary")


def _scan_and_merge(shard: pa.Table, suffix_type: np.dtype) -> pa.Table:
    """Build one shard of the new level from the batch's pages and each existing level's shard."""
    pages = list(
        zip(shard["part"].to_pylist(), shard["suffixes"].to_pylist(), strict=True)
    )
    incoming = np.frombuffer(
        b"".join(page for role, page in pages if role == _NEW), suffix_type
    )
    batch = sort_suffixes(incoming[incoming["state"] == FIRST])
    is_duplicate = equals_previous(batch["prefix"])
    has_batch_match = is_duplicate | np.roll(is_duplicate, -1)
    matches = [incoming[incoming["state"] != FIRST]]
    levels_to_merge = []
    for role, page in pages:
        if role != _NEW and page:
            level = np.frombuffer(page, suffix_type)
            # Both sides are sorted, so each search resumes where the previous one ended.
            positions = (
                level["prefix"].searchsorted(batch["prefix"]).clip(max=len(level) - 1)
            )
            has_level_match = level["prefix"][positions] == batch["prefix"]
            matches.append(level[np.unique(positions[has_level_match])])
            is_duplicate |= has_level_match
            levels_to_merge += [level] * (role == _MERGED)

    suffixes = sort_suffixes(np.concatenate([*levels_to_merge, batch[~is_duplicate]]))
    new_matches = _build_match_rows(
        np.concatenate([*matches, batch[has_batch_match | is_duplicate]])
    )
    all_matches = pa.concat_arrays(
        [new_matches, shard["matches"].combine_chunks().flatten()]
    )
    columns = {
        "shard": shard["shard"][:1],
        "suffixes": to_binary_array(suffixes, [0, len(suffixes)]),
        "matches": to_list_array(all_matches, [0, len(all_matches)]),
    }
    return pa.table(columns)


def _build_match_rows(suffixes: np.ndarray) -> pa.StructArray:
    names = ["doc_id", "start", "windows", "lead"]
    key = pa.array(
        hash_prefixes(suffixes).view(np.int64), mask=suffixes["state"] == KNOWN
    )
    fields = [pa.array(np.ascontiguousarray(suffixes[name])) for name in names]
    return pa.StructArray.from_arrays([key, *fields], ["key", *names])
