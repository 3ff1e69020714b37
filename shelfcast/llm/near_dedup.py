"""Near-duplicate detection using min-max hashing.

Documents that share a signature band fall into the same LSH bucket. The result is equivalent to
verifying every pair in every bucket, without materializing all of those pairs:

1. Exact duplicates are reduced to one representative.
2. A sparse pass splits each bucket into small blocks and verifies at most two candidates per
   document, which almost fully connects a cluster of any size (Holm, King, Thorup, Zamir
   and Zwick, FOCS 2019).
3. A final pass splits buckets that still span multiple components into bounded-size tiles and
   verifies every candidate pair that would merge two components.

A pair is pruned only if its parity bitmaps prove it too dissimilar, so pruning adds no false
negatives.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import (
    SLICE_BYTES,
    byte_lengths,
    to_list_array,
    chunk_by_size,
    splitmix64,
    split_batches,
)
from shelfcast.llm.documents import join_by_id, filter_documents, get_texts_by_id
from shelfcast.llm.shingles import (
    Banding,
    ShingleSets,
    symmetric_difference_lower_bounds,
)
from shelfcast.operators.components import connected_components
from shelfcast.operators.skew import salted_join
from shelfcast.sources.scratch import Scratch, materialize

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, bands array<long>, parity binary"
)
_PAIR_SCHEMA = "a long, b long, gap double"

# Connected components finishes in a single task once at most this many edges remain.
_MAX_REMAINING_EDGES = 200_000


@dataclass(frozen=True)
class BlockingConfig:
    """Documents per block in the sparse (``hand``) and final (``tile``) passes.

    These settings do not affect the result.
    """

    hand: int = 64
    tile: int = 512


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding | None = None,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Cluster documents into connected components by shingle set similarity.

    Every match is verified against the words of both full texts. A match is missed only if the
    documents share no band; by default the probability is 2 in 100,000 at exactly the threshold.
    Null texts and texts without words never match. Rows with a null id are dropped and the rest
    are deduplicated (see ``deduplicate_by_id``).

    Args:
        shingle_words: Words per shingle (see ``ShingleSets``).
        threshold: Minimum Jaccard similarity for a match.
        banding: Defaults to ``Banding.for_threshold``.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept``.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingle_words must be positive and threshold in (0, 1]")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    texts = get_texts_by_id(docs)
    banding = banding or Banding.for_threshold(threshold)
    with Scratch("zstd") as scratch:
        sketches = scratch.store(_compute_sketches(texts, shingle_words, banding))
        non_empty = sketches.filter(col("n_shingles") > 0)
        representatives = scratch.store(
            non_empty.groupBy("digest").agg(F.min("doc_id").alias("node"))
        )
        unique_sketches = sketches.join(
            representatives.select(col("node").alias("doc_id")), "doc_id"
        )
        members = _get_bucket_members(unique_sketches, scratch)
        texts = scratch.store(join_by_id(texts, members.select("doc_id").distinct()))

        candidates = _limit_to_two_candidates(
            _find_candidate_pairs(
                _build_intra_block_tiles(members, sketches, blocking), min_jaccard, True
            )
        )
        edges = _verify_pairs(candidates, texts, shingle_words, min_jaccard)
        labels = connected_components(edges, _MAX_REMAINING_EDGES).select(
            "node", "component"
        )
        labels = scratch.store(labels)

        tiles = _build_unresolved_tiles(members, labels, sketches, blocking, scratch)
        missed_edges = _verify_pairs(
            _find_candidate_pairs(tiles, min_jaccard, False),
            texts,
            shingle_words,
            min_jaccard,
        )
        missed_edges = scratch.store(missed_edges)
        if not missed_edges.isEmpty():
            labels = connected_components(
                missed_edges.union(labels), _MAX_REMAINING_EDGES
            )

        digest_components = representatives.join(labels, "node", "left")
        component = coalesce("component", "node", "doc_id")
        all_docs = sketches.select("doc_id", "n_shingles", "digest")
        verdicts = salted_join(all_docs, digest_components, ["digest"], "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            (component == col("doc_id")).alias("kept"),
        )
        return materialize(verdicts)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all their columns."""
    return filter_documents(docs, find_near_duplicates(docs, shingle_words, threshold))


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = ShingleSets(batch["text"], shingle_words)
            band_keys = pa.array(shingle_sets.band_keys(banding).ravel())
            encoded_texts = batch["text"].cast(pa.binary()).to_pylist()
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "digest": [
                    hashlib.sha256(text.lower()).digest() for text in encoded_texts
                ],
                "bands": to_list_array(
                    band_keys, np.arange(len(batch) + 1) * banding.bands
                ),
                "parity": shingle_sets.parities(),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _get_bucket_members(sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``bucket``, ``size`` and ``doc_id`` for buckets with more than one document.

    Buckets with identical members are deduplicated.
    """
    entries = sketches.select("doc_id", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("doc_id").alias("first"),
        bit_xor(xxhash64("doc_id")).alias("roll"),
    )
    by_fingerprint = buckets.filter(col("size") > 1).groupBy("size", "first", "roll")
    unique_buckets = by_fingerprint.agg(F.min("bucket").alias("bucket")).select(
        "bucket", "size"
    )
    return scratch.store(entries.join(unique_buckets, "bucket"))


def _build_intra_block_tiles(
    members: DataFrame, sketches: DataFrame, blocking: BlockingConfig
) -> DataFrame:
    """Split buckets into blocks and build tiles that compare each block with itself."""
    assigned = members.withColumn(
        "block", _assign_block(ceil(col("size") / blocking.hand))
    )
    blocks = _group_into_blocks(assigned.withColumn("label", col("doc_id")), sketches)
    return blocks.select(col("members").alias("left"))


def _build_unresolved_tiles(
    members: DataFrame,
    labels: DataFrame,
    sketches: DataFrame,
    blocking: BlockingConfig,
    scratch: Scratch,
) -> DataFrame:
    """Build tiles covering all pairs in each bucket except those within its largest component."""
    labelled = members.join(
        labels.toDF("doc_id", "component"), "doc_id", "left"
    ).select("bucket", "doc_id", coalesce("component", "doc_id").alias("label"))
    component_sizes = labelled.groupBy("bucket", "label").count().groupBy("bucket")
    largest_component = F.max(struct("count", "label")).alias("top")
    buckets = component_sizes.agg(F.sum("count").alias("size"), largest_component)
    # Number the blocks outside a bucket's largest component first, then those inside it.
    unresolved_buckets = buckets.filter(col("top.count") < col("size")).select(
        "bucket",
        col("top.label").alias("largest"),
        ceil((col("size") - col("top.count")) / blocking.tile).alias("outer"),
        ceil(col("top.count") / blocking.tile).alias("inner"),
    )
    num_outer = col("outer")
    num_inner = col("inner")
    block = col("block")
    block_assignment = when(
        col("label") == col("largest"), num_outer + _assign_block(num_inner)
    ).otherwise(_assign_block(num_outer))
    assigned = salted_join(labelled, unresolved_buckets, ["bucket"]).withColumn(
        "block", block_assignment
    )
    blocks = scratch.store(_group_into_blocks(assigned, sketches, "outer", "inner"))
    left = blocks.filter(block < num_outer).select(
        "bucket",
        block.alias("row"),
        explode(sequence(block, num_outer + num_inner - 1)).alias("column"),
        col("members").alias("left"),
    )
    right = blocks.filter(block > 0).select(
        "bucket",
        explode(sequence(lit(0), least(block, num_outer) - 1)).alias("row"),
        block.alias("column"),
        col("members").alias("right"),
    )
    return left.join(right, ["bucket", "row", "column"], "left").select("left", "right")


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "doc_id"), num_blocks)


def _group_into_blocks(
    members: DataFrame, sketches: DataFrame, *extra_cols: str
) -> DataFrame:
    member = struct("doc_id", "label", "n_shingles", "parity")
    joined = members.join(sketches.select("doc_id", "n_shingles", "parity"), "doc_id")
    return joined.groupBy("bucket", "block", *extra_cols).agg(
        collect_list(member).alias("members")
    )


def _find_candidate_pairs(
    tiles: DataFrame, min_jaccard: Fraction, sparse: bool
) -> DataFrame:
    """Return candidate pairs ``a``, ``b`` with different labels and their distance bound, ``gap``.

    A tile without a ``right`` side compares its ``left`` side with itself. If ``sparse``, each
    left document yields only its closest candidate and a pseudorandom one.
    """

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [_Block.read(column) for column in batch.columns]
            block_pairs = zip(sides[0], sides[-1], strict=True)
            candidates = [
                left.screen(right or left, min_jaccard, sparse)
                for left, right in block_pairs
            ]
            columns = [
                np.concatenate(column) for column in zip(*candidates, strict=True)
            ]
            yield pa.record_batch(columns, ["a", "b", "gap"])

    return tiles.mapInArrow(screen_batches, _PAIR_SCHEMA)


@dataclass(frozen=True)
class _Block:
    """The documents on one side of a tile, stored as parallel arrays."""

    ids: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray
    parities: np.ndarray

    @classmethod
    def read(cls, member_lists: pa.Array) -> list["_Block | None"]:
        fields = [
            field.to_numpy(zero_copy_only=False)
            for field in member_lists.flatten().flatten()
        ]
        lengths = member_lists.value_lengths().fill_null(0).to_numpy()
        return [
            cls(*(field[end - length : end] for field in fields)) if length else None
            for length, end in zip(lengths, lengths.cumsum(), strict=True)
        ]

    def screen(
        self, other: "_Block", min_jaccard: Fraction, sparse: bool
    ) -> tuple[np.ndarray, ...]:
        sizes = self.sizes[:, None]
        min_diff = symmetric_difference_lower_bounds(self.parities, other.parities)
        min_diff = np.maximum(min_diff, abs(sizes - other.sizes))
        total = sizes + other.sizes
        # Jaccard bound: intersection <= (total - min_diff) / 2 and union >= (total + min_diff) / 2.
        is_candidate = (total - min_diff) * min_jaccard.denominator >= (
            total + min_diff
        ) * min_jaccard.numerator
        is_candidate &= self.labels[:, None] != other.labels
        distances = min_diff / total
        if sparse:
            pair_hashes = (
                splitmix64((self.ids[:, None] * 0x9E3779B1 + other.ids).view(np.uint64))
                | 1
            )
            closest = np.where(is_candidate, distances, np.inf).argmin(1)
            sampled = (pair_hashes * is_candidate).argmax(1)
            rows = np.flatnonzero(is_candidate.any(axis=1))
            rows, columns = np.tile(rows, 2), np.concatenate(
                [closest[rows], sampled[rows]]
            )
        else:
            rows, columns = np.nonzero(
                np.triu(is_candidate) if other is self else is_candidate
            )
        return self.ids[rows], other.ids[columns], distances[rows, columns]


def _limit_to_two_candidates(pairs: DataFrame) -> DataFrame:
    closest = F.min(struct("gap", "b"))["b"]
    sampled = min_by("b", xxhash64("a", "b"))
    candidates = pairs.groupBy("a").agg(array(closest, sampled).alias("partners"))
    return candidates.select("a", explode("partners").alias("b"))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, shingle_words: int, min_jaccard: Fraction
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity is at least ``min_jaccard``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_bytes = byte_lengths(batch["text_a"]) + byte_lengths(batch["text_b"])
            for chunk in (
                batch[rows] for rows in chunk_by_size(pair_bytes, SLICE_BYTES)
            ):
                shingle_sets = ShingleSets(
                    pa.concat_arrays([chunk["text_a"], chunk["text_b"]]), shingle_words
                )
                union_sizes = shingle_sets.union_sizes()
                intersection_sizes = (
                    shingle_sets.sizes.reshape(2, -1).sum(axis=0) - union_sizes
                )
                is_match = (
                    intersection_sizes * min_jaccard.denominator
                    >= union_sizes * min_jaccard.numerator
                )
                yield chunk.select(["a", "b"]).filter(is_match)

    unique_pairs = pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    text_pairs = unique_pairs.join(texts.toDF("b", "text_b"), "b").join(
        texts.toDF("a", "text_a"), "a"
    )
    return text_pairs.mapInArrow(verify_batches, "a long, b long")
