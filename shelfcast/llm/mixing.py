"""Mix sources to target weights using Sainte-Laguë apportionment.

The mix is a sequence of blocks with a fixed word count. Each block is allocated to the source with
the highest quotient ``target / (2 * allocated blocks + 1)``, and the sequence is split into shards.
Every shard therefore has an integer quota per source, and training that stops after any shard has
seen the sources in the right proportions.

Quotas are filled by seeded sampling: a source's documents are shuffled, concatenated and split
into blocks, which the quotas consume in order. No word is repeated until its source is exhausted,
and at most one document per source is partially sampled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.llm.documents import (
    doc_id,
    join_by_id,
    deduplicate_by_id,
    text_or_empty,
    word_count,
)
from shelfcast.operators.running_totals import with_running_totals
from shelfcast.operators.skew import salted_join
from shelfcast.sources.scratch import Scratch, materialize

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix of sources.

    Attributes:
        documents: ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``
            and ``taken``, the number of words sampled from the document including repeats.
        quotas: The number of ``blocks`` per ``shard`` and ``source``.
        pieces: The word ranges in each ``shard``: ``n_words`` words of ``doc_id`` starting at
            ``first_word``, in the given ``epoch`` of the source.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per sampled copy, rounding partial copies half up."""
        num_copies = F.round(try_divide("taken", "size")).cast("int")
        sampled_ids = self.documents.select(
            explode(array_repeat("doc_id", num_copies)).alias("doc_id")
        )
        return join_by_id(deduplicate_by_id(docs), sampled_ids)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 32,
    shard_blocks: int = 1 << 19,
    seed: int = 0,
) -> MixPlan:
    """Build a sampling plan that mixes documents by ``source``.

    Null is treated as its own source. Documents without words are never sampled. Quotient ties
    go to the source that sorts first. Rows with a null id are dropped and the rest are
    deduplicated (see ``deduplicate_by_id``). The plan is independent of input partitioning.

    Args:
        weights: Either a mapping from source to weight, where missing sources get 0, or a
            sequence of weights cycled over the sources in code point order, nulls last.
        budget: Number of words to allocate, as a multiple of the total word count.
        max_epochs: Caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources by weight.
        block_words: Words per block. A source deviates from its target by about half a block.
        shard_blocks: Blocks per shard. The last shard may have fewer.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, budget) < 0
        or min(max_epochs, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "Weights and budget must not be negative, and counts must be positive"
        )
    with Scratch() as scratch:
        doc_sizes = scratch.store(_compute_document_sizes(docs))
        sources = materialize(
            _with_targets(
                _aggregate_sources(doc_sizes, weights), budget, max_epochs, scratch
            )
        )
        sampling_order = [col("key"), xxhash64(lit(seed), "doc_id"), col("doc_id")]
        cumulative_sizes = with_running_totals(
            doc_sizes, sampling_order, {"end": col("size")}
        )
        offset = col("end") - col("size") - (col("source_end") - col("source_size"))
        doc_offsets = materialize(
            salted_join(cumulative_sizes, sources, ["key"]).withColumn("offset", offset)
        )

    active_sources = sources.filter(col("target") > 0)
    total_target, num_sources = active_sources.agg(
        F.sum(col("target").cast("decimal(38,6)")), count("*")
    ).first()
    apportionment = _BlockApportionment(
        float(total_target or 0), num_sources, block_words, shard_blocks
    )
    quotas = materialize(apportionment.apportion(active_sources))
    pieces = _intersect_quota_ranges(doc_offsets, quotas, apportionment, max_epochs)
    sampled_words = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    documents = doc_offsets.join(sampled_words, "doc_id", "left").fillna({"taken": 0})
    return MixPlan(
        documents.select(
            "doc_id", "key.source", "size", "source_size", "target", "taken"
        ),
        quotas.select("shard", "key.source", "blocks"),
        pieces,
    )


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    # Use a struct key so that the null source sorts last and joins are null-safe.
    source_key = struct(col("source").isNull().alias("is_null"), "source")
    unique_docs = deduplicate_by_id(docs.select(doc_id(), text_or_empty(), "source"))
    return unique_docs.select(
        "doc_id", source_key.alias("key"), word_count(col("text")).alias("size")
    )


def _aggregate_sources(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    running_totals = {"rank": lit(1), "source_end": col("source_size")}
    if isinstance(weights, Mapping):
        source = col("key.source")
        weight_cases = (
            when(source.eqNullSafe(name), float(w)) for name, w in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        weight = lit([float(w) for w in weights])[(col("rank") - 1) % len(weights)]
    return with_running_totals(source_sizes, ["key"], running_totals).withColumn(
        "weight", weight
    )


def _with_targets(
    sources: DataFrame, budget: float, max_epochs: int, scratch: Scratch
) -> DataFrame:
    """Add each source's ``target`` using the water-filling algorithm.

    Sources saturate in order of capacity per unit weight. Assuming a prefix of them is saturated
    gives a level (words per unit weight) for the rest. The true level is the maximum over prefixes.
    """
    sources = scratch.store(sources)
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    cumulative = with_running_totals(
        sources.filter(weight > 0),
        [capacity / weight, "rank"],
        {"rooms": capacity, "weights": weight},
    )
    remaining_words = budget * (total_words or 0) - (col("rooms") - capacity)
    remaining_weight = lit(total_weight) - (col("weights") - weight)
    level = cumulative.agg(
        F.max(try_divide(remaining_words, remaining_weight))
    ).first()[0]
    return sources.withColumn(
        "target", least(capacity.cast("double"), weight * (level or 0.0))
    )


@dataclass(frozen=True)
class _BlockApportionment:
    """Block allocation, given the number of sources (``bidders``) and total target (``words``)."""

    words: float
    bidders: int
    block_words: int
    shard_blocks: int

    @property
    def blocks(self) -> int:
        return round(round(self.words, 2) / self.block_words)

    @property
    def shards(self) -> int:
        return max(1, math.ceil(self.blocks / self.shard_blocks))

    def apportion(self, sources: DataFrame) -> DataFrame:
        """Return each source's ``blocks`` per ``shard`` and their running total, ``seats``.

        Rounding shifts each source by at most half a block, so its allocation is bounded by its
        share of the cumulative block count plus or minus the number of sources. Only quotients
        within those bounds are ranked: a few per source, regardless of shard size.
        """
        cumulative_blocks = least(
            (col("shard") + 1).cast("long") * self.shard_blocks, lit(self.blocks)
        )
        share = col("target") / (self.words or 1.0)
        lower_bound = greatest(
            floor(share * (cumulative_blocks - self.bidders) + 0.5), lit(0)
        )
        upper_bound = floor(share * (cumulative_blocks + self.bidders) + 0.5) + 1
        shard_ids = sequence(lit(0), lit(self.shards - 1))
        candidates = sources.withColumn("shard", explode(shard_ids)).withColumn(
            "sure", lower_bound
        )
        candidates = candidates.withColumn(
            "seat", explode(sequence(col("sure") + 1, upper_bound))
        )

        shard_window = Window.partitionBy("shard")
        quotient = col("target") / (2 * col("seat") - 1)
        quotient_rank = row_number().over(shard_window.orderBy(quotient.desc(), "rank"))
        guaranteed_blocks = F.sum(
            when(col("seat") == col("sure") + 1, col("sure"))
        ).over(shard_window)
        ranked = candidates.withColumn(
            "won", quotient_rank <= cumulative_blocks - guaranteed_blocks
        )
        allocations = ranked.groupBy(
            "shard", "rank", "key", "source_size", "target"
        ).agg((F.min("sure") + count_if("won")).alias("seats"))
        previous_total = lag("seats", default=0).over(
            Window.partitionBy("rank").orderBy("shard")
        )
        return allocations.withColumn("blocks", col("seats") - previous_total).filter(
            col("blocks") > 0
        )


def _intersect_quota_ranges(
    doc_offsets: DataFrame,
    quotas: DataFrame,
    apportionment: _BlockApportionment,
    max_epochs: int,
) -> DataFrame:
    """Intersect document and quota word ranges using a range join with roughly quota-sized bins."""
    bin_size = ceil(col("target") / apportionment.shards) + apportionment.block_words

    def get_bin(word_offset: Column) -> Column:
        return call_function("div", word_offset, bin_size)

    def explode_bins(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        bins = sequence(get_bin(col(start_col)), get_bin(col(end_col) - 1))
        return df.filter(col(start_col) < col(end_col)).withColumn(
            "stripe", explode(bins)
        )

    start = col("epoch") * col("source_size") + col("offset")
    doc_ranges = doc_offsets.withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    doc_ranges = doc_ranges.withColumns({"start": start, "end": start + col("size")})
    quota_ranges = quotas.withColumns(
        {
            "low": (col("seats") - col("blocks")) * apportionment.block_words,
            "high": least(
                col("seats") * apportionment.block_words,
                col("source_size") * max_epochs,
            ),
        }
    )
    quota_ranges = explode_bins(quota_ranges, "low", "high").select(
        "rank", "stripe", "shard", "low", "high"
    )
    joined = salted_join(
        explode_bins(doc_ranges, "start", "end"), quota_ranges, ["rank", "stripe"]
    )
    overlap_start = greatest("start", "low")
    overlap_end = least("end", "high")
    return joined.filter(
        (overlap_start < overlap_end) & (get_bin(overlap_start) == col("stripe"))
    ).select(
        "shard",
        "key.source",
        "doc_id",
        "epoch",
        (overlap_start - col("start")).alias("first_word"),
        (overlap_end - overlap_start).alias("n_words"),
    )
