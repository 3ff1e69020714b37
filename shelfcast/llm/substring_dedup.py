"""Byte-level exact substring deduplication (Lee et al., ACL 2022).

A ``SuffixIndex`` finds sampled suffixes that share a prefix. Only the text around those candidates
is fetched and compared, window by window, so hash collisions cannot cause false matches.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    lit,
    octet_length,
    percentile_approx,
    struct,
    substring,
    xxhash64,
)

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    parent_indices,
    chunk_by_size,
    concat_ranges,
    factorize_rows,
    duplicate_mask,
    split_batches,
)
from shelfcast.llm.documents import join_by_id, get_texts_by_id
from shelfcast.llm.suffix_index import SuffixIndex
from shelfcast.llm.suffix_sampling import SamplingConfig, equals_previous
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import Scratch, materialize

# Approximate maximum number of candidate windows compared in a single group.
WINDOWS_PER_GROUP = 1 << 16

_TEXT_BYTES_PER_SHARD = 2 << 20
_EXCERPT_SCHEMA = (
    "doc_id long, start int, windows int, text binary, core_start int, core_length int"
)
_RUN_SCHEMA = "doc_id long, start int, windows int"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)


def drop_repeated_passages(
    docs: DataFrame, sampling: SamplingConfig = SamplingConfig(), n_batches: int = 4
) -> DataFrame:
    """Remove every byte covered by a window of text that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Matching uses the UTF-8 bytes of the original texts. Windows may overlap but never cross
    documents, so nothing is removed from null, empty or short texts. Rows with a null id are
    dropped and the rest are deduplicated by id (see ``deduplicate_by_id``).

    Args:
        sampling: Suffix sampling config. Its ``window`` is the minimum repeat length to remove.
        n_batches: Number of id ranges to index the corpus in. Does not affect the result.

    Returns:
        ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (end exclusive) and the ``kept``
        bytes. A span may end inside a character, so ``kept`` is not necessarily valid UTF-8.
    """
    spark = docs.sparkSession
    texts = get_texts_by_id(docs)
    quantiles = percentile_approx("doc_id", [i / n_batches for i in range(n_batches)])
    total_bytes, boundary_ids = texts.agg(
        F.sum(octet_length("text")), quantiles
    ).first()
    n_shards = max(
        4 * get_shuffle_partitions(spark),
        math.ceil((total_bytes or 0) / _TEXT_BYTES_PER_SHARD),
    )
    with Scratch("zstd") as scratch:
        index = SuffixIndex(spark, scratch, n_shards, sampling)
        for low, high in pairwise([None, *sorted(set((boundary_ids or [])[1:])), None]):
            batch = texts if low is None else texts.filter(col("doc_id") > low)
            index.add(batch if high is None else batch.filter(col("doc_id") <= high))
        matches = scratch.store(index.matches())
        index.clear()
        return remove_windows(
            texts, find_repeated_windows(matches, texts, sampling), sampling.window
        )


def decode_remaining_texts(deduplicated: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``kept`` bytes decoded as ``text``, dropping split characters.

    Segments between spans are decoded separately, so that two partial byte sequences cannot
    combine into a new character.
    """

    def decode_segments(kept: bytes, spans: list[dict[str, int]]) -> str:
        ends = (0, *(span["end"] for span in spans))
        split_offsets = accumulate(
            span["start"] - end for span, end in zip(spans, ends, strict=False)
        )
        return "".join(
            kept[a:b].decode(errors="ignore")
            for a, b in pairwise([0, *split_offsets, None])
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "kept"):
            texts = list(
                map(
                    decode_segments,
                    batch["kept"].to_pylist(),
                    batch["spans"].to_pylist(),
                )
            )
            yield pa.record_batch([batch["doc_id"], texts], ["doc_id", "text"])

    return deduplicated.mapInArrow(decode_batches, "doc_id long, text string")


def find_repeated_windows(
    matches: DataFrame,
    texts: DataFrame,
    sampling: SamplingConfig,
    windows_per_group: int = WINDOWS_PER_GROUP,
) -> DataFrame:
    """Find runs of consecutive windows that occur earlier, as ``doc_id``, ``start``, ``windows``.

    Equal windows have the same anchor at the same lead (its offset within the window). To limit
    skew when too many suffixes share a prefix, their windows are partitioned by lead range and
    then by the bytes that all windows in that range must share. In the extreme case, each
    distinct window forms its own group.

    Args:
        matches: Output of ``SuffixIndex.matches``, either in full or filtered by key.
        texts: ``doc_id`` and ``text`` of the indexed documents.
    """
    key_counts = matches.filter(col("key").isNotNull()).groupBy("key").count()
    width = greatest(floor(windows_per_group / col("count")), lit(1)).cast("int")
    skewed_keys = key_counts.select("key", width.alias("width")).filter(
        col("width") < sampling.leads
    )

    def build_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield from _extract_excerpts(batch, sampling)

    def compare_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, 4 * windows_per_group):
            yield _find_repeats_in_groups(batch, sampling.window)

    with Scratch("zstd") as scratch:
        width = coalesce("width", lit(sampling.leads)).alias("width")
        anchors_by_doc = (
            matches.filter(col("key").isNotNull())
            .join(scratch.store(skewed_keys), "key", "left")
            .groupBy("doc_id")
            .agg(
                collect_list(struct("start", "windows", "lead", width)).alias("anchors")
            )
        )
        excerpts = scratch.store(
            join_by_id(texts, anchors_by_doc).mapInArrow(
                build_excerpts, _EXCERPT_SCHEMA
            )
        )
        core = substring("text", col("core_start") + 1, col("core_length"))
        verified_runs = (
            excerpts.filter(col("text").isNotNull())
            .select(xxhash64(core).alias("group"), "doc_id", "start", "windows", "text")
            .repartition("group")
            .sortWithinPartitions("group")
            .mapInArrow(compare_excerpts, _RUN_SCHEMA)
        )
        duplicate_runs = excerpts.filter(col("text").isNull()).select(
            *verified_runs.columns
        )
        known_runs = matches.filter(col("key").isNull()).select(*verified_runs.columns)
        return materialize(verified_runs.union(duplicate_runs).union(known_runs))


def remove_windows(texts: DataFrame, runs: DataFrame, window_size: int) -> DataFrame:
    """Remove the runs from ``find_repeated_windows``. See ``drop_repeated_passages`` for the output."""

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = flatten_bytes(batch["text"])
            doc_idx, (starts, n_windows) = _flatten_struct_lists(batch["runs"])
            order = np.lexsort((starts, doc_idx))
            doc_idx, starts, ends = _merge_ranges(
                doc_idx[order],
                starts[order],
                (starts + n_windows + window_size - 1)[order],
            )
            boundaries = np.column_stack([starts, ends]) + offsets[doc_idx, None]
            lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
            keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
            span_offsets = doc_idx.searchsorted(np.arange(len(offsets)))
            spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    data[keep_mask],
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
            yield pa.record_batch(columns)

    runs_by_doc = runs.groupBy("doc_id").agg(
        collect_list(struct("start", "windows")).alias("runs")
    )
    return join_by_id(texts, runs_by_doc, "left").mapInArrow(
        remove_spans, _RESULT_SCHEMA
    )


def _extract_excerpts(
    batch: pa.RecordBatch, sampling: SamplingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield an excerpt per anchor and lead range, marking the core bytes all its windows share.

    An excerpt identical to an earlier one in the batch is a confirmed repeat and gets a null text.
    """
    data, offsets = flatten_bytes(batch["text"])
    doc_idx, fields = _flatten_struct_lists(batch["anchors"])
    doc_ids = batch["doc_id"].to_numpy()
    order = np.lexsort((fields[0], doc_ids[doc_idx]))
    order = order[~equals_previous((offsets[doc_idx] + fields[0])[order])]
    doc_idx, (start, n_windows, lead, width) = doc_idx[order], (
        field[order] for field in fields
    )
    anchor = start + lead
    last_lead = lead - n_windows + 1
    n_ranges = lead // width - last_lead // width + 1
    max_length = sampling.window + sampling.leads - 1
    excerpt_view = sliding_window_view(
        np.append(data, np.zeros(max_length, np.uint8)), max_length
    )

    for chunk in chunk_by_size(n_ranges, 1 << 16):
        anchor_idx = chunk.start + parent_indices(n_ranges[chunk])
        # Earlier windows have larger leads, so emit the lead ranges in descending order.
        low = (
            -concat_ranges(-(lead // width)[chunk], n_ranges[chunk]) * width[anchor_idx]
        )
        high = np.minimum(low + width[anchor_idx], sampling.leads) - 1
        max_lead = np.minimum(high, lead[anchor_idx])
        first = anchor[anchor_idx] - max_lead
        count = max_lead - np.maximum(low, last_lead[anchor_idx]) + 1
        lengths = count + sampling.window - 1
        flat_data = excerpt_view[offsets[doc_idx[anchor_idx]] + first][
            np.arange(max_length) < lengths[:, None]
        ]
        texts = to_binary_array(
            flat_data, lengths_to_offsets(lengths)
        ).dictionary_encode()
        codes = texts.indices.to_numpy()
        columns = {
            "doc_id": doc_ids[doc_idx[anchor_idx]],
            "start": np.int32(first),
            "windows": np.int32(count),
            "text": texts.dictionary.take(pa.array(codes, mask=duplicate_mask(codes))),
            "core_start": np.int32(max_lead - low),
            "core_length": np.int32(sampling.window - (high - low)),
        }
        yield pa.record_batch(columns)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], windows_per_batch: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted excerpts to about ``windows_per_batch`` windows without splitting a ``group``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(~equals_previous(rows["group"].to_numpy()))
        group_sizes = np.diff(
            lengths_to_offsets(rows["windows"].to_numpy())[group_starts]
        )
        for chunk in chunk_by_size(group_sizes, windows_per_batch):
            yield rows[group_starts[chunk.start] : group_starts[chunk.stop]]
        pending = [rows[group_starts[-1] :]]
    yield from pending


def _find_repeats_in_groups(
    excerpts: pa.RecordBatch, window_size: int
) -> pa.RecordBatch:
    """Return the runs of windows that duplicate an earlier window in these excerpts."""
    excerpts = excerpts.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    group_keys, doc_ids, starts, n_windows = (
        column.to_numpy() for column in excerpts.columns[:4]
    )
    is_duplicate = duplicate_mask(
        excerpts["text"].dictionary_encode().indices.to_numpy()
    )
    _, group_idx, group_sizes = np.unique(
        group_keys[~is_duplicate], return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(~is_duplicate)[group_sizes[group_idx] > 1]

    data, offsets = flatten_bytes(excerpts["text"])
    window_offsets = concat_ranges(offsets[candidates], n_windows[candidates])
    is_repeat = duplicate_mask(
        factorize_rows(sliding_window_view(data, window_size)[window_offsets])
    )
    excerpt_idx = candidates[parent_indices(n_windows[candidates])[is_repeat]]
    repeat_starts = (
        window_offsets[is_repeat] - offsets[excerpt_idx] + starts[excerpt_idx]
    )
    run_doc_ids, run_starts, run_ends = _merge_ranges(
        doc_ids[excerpt_idx], repeat_starts, repeat_starts + 1
    )
    duplicate_ranges = (
        column[is_duplicate] for column in (doc_ids, starts, starts + n_windows)
    )
    dup_doc_ids, dup_starts, dup_ends = _merge_ranges(*duplicate_ranges)
    columns = {
        "doc_id": np.append(run_doc_ids, dup_doc_ids),
        "start": np.int32(np.append(run_starts, dup_starts)),
        "windows": np.int32(np.append(run_ends - run_starts, dup_ends - dup_starts)),
    }
    return pa.record_batch(columns)


def _merge_ranges(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges that have the same key.

    The input must be grouped by key, with ascending starts and ends within each key.
    """
    extends_previous = equals_previous(keys) & (starts <= np.roll(ends, 1))
    return (
        keys[~extends_previous],
        starts[~extends_previous],
        ends[~np.roll(extends_previous, -1)],
    )


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one int64 array per field."""
    fields = [field.to_numpy().astype(np.int64) for field in lists.flatten().flatten()]
    return parent_indices(lists.value_lengths().fill_null(0).to_numpy()), fields
