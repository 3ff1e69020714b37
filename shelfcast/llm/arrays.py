"""Vectorised building blocks for the work that tasks do on Arrow batches of text."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.documents import WHITE_SPACE

# Tasks work on about this much text at a time, which bounds their temporary arrays.
SLICE_BYTES = 2 << 20

NOT_WHITE_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For items of these lengths laid end to end, the item that each element belongs to."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to at most ``limit``. A larger item stands alone."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """The length of each string or binary value in bytes."""
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most ``limit`` bytes of a column, or a single row."""
    for batch in batches:
        for rows in chunk_by_size(byte_lengths(batch[column]), limit):
            yield batch[rows]
    # Workers outlive their tasks, and would otherwise sit on their peak memory while idle.
    pa.default_memory_pool().release_unused()


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings laid end to end, and their bounds."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The raw bytes of an array, as one binary value between each two element ``bounds``."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * data.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(data).view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """One list of the values between each two ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def translate_bytes(table: bytes, data: np.ndarray) -> np.ndarray:
    """Map every byte through a table of 256 bytes."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Number the distinct rows of a matrix in order of appearance, comparing them in full."""
    kind = pa.binary(rows.shape[1] * rows.itemsize)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(rows).ravel())]
    return (
        pa.Array.from_buffers(kind, len(rows), buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )


def duplicate_mask(names: np.ndarray) -> np.ndarray:
    """For names given in order of appearance, which elements repeat an earlier one."""
    return np.diff(np.maximum.accumulate(names), prepend=-1) == 0


def first_occurrence_indices(rows: np.ndarray) -> np.ndarray:
    """For each row of a narrow integer matrix, the place of the first row that equals it.

    Most rows are alone in their hash slot; only the others need to be compared.
    """
    hashes = np.zeros(len(rows), np.int64)
    for column in rows.T:
        hashes += column
        hashes *= 0x2545F4914F6CDD1D
    slots = (hashes.view(np.uint64) >> 62 - len(rows).bit_length()).view(np.int64)
    crowded = np.flatnonzero(np.bincount(slots)[slots] > 1)
    names = factorize_rows(rows[crowded])
    first = np.arange(len(rows))
    first[crowded] = crowded[~duplicate_mask(names)][names]
    return first


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection of 64-bit integers that spreads every bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """All words of some texts, in order.

    Attributes:
        spellings: The distinct words, as bytes.
        ids: For each word, its place in ``spellings``.
        starts: For each word, its first byte in the texts laid end to end.
        counts: For each text, its number of words.
    """

    spellings: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(
        cls, data: np.ndarray, bounds: np.ndarray, is_word_byte: bytes = NOT_WHITE_SPACE
    ) -> "Words":
        """Find the words in the output of ``flat_bytes``."""
        inside = translate_bytes(is_word_byte, data).view(bool)
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[bounds] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        words = to_binary_array(
            data[inside], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        counts = np.diff(np.searchsorted(starts, bounds))
        return cls(words.dictionary, words.indices.to_numpy(), starts, counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of ``width`` words: its first word, and a row of its text and its word ids.

        A text with fewer words, but at least one, has a single window padded with -1.
        """
        per_text = np.where(self.counts > 0, np.maximum(self.counts - width + 1, 1), 0)
        first = concat_ranges(lengths_to_offsets(self.counts)[:-1], per_text)
        rows = np.empty((len(first), width + 1), np.int32)
        rows[:, 0] = parent_indices(per_text)
        short = np.flatnonzero((self.counts > 0) & (self.counts < width))
        short_rows = lengths_to_offsets(per_text)[short]
        for step in range(width):
            rows[:, step + 1] = self.ids.take(first + step, mode="clip")
            rows[short_rows[self.counts[short] <= step], step + 1] = -1
        return first, rows

    def folded(self, trim: str) -> "Words":
        """The same words as lower-case strings, without these characters at their ends."""
        lowered = pc.utf8_lower(self.spellings.cast(pa.string()))
        merged = pc.utf8_trim(lowered, trim).dictionary_encode()
        ids = merged.indices.to_numpy()[self.ids]
        return Words(merged.dictionary, ids, self.starts, self.counts)
