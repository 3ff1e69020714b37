"""Word shingle sets with min-max hash signatures, parity bitmaps and exact overlap counts."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.arrays import (
    Words,
    lengths_to_offsets,
    to_binary_array,
    first_occurrence_indices,
    flatten_bytes,
    chunk_by_size,
    splitmix64,
)

_MIN_BITMAP_BITS, _BITS_PER_SHINGLE = 512, 4
_MAX_PERMUTATIONS = 128
_SHINGLE_BATCH_SIZE = 1 << 16
_BITMAP_WORD_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters for min-max signatures (Ji, Li, Yan, Tian and Zhang, ICDM 2013).

    Under a random permutation, two sets have the same minimum with probability equal to their
    Jaccard similarity, and the same holds for the maximum. Keeping both gives two unbiased
    samples per hash evaluation, with lower variance because they are drawn without replacement.
    """

    bands: int = 36
    permutations_per_band: int = 3
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, threshold: float, max_false_negative_rate: float = 2e-5
    ) -> "Banding":
        """Choose the fewest bands that meet the false negative limit for pairs at the threshold.

        Wide bands reduce false positives, but a low threshold would need too many of them.
        The band width is reduced until the signature needs at most 128 permutations, if possible.
        """
        for band_width in range(cls.permutations_per_band, 0, -1):
            mismatch_prob = 1 - threshold ** (2 * band_width)
            bands = (
                math.ceil(math.log(max_false_negative_rate, mismatch_prob))
                if mismatch_prob
                else 1
            )
            if bands * band_width <= _MAX_PERMUTATIONS:
                break
        return cls(bands, band_width)

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two large sets with this similarity share no band."""
        return (1 - similarity ** (2 * self.permutations_per_band)) ** self.bands


class ShingleSets:
    """The distinct shingles of ``shingle_words`` words in each text, after ASCII lowercasing.

    A text with fewer words has a single shingle of all its words. A text with no words has none.
    """

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        self._words = Words.split(*flatten_bytes(pc.ascii_lower(texts)))
        _, rows = self._words.windows(shingle_words)
        self._rows = _deduplicate_rows(rows)
        self.sizes = np.bincount(self._rows[:, 0], minlength=len(texts))

    @cached_property
    def _hashes(self) -> np.ndarray:
        vocabulary = self._words.spellings.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*vocabulary, b""]), np.uint64
        )
        hashes = np.zeros(len(self._rows), np.uint64)
        for word_ids in self._rows.T[1:]:
            hashes = splitmix64(hashes + word_hashes[word_ids])
        return hashes

    def signatures(self, permutations: int, seed: int) -> np.ndarray:
        """Return the minimum and maximum hash per set and permutation. Empty sets get zeros."""
        random_bits = splitmix64(
            np.arange(permutations, dtype=np.uint64) + splitmix64(np.uint64([seed + 1]))
        )
        # An affine map with an odd multiplier is a permutation of the 32-bit integers.
        multipliers = random_bits.astype(np.uint32) | 1
        increments = (random_bits >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        offsets = lengths_to_offsets(self.sizes[non_empty])
        hashes = (self._hashes >> 32).astype(np.uint32)
        min_max = np.empty((permutations, 2, len(non_empty)), np.uint32)
        for chunk in chunk_by_size(self.sizes[non_empty], _SHINGLE_BATCH_SIZE):
            values = hashes[offsets[chunk.start] : offsets[chunk.stop]]
            starts = offsets[chunk] - offsets[chunk.start]
            permuted = np.empty_like(values)
            for i in range(permutations):
                np.multiply(values, multipliers[i], out=permuted)
                permuted += increments[i]
                min_max[i, 0, chunk] = np.minimum.reduceat(permuted, starts)
                min_max[i, 1, chunk] = np.maximum.reduceat(permuted, starts)
        signatures = np.zeros((len(self.sizes), permutations, 2), np.uint32)
        signatures[non_empty] = min_max.transpose(2, 0, 1)
        return signatures

    def band_keys(self, banding: Banding) -> np.ndarray:
        """Return a 64-bit LSH key per set and band, hashed from the band's number and values."""
        signatures = self.signatures(
            banding.bands * banding.permutations_per_band, banding.seed
        )
        keys = splitmix64(np.arange(1, banding.bands + 1, dtype=np.uint64))
        for values in signatures.reshape(len(self.sizes), banding.bands, -1).transpose(
            2, 0, 1
        ):
            keys = splitmix64(keys + values)
        return keys.view(np.int64)

    def parities(self) -> pa.Array:
        """Return a power-of-two-sized parity bitmap per set, in which each shingle flips one bit."""
        min_bits = np.maximum(self.sizes * _BITS_PER_SHINGLE, _MIN_BITMAP_BITS)
        widths = 1 << np.ceil(np.log2(min_bits)).astype(np.int64)
        bit_offsets = lengths_to_offsets(widths)
        set_idx = self._rows[:, 0]
        bit_idx = bit_offsets[set_idx] + (
            self._hashes.view(np.int64) & (widths[set_idx] - 1)
        )
        bitmaps = np.zeros(bit_offsets[-1] // 8, np.uint8)
        np.bitwise_xor.at(bitmaps, bit_idx >> 3, np.uint8(1 << (bit_idx & 7)))
        return to_binary_array(bitmaps, bit_offsets // 8)

    def union_sizes(self) -> np.ndarray:
        """Return exact union sizes, pairing the first half of the sets with the second by position."""
        rows = self._rows.copy()
        n_pairs = len(self.sizes) // 2
        rows[:, 0] %= n_pairs
        return np.bincount(_deduplicate_rows(rows)[:, 0], minlength=n_pairs)


def symmetric_difference_lower_bounds(
    left: Sequence[bytes], right: Sequence[bytes]
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each left/right parity bitmap pair.

    Shared shingles cancel out under XOR, so each differing bit implies a distinct unshared shingle
    (Sandes, Teodoro and Melo, Information Systems 2020). The longer bitmap is first XOR-folded to
    the length of the shorter one.
    """
    lower_bounds = np.empty((len(left), len(right)), np.int64)
    right_groups = _group_by_length(right)
    for rows, left_words in _group_by_length(left):
        for columns, right_words in right_groups:
            width = min(left_words.shape[1], right_words.shape[1])
            a, b = (
                np.bitwise_xor.reduce(m.reshape(len(m), -1, width), 1)
                for m in (left_words, right_words)
            )
            step = max(1, _BITMAP_WORD_BATCH_SIZE // b.size)
            for start in range(0, len(a), step):
                hamming_distances = np.bitwise_count(
                    a[start : start + step, None] ^ b
                ).sum(axis=2)
                lower_bounds[rows[start : start + step, None], columns] = (
                    hamming_distances
                )
    return lower_bounds


def _deduplicate_rows(rows: np.ndarray) -> np.ndarray:
    return rows.compress(first_occurrence_indices(rows) == np.arange(len(rows)), axis=0)


def _group_by_length(bitmaps: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group bitmaps by length, returning each group's indices and a matrix of its 64-bit words."""
    indices_by_length: dict[int, list[int]] = {}
    for i, bitmap in enumerate(bitmaps):
        indices_by_length.setdefault(len(bitmap), []).append(i)
    concatenated = (
        (group, b"".join(bitmaps[i] for i in group))
        for group in indices_by_length.values()
    )
    return [
        (np.array(group), np.frombuffer(data, np.uint64).reshape(len(group), -1))
        for group, data in concatenated
    ]
