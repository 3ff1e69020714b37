"""Minimizer sampling of the suffixes a sparse suffix array needs to find all long repeats.

A window's anchor (its minimizer) is the suffix starting in that window whose prefix has the
lowest hash (Grabowski and Raniszewski, SPIRE 2015). The choice depends only on the window's
bytes, so equal windows have anchors with the same prefix. Adjacent windows usually share an
anchor, so few suffixes need to be indexed.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.arrays import concat_ranges, splitmix64

# Suffix states: the first occurrence of a prefix in a task's slice of text, a later occurrence,
# or a placeholder for windows that are already known to repeat.
FIRST, LATER, KNOWN = 0, 1, 2

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SamplingConfig:
    """Sampling settings: the ``window`` size and the ``depth`` (prefix length) to sort by, in bytes.

    A larger depth samples more suffixes but produces fewer spurious matches.
    """

    window: int = 100
    depth: int = 24

    def __post_init__(self) -> None:
        if self.depth % 8 or not 0 < self.depth <= self.window < 1 << 15:
            raise ValueError(
                "depth must be a multiple of 8, and window from depth to 32,767"
            )

    @property
    def leads(self) -> int:
        """The number of possible anchor offsets within a window."""
        return self.window - self.depth + 1

    @property
    def suffix_type(self) -> np.dtype:
        """The structured dtype of a sampled suffix.

        Each suffix anchors ``windows`` consecutive windows beginning at ``start``, and ``lead``
        is its byte offset within the first of them.
        """
        position_fields = [
            ("doc_id", "<i8"),
            ("start", "<i4"),
            ("windows", "<i4"),
            ("lead", "<i2"),
        ]
        return np.dtype(
            [("prefix", f"S{self.depth}"), *position_fields, ("state", "u1")]
        )

    def suffix_array(
        self, doc_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the sorted anchors of all windows, given the output of ``flatten_bytes``."""
        if len(data) < self.window:
            return np.zeros(0, self.suffix_type)
        starts, n_windows, anchors = self._anchors(data, offsets)
        prefixes = (
            sliding_window_view(data, self.depth)[anchors]
            .view(f"S{self.depth}")
            .ravel()
        )
        known_starts, known_ends = self._periodic(
            data, starts, n_windows, anchors, prefixes
        )
        first = starts.searchsorted(known_starts)
        last = starts.searchsorted(known_ends)
        keep_mask = np.ones(len(starts), bool)
        keep_mask[concat_ranges(first + 1, last - first - 1)] = False

        doc_idx = offsets.searchsorted(starts, "right") - 1
        suffixes = np.zeros(len(starts), self.suffix_type)
        suffixes["prefix"], suffixes["lead"] = prefixes, anchors - starts
        suffixes["doc_id"], suffixes["start"] = (
            doc_ids[doc_idx],
            starts - offsets[doc_idx],
        )
        suffixes["windows"] = n_windows
        suffixes["windows"][first], suffixes["state"][first] = (
            known_ends - known_starts,
            KNOWN,
        )

        is_known = suffixes["state"] == KNOWN
        sorted_suffixes = sort_suffixes(suffixes[keep_mask & ~is_known])
        sorted_suffixes["state"][equals_previous(sorted_suffixes["prefix"])] = LATER
        return np.concatenate([sorted_suffixes, suffixes[is_known]])

    def _anchors(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each anchor's first window, window count and position. Ties pick the leftmost."""
        n_windows = len(data) - self.window + 1
        anchors = np.empty(n_windows, np.int32)
        for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
            chunk = data[start : start + _WINDOW_BATCH_SIZE + self.window - 1]
            anchors[start : start + _WINDOW_BATCH_SIZE] = start + self._lowest(chunk)
        tail_lengths = np.minimum(np.diff(offsets), self.window - 1)
        cross_doc_starts = concat_ranges(offsets[1:] - tail_lengths, tail_lengths)
        anchors[cross_doc_starts[cross_doc_starts < n_windows]] = -1
        starts = np.flatnonzero(~equals_previous(anchors))
        is_valid = anchors[starts] >= 0
        return (
            starts[is_valid],
            np.diff(starts, append=n_windows)[is_valid],
            anchors[starts[is_valid]],
        )

    def _lowest(self, data: np.ndarray) -> np.ndarray:
        """Return the position of each window's minimizer, the suffix with the lowest prefix hash."""
        n_prefixes = len(data) - self.depth + 1
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        words ^= words >> 29
        keys = np.zeros(n_prefixes, np.uint64)
        for offset in range(0, self.depth, 8):
            keys += words[offset : offset + n_prefixes]
            keys *= np.uint64(0xBF58476D1CE4E5B9)
        keys &= ~_POSITION_MASK
        keys |= np.arange(n_prefixes, dtype=np.uint64)
        covered = 1
        while covered < self.leads:
            step = min(covered, self.leads - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        return keys.astype(np.int32)

    def _periodic(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        n_windows: np.ndarray,
        anchors: np.ndarray,
        prefixes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find ranges of windows that equal those one period earlier, covering whole anchors only.

        Periodic text such as "ha ha ha" has an anchor in every period. Comparing it with itself
        here keeps those anchors out of the index. A window's first occurrence is never included.
        """
        ends = starts + n_windows
        repeats_previous = equals_previous(prefixes) & (starts == np.roll(ends, 1))
        periods = np.where(repeats_previous, np.diff(anchors, prepend=0), 0)
        change_points = np.flatnonzero(np.diff(periods, prepend=0, append=0))
        ranges = []
        for first, last in zip(change_points[:-1], change_points[1:], strict=True):
            if periods[first] and last - first > 2:
                # From the second anchor on, the window one period earlier is in the same document.
                start = starts[first + 1]
                end = ends[last - 1] + self.window - 1
                is_equal = (
                    data[start:end]
                    == data[start - periods[first] : end - periods[first]]
                )
                match_length = len(is_equal) if is_equal.all() else is_equal.argmin()
                n_covered_anchors = ends[first + 1 : last].searchsorted(
                    start + match_length - self.window + 2
                )
                if n_covered_anchors:
                    ranges.append((start, ends[first + n_covered_anchors]))
        return tuple(np.array(ranges, np.int64).reshape(-1, 2).T)


def sort_suffixes(suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes lexicographically by prefix. Presorted runs are merged rather than re-sorted."""
    return suffixes.take(np.argsort(suffixes["prefix"], kind="stable"))


def equals_previous(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the elements that equal the previous element."""
    mask = np.zeros(len(values), bool)
    mask[1:] = values[1:] == values[:-1]
    return mask


def hash_prefixes(suffixes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each suffix's prefix, used for partitioning but never for equality."""
    prefixes = np.ascontiguousarray(suffixes["prefix"])
    hashes = np.zeros(len(suffixes), np.uint64)
    for words in prefixes.view("<u8").reshape(-1, prefixes.itemsize // 8).T:
        hashes = splitmix64(hashes + words)
    return hashes
