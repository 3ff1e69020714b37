"""Fuzzy matching of words against a lexicon by edit distance.

A word's Levenshtein automaton is intersected with the trie of the terms (Schulz and Mihov,
IJDAR 2002). A state of the product automaton is the set of trie nodes reachable from the input
so far, each with its minimum edit count. States do not depend on the rest of the word, so they
are built lazily and cached, and whole arrays of words advance by transition table lookups.

Building states is expensive and most words are far from every term, so a prefilter rejects
those words first. It has no false negatives: if two words are within k edits, their length-n
prefixes (padded if shorter) can be made equal by deleting k characters from each.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import lengths_to_offsets, flatten_bytes

# Allow one edit per this many letters of a term, as short terms are too close to common words.
LETTERS_PER_EDIT = 4

# Leetspeak substitutions. "1" and "!" can mean either "i" or "l", so there are two tables.
_LEET_CHARS = "013457@$!"
_LEET_TRANSLATIONS = [
    str.maketrans(_LEET_CHARS, letters) for letters in ("oieastasi", "oleastasl")
]

_DEAD, _START, _UNKNOWN = 0, 1, -1
_MAX_CELLS = 1 << 22
_WORD_BATCH_SIZE = 1 << 16

# Prefix lengths for successive prefilter stages: the first is cheap, the last is selective.
_PREFIX_LENGTHS = (8, 16)
_SLOT_BITS = 21
_HASH_MULTIPLIERS = np.random.default_rng(0).integers(
    0, 1 << 64, _PREFIX_LENGTHS[-1], np.uint64
)

_State = frozenset[tuple[int, int]]


class FuzzyLexicon:
    """Matches words to terms with up to ``max_edits`` insertions, deletions or substitutions.

    Args:
        swaps: Count a transposition of adjacent letters as one edit instead of two.
    """

    def __init__(
        self, terms: Sequence[str], max_edits: int = 1, swaps: bool = False
    ) -> None:
        self._letters = np.array(
            sorted({ord(letter) for term in terms for letter in term}), int
        )
        self._children: list[dict[int, int]] = [{}]
        # Per node: the largest edit budget of any term in its subtree.
        self._tolerance = [0]
        self._ends: dict[int, tuple[int, int]] = {}
        terms_by_budget: dict[int, list[str]] = {}
        for term_index, term in enumerate(terms):
            edit_budget = min(max_edits, len(term) // LETTERS_PER_EDIT)
            self._insert(term_index, term, edit_budget)
            terms_by_budget.setdefault(edit_budget, []).append(term)
        self._screens = [
            _CandidateFilter(*self._spell(pa.array(group, pa.string())), edit_budget)
            for edit_budget, group in terms_by_budget.items()
        ]
        # Maps (node, transposed letter) to an intermediate node that expects the skipped letter.
        self._halfway: dict[tuple[int, int], int] = {}
        self._trie_size = len(self._children)
        if swaps:
            self._add_swaps()
        self._forget()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of word index, term index and edit distance."""
        matches = []
        for batch_start in range(0, len(words), _WORD_BATCH_SIZE):
            if self._moves.size > _MAX_CELLS:
                self._forget()
            states = self._run(words.slice(batch_start, _WORD_BATCH_SIZE))
            matches += [
                (batch_start + word_index, *accepted)
                for word_index in np.flatnonzero(states).tolist()
                for accepted in self._accepted[states[word_index]]
            ]
        return tuple(np.array(matches, np.int64).reshape(-1, 3).T)

    def match_disguised(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``match``, but also decode leetspeak in words that contain at least one letter.

        Decoding does not count against a term's edit budget, but is reported as one extra edit.
        """
        has_leet_chars = pc.match_substring_regex(words, f"[{_LEET_CHARS}]")
        leet_indices = np.flatnonzero(has_leet_chars.to_numpy(False))
        leet_indices = leet_indices[
            pc.match_substring_regex(words.take(leet_indices), r"\pL").to_numpy(False)
        ]
        matches = [self.match(words)]
        leet_words = words.take(leet_indices).to_pylist()
        for translation in _LEET_TRANSLATIONS:
            decoded = pa.array(
                [word.translate(translation) for word in leet_words], pa.string()
            )
            word_indices, term_indices, edits = self.match(decoded)
            matches.append((leet_indices[word_indices], term_indices, edits + 1))
        return tuple(np.hstack(matches))

    def _insert(self, term_index: int, term: str, edit_budget: int) -> None:
        node = 0
        for letter in self._letters.searchsorted([*map(ord, term)]).tolist():
            self._tolerance[node] = max(self._tolerance[node], edit_budget)
            node = self._children[node].setdefault(letter, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._tolerance.append(0)
        self._tolerance[node] = max(self._tolerance[node], edit_budget)
        self._ends[node] = term_index, edit_budget

    def _add_swaps(self) -> None:
        for node in range(self._trie_size):
            for first, child in self._children[node].items():
                for second, target in self._children[child].items():
                    swap_node = self._halfway.setdefault(
                        (node, second), len(self._children)
                    )
                    if swap_node == len(self._children):
                        self._children.append({})
                        self._tolerance.append(self._tolerance[node])
                    self._children[swap_node][first] = target

    def _may_edit(self, node: int, edits: int) -> bool:
        return edits < self._tolerance[node] and node < self._trie_size

    def _forget(self) -> None:
        self._numbers: dict[_State, int] = {}
        self._states: list[_State] = []
        self._accepted: list[list[tuple[int, int]]] = []
        # Transition table. The last column covers all letters outside the lexicon's alphabet.
        self._moves = np.full((2, len(self._letters) + 1), _UNKNOWN, np.int32)
        self._number([])
        self._number([(0, 0)])

    def _spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as a flat array of alphabet indices, plus word offsets."""
        code_points = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        letters = self._letters.searchsorted(code_points)
        letters[np.append(self._letters, -1)[letters] != code_points] = len(
            self._letters
        )
        return letters, lengths_to_offsets(pc.utf8_length(words).to_numpy())

    def _run(self, words: pa.Array) -> np.ndarray:
        """Return each word's final state, or the dead state if it cannot match."""
        letters, offsets = self._spell(words)
        prefixes = _extract_prefixes(letters, offsets)
        lengths = np.diff(offsets)
        states = np.full(len(words), _DEAD)
        positions = offsets[:-1].copy()
        for prefilter in self._screens:
            states[prefilter.passing(prefixes, lengths)] = _START
        active = np.flatnonzero((states == _START) & (lengths > 0))
        n_columns = self._moves.shape[1]
        while len(active):
            cells = states[active] * n_columns + letters[positions[active]]
            for cell in np.unique(
                cells[self._moves.ravel()[cells] == _UNKNOWN]
            ).tolist():
                state, letter = divmod(cell, n_columns)
                next_state = self._step(self._states[state], letter)
                self._moves[state, letter] = next_state
            states[active] = self._moves.ravel()[cells]
            positions[active] += 1
            active = active[
                (states[active] != _DEAD) & (positions[active] < offsets[active + 1])
            ]
        return states

    def _step(self, state: _State, letter: int) -> int:
        """Consume a letter as a match, substitution, insertion or transposition."""
        reachable = []
        for node, edits in state:
            children = self._children[node]
            if letter in children:
                reachable.append((children[letter], edits))
            if self._may_edit(node, edits):
                reachable += [
                    (target, edits + 1) for target in (node, *children.values())
                ]
                if (node, letter) in self._halfway:
                    reachable.append((self._halfway[node, letter], edits + 1))
        return self._number(reachable)

    def _number(self, reachable: list[tuple[int, int]]) -> int:
        """Get or create the state id for the closure of these nodes under deletions from a term."""
        min_edits: dict[int, int] = {}
        while reachable:
            node, edits = reachable.pop()
            if edits < min_edits.get(node, self._tolerance[node] + 1):
                min_edits[node] = edits
                if self._may_edit(node, edits):
                    reachable += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            terminals = (
                (*self._ends[node], edits)
                for node, edits in state
                if node in self._ends
            )
            self._accepted.append(
                [
                    (term, edits)
                    for term, edit_budget, edits in terminals
                    if edits <= edit_budget
                ]
            )
            if len(self._states) > len(self._moves):
                self._moves = np.vstack(
                    [self._moves, np.full_like(self._moves, _UNKNOWN)]
                )
        return self._numbers[state]


class _CandidateFilter:
    """Prefilters words by length and prefix to those that may be within ``max_edits`` of a term."""

    def __init__(
        self, letters: np.ndarray, offsets: np.ndarray, max_edits: int
    ) -> None:
        lengths = np.diff(offsets)
        self._edits = max_edits
        self._shortest = lengths.min() - max_edits
        self._longest = lengths.max() + max_edits
        prefixes = _extract_prefixes(letters, offsets)
        self._sieves = []
        for width in _PREFIX_LENGTHS:
            term_hashes = np.sort(
                np.hstack([*_hash_deletion_variants(prefixes[:, :width], max_edits)])
            )
            occupied_slots = np.zeros(1 << _SLOT_BITS, bool)
            occupied_slots[_hash_to_slot(term_hashes)] = True
            self._sieves.append((width, term_hashes, occupied_slots))

    def passing(self, prefixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the indices of the candidate words that pass the filter."""
        candidates = np.flatnonzero(
            (self._shortest <= lengths) & (lengths <= self._longest)
        )
        for width, term_hashes, occupied_slots in self._sieves:
            has_match = np.zeros(len(candidates), bool)
            for word_hashes in _hash_deletion_variants(
                prefixes[candidates, :width], self._edits
            ):
                slot_hits = np.flatnonzero(occupied_slots[_hash_to_slot(word_hashes)])
                nearest = term_hashes.take(
                    term_hashes.searchsorted(word_hashes[slot_hits]), mode="clip"
                )
                has_match[slot_hits[nearest == word_hashes[slot_hits]]] = True
            candidates = candidates[has_match]
        return candidates


def _extract_prefixes(letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a matrix with one zero-padded, fixed-width prefix per word."""
    indices = offsets[:-1, np.newaxis] + np.arange(_PREFIX_LENGTHS[-1])
    indices[indices >= offsets[1:, np.newaxis]] = -1
    # Collisions from reducing letters to one byte can only cause false positives.
    return np.append(letters % 255 + 1, 0).astype(np.uint8)[indices]


def _hash_deletion_variants(
    prefixes: np.ndarray, n_deletions: int
) -> Iterator[np.ndarray]:
    """Yield the prefix hashes for each way of deleting ``n_deletions`` letters."""
    prefixes, width = prefixes.astype(np.uint64), prefixes.shape[1]
    for kept_positions in combinations(range(width), max(width - n_deletions, 0)):
        multipliers = np.zeros(width, np.uint64)
        multipliers[list(kept_positions)] = _HASH_MULTIPLIERS[: len(kept_positions)]
        yield prefixes @ multipliers


def _hash_to_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)
