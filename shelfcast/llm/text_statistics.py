"""Per-text counts used by the quality rules, computed one batch at a time."""

import string
import unicodedata
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    Words,
    first_occurrence_indices,
    flatten_bytes,
    translate_bytes,
    parent_indices,
)
from shelfcast.llm.documents import WHITE_SPACE

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

CHARACTER_CLASSES = (
    "space",
    "symbol",
    "upper",
    "lower",
    "letter",
    "digit",
    "punctuation",
    "other",
)

# Maps a Unicode general category, or its first letter, to a character class.
_CATEGORY_TO_CLASS = {
    "Lu": "upper",
    "Ll": "lower",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
}
_CONTINUATION = len(CHARACTER_CLASSES)
_LEAD = len(CHARACTER_CLASSES) + 1


def character_class(character: str) -> int:
    """Return the index of the character's class in ``CHARACTER_CLASSES``."""
    if character in WHITE_SPACE + SYMBOLS:
        return CHARACTER_CLASSES.index("symbol" if character in SYMBOLS else "space")
    category = unicodedata.category(character)
    class_name = _CATEGORY_TO_CLASS.get(category) or _CATEGORY_TO_CLASS.get(
        category[0], "other"
    )
    return CHARACTER_CLASSES.index(class_name)


_BYTE_TO_CLASS = bytes(
    [*map(character_class, map(chr, range(128))), *[_CONTINUATION] * 64, *[_LEAD] * 64]
)


class TextStatistics:
    """Statistics for a batch of valid, non-null texts, each with one value or row per text."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, self._bounds = flatten_bytes(texts)
        self._words = Words.split(self._data, self._bounds)
        self.n_words = self._words.counts
        self.text_of_word = parent_indices(self.n_words)

    @cached_property
    def folded_words(self) -> Words:
        """The words, lowercased and stripped of leading and trailing punctuation."""
        return self._words.folded(string.punctuation)

    @cached_property
    def class_counts(self) -> np.ndarray:
        """The number of code points in each of ``CHARACTER_CLASSES``."""
        classes = translate_bytes(_BYTE_TO_CLASS, self._data)
        non_ascii_utf32 = (
            self._data[self._data >= 128].tobytes().decode().encode("utf-32-le")
        )
        code_points, inverse = np.unique(
            np.frombuffer(non_ascii_utf32, "<u4"), return_inverse=True
        )
        classes[classes == _LEAD] = np.uint8(
            [character_class(chr(p)) for p in code_points]
        )[inverse]
        counts = [
            np.bincount(classes[a:b], minlength=_LEAD)
            for a, b in pairwise(self._bounds)
        ]
        return np.stack(counts)[:, :_CONTINUATION]

    @property
    def word_chars(self) -> np.ndarray:
        """The number of non-whitespace code points."""
        n_spaces = self.class_counts[:, CHARACTER_CLASSES.index("space")]
        return self.class_counts.sum(axis=1) - n_spaces

    @property
    def n_symbols(self) -> np.ndarray:
        """The number of characters that are in ``SYMBOLS``."""
        return self.class_counts[:, CHARACTER_CLASSES.index("symbol")]

    @property
    def n_dup_lines(self) -> np.ndarray:
        """The number of non-blank lines that duplicate an earlier line in the same text."""
        texts = (self._data[a:b].tobytes() for a, b in pairwise(self._bounds))
        non_blank_lines = (
            list(filter(bytes.strip, text.split(b"\n"))) for text in texts
        )
        return np.int64([len(lines) - len(set(lines)) for lines in non_blank_lines])

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """The number of words covered by n-grams (n = ``REPEAT_WINDOW``) that repeat in the text."""
        starts, ngrams = self._words.windows(REPEAT_WINDOW)
        ngram_ids = first_occurrence_indices(ngrams)
        repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        is_covered = np.zeros(len(self.text_of_word), bool)
        for offset in range(REPEAT_WINDOW):
            is_covered[repeat_starts + offset] = True
        return np.bincount(self.text_of_word[is_covered], minlength=len(self.n_words))

    def word_counts(self, vocabulary: list[str]) -> np.ndarray:
        """Count each vocabulary word in ``folded_words``, with out-of-vocabulary words counted last."""
        words = self.folded_words
        n_bins = len(vocabulary) + 1
        vocab_idx = pc.index_in(words.spellings, pa.array(vocabulary, pa.string()))
        flat_idx = (
            self.text_of_word * n_bins
            + vocab_idx.fill_null(n_bins - 1).to_numpy()[words.ids]
        )
        return np.bincount(flat_idx, minlength=len(self.n_words) * n_bins).reshape(
            -1, n_bins
        )
