"""Feature extraction for abuse detection, based on lexicon matches and their context."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import Words, lengths_to_offsets, byte_lengths, flatten_bytes
from shelfcast.llm.fuzzy_lexicon import FuzzyLexicon

# In order: directly used terms (high-confidence, low-confidence and misspelled), terms targeting
# the reader, terms that are only quoted or reported, the density of direct use, and text length.
FEATURES = ("sure", "doubtful", "misspelt", "aimed", "mentioned", "density", "length")

CONTEXT_WORDS = 6
QUOTATION_WORDS = 30
HIGH_CONFIDENCE_WEIGHT = 0.8

# Cues for reported speech or discussion of a word itself, in English, French, German and Spanish.
REPORTING_WORDS = """
    said says wrote called calling quote quoted word words term slur insult
    dit écrit traité cité mot terme insulte
    sagte schrieb nannte zitiert wort begriff beleidigung
    dijo escribió llamó citó palabra término insulto
""".split()

# Words that address the reader, in the same languages.
SECOND_PERSON_WORDS = (
    "you your yourself u tu toi vous dich dir bist euch tú usted eres".split()
)

# Symbols substituted for letters are kept inside a word but trimmed from its ends.
_OBFUSCATION_CHARS = "*@$!"
_IS_WORD_BYTE = bytes(
    b > 127 or chr(b).isalnum() or chr(b) in _OBFUSCATION_CHARS for b in range(256)
)


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights from 0 to 1.

    Attributes:
        weights: One row per lexicon variant. A weight of 0 excludes the term from that variant.
        lookalikes: Allowlist of harmless words that would otherwise match as misspelled terms.
    """

    terms: Sequence[str]
    weights: np.ndarray
    lookalikes: Sequence[str] = ()
    max_edits: int = 2

    def matcher(self) -> FuzzyLexicon:
        """Build an automaton that matches the terms and their misspellings."""
        return FuzzyLexicon(self.terms, self.max_edits, swaps=True)


class TokenizedTexts:
    """A batch of valid, non-null texts, tokenized into lowercase words."""

    def __init__(self, texts: pa.Array) -> None:
        texts = pc.replace_substring_regex(texts, "[“”„«»]", '"')
        texts = pc.replace_substring_regex(
            texts, r"[\x{80}-\x{BF}\x{2000}-\x{206F}]", " "
        )
        self._data, self._bounds = flatten_bytes(texts)
        self.words = Words.split(self._data, self._bounds, _IS_WORD_BYTE).folded(
            _OBFUSCATION_CHARS
        )
        self._word_bounds = lengths_to_offsets(self.words.counts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return self._word_bounds.searchsorted(positions, "right") - 1

    def near(self, positions: np.ndarray, cues: Sequence[str]) -> np.ndarray:
        """Return whether each word position has a cue within ``CONTEXT_WORDS`` words."""
        is_cue = pc.is_in(self.words.spellings, pa.array(cues)).to_numpy(False)
        cue_positions = np.flatnonzero(is_cue[self.words.ids])
        window_start, window_end = self._around(positions, CONTEXT_WORDS)
        return cue_positions.searchsorted(window_start) < cue_positions.searchsorted(
            window_end
        )

    def quoted(self, positions: np.ndarray) -> np.ndarray:
        """Return whether each word position is on a line starting with ">" or in a short quote.

        Both quotation marks must be within ``QUOTATION_WORDS`` words, so neither an unmatched mark
        nor a pair around an entire text can mask abuse.
        """
        text_indices = self.text_of(positions)
        byte_offsets = self.words.starts[positions]
        text_start = self._bounds[text_indices]
        text_end = self._bounds[text_indices + 1]
        quote_offsets = np.r_[
            -1, np.flatnonzero(self._data == ord('"')), len(self._data)
        ]
        next_quote = quote_offsets.searchsorted(byte_offsets)
        in_quotes = ((next_quote - quote_offsets.searchsorted(text_start)) % 2 == 1) & (
            quote_offsets[next_quote] < text_end
        )
        quote_start, quote_end = (
            self.words.starts.searchsorted(quote_offsets[i])
            for i in (next_quote - 1, next_quote)
        )
        is_short = (
            np.maximum(positions - quote_start, quote_end - positions)
            <= QUOTATION_WORDS
        )
        newline_offsets = np.r_[-1, np.flatnonzero(self._data == ord("\n"))]
        line_start = np.maximum(
            newline_offsets[newline_offsets.searchsorted(byte_offsets) - 1] + 1,
            text_start,
        )
        return (in_quotes & is_short) | (self._data[line_start] == ord(">"))

    def _around(
        self, positions: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        text_indices = self.text_of(positions)
        text_start = self._word_bounds[text_indices]
        text_end = self._word_bounds[text_indices + 1]
        return np.maximum(positions - radius, text_start), np.minimum(
            positions + radius + 1, text_end
        )


class AbuseFeatureExtractor:
    """Converts texts into feature vectors, ordered as in ``FEATURES``."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._matcher = lexicon.matcher()
        self._lookalikes = pa.array(lexicon.lookalikes, pa.string())

    def features(self, texts: pa.Array, variant_indices: np.ndarray) -> np.ndarray:
        """Return one feature row per text, using the lexicon variant given for that text."""
        tokenized = TokenizedTexts(texts)
        words = tokenized.words
        exact_weights, fuzzy_weights = self._weights(words.spellings)
        match_positions = np.flatnonzero(
            (exact_weights + fuzzy_weights).any(axis=0)[words.ids]
        )
        text_indices = tokenized.text_of(match_positions)
        exact_weights, fuzzy_weights = (
            weights[variant_indices[text_indices], words.ids[match_positions]]
            for weights in (exact_weights, fuzzy_weights)
        )
        match_weights = np.where(exact_weights > 0, exact_weights, fuzzy_weights)

        is_targeted = tokenized.near(match_positions, SECOND_PERSON_WORDS)
        is_mention = tokenized.quoted(match_positions) | (
            tokenized.near(match_positions, REPORTING_WORDS) & ~is_targeted
        )
        is_direct_use = ~is_mention
        feature_masks = (
            is_direct_use & (exact_weights >= HIGH_CONFIDENCE_WEIGHT),
            is_direct_use
            & (exact_weights > 0)
            & (exact_weights < HIGH_CONFIDENCE_WEIGHT),
            is_direct_use & (exact_weights == 0),
            is_direct_use & is_targeted,
            is_mention,
        )
        sums = [
            np.bincount(text_indices, match_weights * mask, len(texts))
            for mask in feature_masks
        ]
        per_hundred_words = (
            100 * (sums[0] + sums[1] + sums[2]) / np.maximum(words.counts, 1)
        )
        return np.log1p(np.column_stack([*sums, per_hundred_words, words.counts / 100]))

    def _weights(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the exact-match and highest fuzzy-match weights per lexicon variant and word."""
        word_ids, term_ids, edit_distances = self._matcher.match_disguised(vocabulary)
        is_allowlisted = pc.is_in(vocabulary.take(word_ids), self._lookalikes).to_numpy(
            False
        )
        is_valid_match = ((edit_distances == 0) | ~is_allowlisted) & (
            byte_lengths(vocabulary)[word_ids] > 0
        )
        weights = np.zeros((2, len(vocabulary), len(self._lexicon.weights)))
        weight_indices = (
            np.minimum(edit_distances[is_valid_match], 1),
            word_ids[is_valid_match],
        )
        np.maximum.at(
            weights, weight_indices, self._lexicon.weights.T[term_ids[is_valid_match]]
        )
        return weights.transpose(0, 2, 1)
