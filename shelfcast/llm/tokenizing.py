"""Tokenizer loading and chunked encoding, with a per-task cache of encoded chunks.

Token ids are packed into binary columns as little-endian unsigned 32-bit integers.
"""

import json
import os
import re
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    translate_bytes,
)

ID_TYPE = np.dtype("<u4")

# Split pattern used by word-level vocabularies that discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizers and pre-tokenizers that need no context beyond a chunk (see ``_find_chunk_boundaries``).
_LOCAL_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    *_LOCAL_SPLITTERS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_SPACE, _STOP = 1, 2
_BYTE_TO_BOUNDARY_TYPE = bytes(
    _SPACE * (b in b" \n") + _STOP * (b in b".,") for b in range(256)
)
_IS_LETTER = np.array([bytes([b]).isalpha() for b in range(256)])
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_END_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

_LATIN = "".join(filter(str.isalpha, map(chr, range(256))))

_MAX_REMEMBERED_BYTES = 24 << 20
_ENCODE_BATCH_SIZE = 5_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file as JSON text. Jobs broadcast it, so executors don't need the file."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a single-threaded tokenizer with truncation and padding disabled."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def can_encode_in_chunks(tokenizer_json: str) -> bool:
    """Return whether chunking text at word boundaries is guaranteed to give the same token ids."""
    config = json.loads(tokenizer_json)
    steps = [
        step
        for section, key in (
            ("normalizer", "normalizers"),
            ("pre_tokenizer", "pretokenizers"),
        )
        if config[section]
        for step in config[section].get(key, [config[section]])
    ]

    def matches_any(step: dict, specs: Sequence[dict]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    def is_chunk_safe(token: dict) -> bool:
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not (
            needs_context
            or token["content"].isalpha()
            or re.search(r"[\s.,]", token["content"])
        )

    return (
        all(matches_any(step, _LOCAL_STEPS) for step in steps)
        and any(matches_any(step, _LOCAL_SPLITTERS) for step in steps)
        and all(map(is_chunk_safe, config["added_tokens"]))
    )


def unpack_ids(packed_ids: Column | str) -> Column:
    """Convert a column of packed token ids to arrays of longs. Nulls become empty arrays."""

    @arrow_udf("array<long>")
    def unpack(values: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(values.fill_null(b""))
        return to_list_array(
            pa.array(data.view(ID_TYPE), pa.int64()), offsets // ID_TYPE.itemsize
        )

    return unpack(packed_ids)


class WordSplitter:
    """Applies a tokenizer's normalization and pre-tokenization steps.

    Args:
        may_cut: Result of ``can_encode_in_chunks``.
    """

    def __init__(self, tokenizer: Tokenizer, may_cut: bool) -> None:
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._symbols = {}
        if may_cut:
            self._symbols = {ord(letter): self.words(letter)[-1] for letter in _LATIN}
            self._symbols[ord(" ")] = self.words(" a")[-1][:-1]

    def words(self, text: str) -> list[str]:
        """Split a text that has no added tokens into the words passed to the tokenizer model."""
        return [
            word
            for word, _ in self._pre_tokenizer.pre_tokenize_str(self._normalize(text))
        ]

    def single_words(self, chunks: list[str]) -> dict[str, str]:
        """Map each Latin-only chunk to its pre-tokenized word using a per-character lookup."""
        is_latin_word = re.compile(f" ?[{_LATIN}]+").fullmatch
        latin_chunks = filter(is_latin_word, chunks) if self._symbols else ()
        return {chunk: chunk.translate(self._symbols) for chunk in latin_chunks}


class ChunkEncoder:
    """Encodes texts by splitting them at word boundaries and caching each chunk's token ids.

    Args:
        encode: Function that returns the token ids for each chunk in a list.
        may_cut: Result of ``can_encode_in_chunks``. If false, each text is a single chunk.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[list[int]]], may_cut: bool
    ) -> None:
        self._encode, self._may_cut = encode, may_cut
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets for non-null, valid UTF-8 texts."""
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = (
            _find_chunk_boundaries(data, text_offsets)
            if self._may_cut
            else np.unique(text_offsets)
        )
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        cache_indices = self._remember(chunks.dictionary)
        ids = self._ids.take(cache_indices[chunks.indices.to_numpy()])
        id_offsets = ids.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        return ids.flatten().to_numpy().astype(ID_TYPE, copy=False), id_offsets.astype(
            np.int64
        )

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct chunks, encoding and caching any misses."""
        if self._chunks.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.full(len(chunks) + 1, -1)
        input_indices = (
            pc.index_in(self._chunks, chunks).fill_null(len(chunks)).to_numpy()
        )
        cache_indices[input_indices] = np.arange(len(input_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        # Sort so that similar chunks are encoded in the same batch.
        misses = misses[pc.sort_indices(chunks.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        new_chunks = chunks.take(misses)
        id_arrays = [self._ids]
        for start in range(0, len(new_chunks), _ENCODE_BATCH_SIZE):
            batch = new_chunks.slice(start, _ENCODE_BATCH_SIZE).cast(pa.string())
            id_lists = self._encode(batch.to_numpy(zero_copy_only=False).tolist())
            ids = pa.array(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            id_arrays.append(
                to_list_array(
                    ids, lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
                )
            )
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, new_chunks]
        ), pa.concat_arrays(id_arrays)
        return cache_indices


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find offsets where whitespace starts, a period or comma follows a letter, or texts meet."""
    boundary_types = translate_bytes(_BYTE_TO_BOUNDARY_TYPE, data)
    candidates = np.flatnonzero(boundary_types[2:] > 0) + 2
    prev_byte = data[candidates - 1]
    second_prev_byte = data[candidates - 2]
    after_non_space = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~_MAY_END_WIDE_SPACE[second_prev_byte]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        boundary_types[candidates] == _SPACE, after_non_space, _IS_LETTER[prev_byte]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
