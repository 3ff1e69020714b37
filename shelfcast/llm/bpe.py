"""Trie-based byte-pair encoding (BPE) and decoding.

Dropping the last token of an encoding leaves the encoding of a prefix, so a word's encoding is
determined by the last token of each of its prefixes. That token is the only one that is both a
suffix of the prefix and compatible with the preceding token (Berglund and van der Merwe, NCMA
2023). Each task builds a trie of its new distinct words and propagates these last tokens depth
first, so a prefix shared by many words is encoded only once.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from shelfcast.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    parent_indices,
    split_batches,
)
from shelfcast.llm.documents import doc_id, valid_utf8_text
from shelfcast.llm.tokenizing import (
    ID_TYPE,
    ChunkEncoder,
    WordSplitter,
    can_encode_in_chunks,
    load_tokenizer,
    read_tokenizer,
)

# Added to the code point of a word's last symbol if the vocabulary has an end-of-word suffix.
_WORD_END_SHIFT = 0x1000
_CACHE_SIZE = 1 << 17

_State = tuple[int, "_State"] | None


def encode_documents(
    docs: DataFrame, tokenizer_file: str, packed: bool = True
) -> DataFrame:
    """Encode every row as the ``tokenizers`` library would, without adding special tokens.

    The library is used only for normalisation and pre-tokenization. Null and empty texts produce
    no tokens. Duplicate rows and rows with a null id are encoded like any other.

    Returns:
        ``doc_id``, ``n_tokens`` and ``ids`` (binary if ``packed``, otherwise an array).

    Raises:
        ValueError: If the file does not define a plain byte-level BPE tokenizer.
    """
    encode = _make_encoder(docs.sparkSession, read_tokenizer(tokenizer_file), packed)
    schema = f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(encode, schema)


def decode_documents(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``text`` by decoding the packed ``ids``, including special tokens.

    As in the ``tokenizers`` library, unknown ids are skipped, and tokens are joined with spaces
    if the tokenizer has no decoder. Null ids decode to an empty string.
    """
    decode = _make_decoder(tokens.sparkSession, read_tokenizer(tokenizer_file))

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            (pa.record_batch([ids], ["ids"]) for ids in batches), "ids"
        ):
            yield decode(batch["ids"])

    return tokens.withColumn("text", decode_udf(coalesce("ids", lit(b""))))


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, packed: bool = True
) -> DataFrame:
    """Fuse ``encode_documents`` and ``decode_documents`` to use one Python worker per task."""
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_file)
    encode = _make_encoder(spark, tokenizer_json, packed=True)
    decode = _make_decoder(spark, tokenizer_json)

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode(batches):
            ids, text = batch["ids"], decode(batch["ids"])
            if not packed:
                data, offsets = flatten_bytes(ids)
                values = pa.array(data.view(ID_TYPE), pa.int32())
                ids = to_list_array(values, offsets // ID_TYPE.itemsize)
            yield batch.drop_columns("ids").append_column("ids", ids).append_column(
                "text", text
            )

    schema = f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}, text string"
    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(round_trip, schema)


def _make_encoder(spark: SparkSession, tokenizer_json: str, packed: bool) -> Callable:
    may_cut = can_encode_in_chunks(tokenizer_json)
    vocab_broadcast = spark.sparkContext.broadcast(
        vars(Vocabulary.parse(tokenizer_json))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(
            TrieEncoder(Vocabulary(**vocab_broadcast.value), may_cut).encode, may_cut
        )
        for batch in split_batches(batches, limit=2 * SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = (
                to_binary_array(ids, offsets)
                if packed
                else to_list_array(pa.array(ids, pa.int32()), offsets)
            )
            columns = [batch["doc_id"], np.diff(offsets), ids]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])

    return encode


def _make_decoder(
    spark: SparkSession, tokenizer_json: str
) -> Callable[[pa.Array], pa.Array]:
    config = json.loads(tokenizer_json)
    decoder_type = config["decoder"] and config["decoder"]["type"]
    if decoder_type not in (None, "ByteLevel"):
        raise ValueError(f"Unsupported decoder: {decoder_type}")
    id_to_text = {token: text for text, token in config["model"]["vocab"].items()}
    id_to_text |= {token["id"]: token["content"] for token in config["added_tokens"]}
    to_bytes = _symbols_to_bytes if decoder_type else str.encode
    token_bytes = [
        to_bytes(id_to_text[token]) if token in id_to_text else None
        for token in range(max(id_to_text) + 2)
    ]
    lookup = spark.sparkContext.broadcast(pa.array(token_bytes, pa.binary()))

    def decode(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed)
        pieces = lookup.value.take(data.view(ID_TYPE).clip(max=len(lookup.value) - 1))
        offsets = offsets // ID_TYPE.itemsize
        unknown_indices = pc.indices_nonzero(pieces.is_null()).to_numpy()
        piece_lists = to_list_array(
            pieces.drop_null(), offsets - unknown_indices.searchsorted(offsets)
        )
        if decoder_type is None:
            return pc.binary_join(piece_lists, b" ").cast(pa.string())
        joined = pc.binary_join(piece_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    return decode


@dataclass(frozen=True)
class Vocabulary:
    """A BPE model indexed for token-pair lookups.

    Attributes:
        tokens: Token text to id, for tokens that can occur in an encoding.
        ranks: Pair of token ids to merge rank.
        origins: Merged token id to the ``(rank, left, right)`` of the merge that produces it.
        added: Added token text to id.
        word_end_shift: Offset added to the code point of a word's last symbol.
        splitter: The tokenizer JSON with its vocabulary removed.
    """

    tokens: dict[str, int]
    ranks: dict[tuple[int, int], int]
    origins: dict[int, tuple[int, int, int]]
    added: dict[str, int]
    word_end_shift: int
    splitter: str

    @classmethod
    def parse(cls, tokenizer_json: str) -> "Vocabulary":
        """Build a vocabulary from the JSON contents of a tokenizer file."""
        config = json.loads(tokenizer_json)
        _check_supported(config)
        model = config["model"]
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        shift = _WORD_END_SHIFT if suffix else 0
        id_to_text = {ids[symbol]: symbol for symbol in _SYMBOL_TO_BYTE}
        id_to_text |= {
            ids[symbol + suffix]: chr(ord(symbol) + shift) for symbol in _SYMBOL_TO_BYTE
        }
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        splitter_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        vocabulary = cls({}, {}, {}, added_tokens, shift, json.dumps(splitter_config))

        seen_ids = set(id_to_text)
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = ids[first], ids[second], ids[first + second]
            if token in seen_ids or not seen_ids.issuperset((left, right)):
                raise ValueError(
                    f"Merge {rank} must make a new token from earlier ones"
                )
            if (
                left in id_to_text
                and right in id_to_text
                and vocabulary.stay_apart(left, right)
            ):
                id_to_text[token] = id_to_text[left] + id_to_text[right]
            vocabulary.ranks[left, right], vocabulary.origins[token] = rank, (
                rank,
                left,
                right,
            )
            seen_ids.add(token)
        vocabulary.tokens.update(
            sorted((text, token) for token, text in id_to_text.items())
        )
        return vocabulary

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible: their joined text encodes to the same pair.

        Undoes their merges in reverse order, checking at each step that the pair at the boundary
        has no merge that takes priority over the one just undone. Merges of equal rank apply
        from left to right.
        """
        rank_limit = len(self.ranks)
        while self.ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_end = self.origins.get(left, (-1, 0, 0))
            right_rank, right_start, _ = self.origins.get(right, (-1, 0, 0))
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False


def build_word_trie(
    words: list[str], word_end_shift: int
) -> tuple[list[int], str, list[bool]]:
    """Build a trie of sorted, distinct words as node depths, symbols and end-of-word flags.

    Each word is inserted below its longest common prefix with the previous word, so the nodes
    are in depth-first order.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    offsets = lengths_to_offsets(lengths)
    word_indices = parent_indices(lengths)
    symbols = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").copy()
    symbols[offsets[1:] - 1] += word_end_shift
    depths = np.arange(1, len(symbols) + 1) - offsets[word_indices]
    prev_lengths = np.append(0, lengths[:-1])[word_indices]
    differs = (depths > prev_lengths) | (
        symbols != symbols[np.arange(len(symbols)) - prev_lengths]
    )
    is_new = np.maximum.accumulate(np.where(differs, word_indices, -1)) == word_indices
    node_symbols = symbols[is_new].tobytes().decode("utf-32-le")
    return (
        depths[is_new].tolist(),
        node_symbols,
        (depths == lengths[word_indices])[is_new].tolist(),
    )


class TrieEncoder:
    """Encodes each batch of text chunks using a single trie of its words."""

    def __init__(self, vocabulary: Vocabulary, may_cut: bool) -> None:
        self._vocabulary = vocabulary
        self._splitter = WordSplitter(load_tokenizer(vocabulary.splitter), may_cut)
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._endings: dict[str, tuple[str, list[tuple[int, int]]]] = {}
        self._stay_apart = lru_cache(_CACHE_SIZE)(vocabulary.stay_apart)
        self._spellings = sorted(vocabulary.tokens)

    def encode(self, chunks: list[str]) -> list[list[int]]:
        """Return the token ids for each chunk."""
        single_words = self._splitter.single_words(chunks)
        words_by_chunk = {
            chunk: self._words(chunk) for chunk in chunks if chunk not in single_words
        }
        split_words = (
            word
            for words in words_by_chunk.values()
            for word in words
            if type(word) is str
        )
        ids = self.encode_words([*single_words.values(), *split_words])
        ids.update((token, [token]) for token in self._vocabulary.added.values())
        return [
            (
                ids[single_words[chunk]]
                if chunk in single_words
                else [t for word in words_by_chunk[chunk] for t in ids[word]]
            )
            for chunk in chunks
        ]

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Map each word, given as byte-level symbols, to its token ids."""
        distinct_words = sorted(dict.fromkeys(words))
        encodings = []
        get_cached_suffixes = self._endings.get
        is_compatible = self._stay_apart
        # For each prefix on the path to the current node, indexed by depth: its last token with
        # a backpointer to the previous state, and its longest suffix that is a token prefix.
        max_depth = max(map(len, distinct_words), default=0)
        states: list[_State] = [None] * (max_depth + 1)
        suffixes = [""] * (max_depth + 1)
        trie = build_word_trie(distinct_words, self._vocabulary.word_end_shift)
        for depth, symbol, is_word_end in zip(*trie, strict=True):
            text = suffixes[depth - 1] + symbol
            suffixes[depth], candidates = get_cached_suffixes(text) or self._look_back(
                text
            )
            for length, token in candidates:
                prev_state = states[depth - length]
                # Exactly one candidate is valid, so the last (a single symbol) needs no check.
                if not prev_state or length == 1 or is_compatible(prev_state[0], token):
                    break
            states[depth] = token, prev_state
            if is_word_end:
                encodings.append(_backtrack_tokens(states[depth]))
        return dict(zip(distinct_words, encodings, strict=True))

    def _look_back(self, text: str) -> tuple[str, list[tuple[int, int]]]:
        """Return the longest suffix that is a token prefix, and the tokens ``text`` ends with."""
        if len(self._endings) > _CACHE_SIZE:
            self._endings.clear()
        suffix, tokens, sorted_tokens = text, self._vocabulary.tokens, self._spellings
        while not sorted_tokens[
            bisect_left(sorted_tokens, suffix) % len(sorted_tokens)
        ].startswith(suffix):
            suffix = suffix[1:]
        suffixes = (suffix[start:] for start in range(len(suffix)))
        self._endings[text] = suffix, [
            (len(s), tokens[s]) for s in suffixes if s in tokens
        ]
        return self._endings[text]

    def _words(self, chunk: str) -> list[str | int]:
        """Split a chunk into words, replacing added tokens with their ids."""
        words: list[str | int] = []
        for index, part in enumerate(self._added.split(chunk)):
            if index % 2:
                words.append(self._vocabulary.added[part])
            else:
                words += self._splitter.words(part)
        return words


def _backtrack_tokens(state: _State) -> list[int]:
    tokens = []
    while state:
        token, state = state
        tokens.append(token)
    return tokens[::-1]


def _build_byte_alphabet() -> dict[str, int]:
    """Map symbols to bytes. Visible bytes keep their code point; the rest start at U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in remapped_bytes}
    return printable | {
        chr(0x100 + index): byte for index, byte in enumerate(remapped_bytes)
    }


_SYMBOL_TO_BYTE = _build_byte_alphabet()


def _symbols_to_bytes(token: str) -> bytes:
    is_byte_level = all(symbol in _SYMBOL_TO_BYTE for symbol in token)
    return bytes(map(_SYMBOL_TO_BYTE.get, token)) if is_byte_level else token.encode()


def _check_supported(config: dict) -> None:
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("normalized", "lstrip", "rstrip", "single_word")
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or not _SYMBOL_TO_BYTE.keys() <= model["vocab"].keys()
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
