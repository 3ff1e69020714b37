"""Tests for the trie encoder and the decoder, using the tokenizers library as the reference."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.bpe import (
    TrieEncoder,
    Vocabulary,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from shelfcast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from shelfcast.llm.tokenizing import (
    ChunkEncoder,
    can_encode_in_chunks,
    load_tokenizer,
    read_tokenizer,
    tokenizer_path,
    unpack_ids,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_documents, generate_prose
from tests.support import assert_same_rows, make_dataframe

TEXT_FRAGMENTS = [
    *"aaeelnst  \n.,'1Σİ́ 　\u0085\x1c",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return load_tokenizer(read_tokenizer(path))


@pytest.fixture(scope="module")
def encoder(path):
    assert can_encode_in_chunks(read_tokenizer(path))
    trie = TrieEncoder(Vocabulary.parse(read_tokenizer(path)), may_cut=True)
    return ChunkEncoder(trie.encode, may_cut=True)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, max_size=8))
def test_token_ids_match_reference_for_any_text(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]
    ] == expected


def test_encoding_and_decoding_match_reference_for_edge_cases(spark, path, library):
    extra_texts = [
        generate_prose(random.Random(11), 5_000),
        "a" * 20_001,
        "=" * 77,
        "\x85",
    ]
    docs = make_edge_case_documents(
        spark, dict(enumerate([*EDGE_CASE_TEXTS, *extra_texts]))
    )
    expected = [
        (row.doc_id, len(ids), ids, library.decode(ids, skip_special_tokens=False))
        for row in docs.collect()
        for ids in [library.encode(row.text or "", add_special_tokens=False).ids]
    ]
    two_step_result = decode_documents(encode_documents(docs, path), path)
    for actual in (two_step_result, encode_and_decode(docs, path)):
        assert_same_rows(actual.withColumn("ids", unpack_ids("ids")), expected)
    assert_same_rows(
        encode_documents(docs, path, packed=False), [row[:3] for row in expected]
    )


def test_decoding_skips_unknown_and_null_ids(spark, path, library):
    ids = [99_999, 64, 99_999, 127, 65]
    tokens = make_dataframe(spark, [(np.uint32(ids).tobytes(),), (None,)], "ids binary")
    actual = decode_documents(tokens, path).select("text")
    assert_same_rows(actual, [(library.decode(ids),), ("",)])


def test_cache_eviction_does_not_change_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr("shelfcast.llm.tokenizing._MAX_REMEMBERED_BYTES", 0)
    for text in ("one two three", "three four"):
        assert encoder.encode(pa.array([text]))[0].tolist() == library.encode(text).ids


def test_unsupported_tokenizer_cannot_be_chunked_or_parsed(path):
    unsupported_json = json.dumps(
        json.loads(read_tokenizer(path)) | {"pre_tokenizer": {"type": "Metaspace"}}
    )
    assert not can_encode_in_chunks(unsupported_json)
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.parse(unsupported_json)
