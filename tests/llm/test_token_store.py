"""Lossless round-trip tests for the token store."""

import hashlib
import random
import shutil
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col

from shelfcast.llm.queries import BYTE_TOKENIZER
from shelfcast.llm.token_store import CompressionConfig, TokenStore
from shelfcast.llm.tokenizing import (
    load_tokenizer,
    read_tokenizer,
    tokenizer_path,
    unpack_ids,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    generate_prose,
)
from tests.support import assert_same_rows


def expected_rows(texts, end_id):
    tokenizer = load_tokenizer(read_tokenizer(tokenizer_path(BYTE_TOKENIZER)))
    token_arrays = [
        [*tokenizer.encode(texts[i] or "").ids, end_id] for i in sorted(texts)
    ]
    offsets = list(accumulate(map(len, token_arrays), initial=0))
    return list(
        zip(
            sorted(texts),
            offsets[:-1],
            map(len, token_arrays),
            token_arrays,
            strict=True,
        )
    )


def read_unpacked_tokens(store, predicate=None):
    return store.read(predicate).withColumn("ids", unpack_ids("ids"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    phrases = [generate_prose(rng, 6) for _ in range(40)]
    short_texts = [". ".join(rng.sample(phrases, 3)) for _ in range(400)]
    all_texts = [*EDGE_CASE_TEXTS, *short_texts, generate_prose(rng, 30_000)]
    return dict(
        zip(rng.sample(range(-999, 999), len(all_texts)), all_texts, strict=True)
    )


@pytest.fixture(scope="module")
def store(spark, texts, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('tokens')}/a store"
    compression = CompressionConfig(dictionary_bytes=4096)
    docs = make_edge_case_documents(spark, texts)
    return TokenStore.write(docs, path, tokenizer_path(BYTE_TOKENIZER), 0, compression)


def test_reads_documents_with_and_without_filter(store, texts):
    expected = expected_rows(texts, 0)
    assert_same_rows(read_unpacked_tokens(store), expected)
    filtered_df = read_unpacked_tokens(store, col("doc_id") % 7 == 0)
    assert_same_rows(filtered_df, [row for row in expected if row[0] % 7 == 0])


def test_frames_are_ordered_independently_decodable_and_smaller_with_dictionary(
    spark, store, texts
):
    dictionary = bytes(spark.read.parquet(f"{store.path}/manifest").first().dictionary)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    entries = sorted(
        store.index().collect(), key=lambda entry: (entry.file, entry.offset)
    )
    size_with_dict = size_without_dict = 0
    for entry, (doc_id, _, _, ids) in zip(
        entries, expected_rows(texts, 0), strict=True
    ):
        data = Path(store.path, "frames", entry.file).read_bytes()
        token_bytes = decompressor.decompress(
            data[entry.offset : entry.offset + entry.length]
        )
        assert (entry.doc_id, np.frombuffer(token_bytes, "<u2").tolist()) == (
            doc_id,
            ids,
        )
        assert entry.dictionary_sha256 == hashlib.sha256(dictionary).hexdigest()
        if len(ids) < 200:
            size_with_dict = size_with_dict + entry.length
            size_without_dict = size_without_dict + len(zstandard.compress(token_bytes))
    assert size_with_dict < size_without_dict / 2


def test_dictionary_training_samples_ends_of_long_texts(spark, tmp_path):
    rng = random.Random(16)
    footer = f" {generate_prose(rng, 60)}"
    docs = documents(spark, [(i, generate_prose(rng, 900) + footer) for i in range(60)])
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    compression = CompressionConfig(dictionary_bytes=4096)
    TokenStore.write(docs, str(tmp_path), tokenizer, 0, compression)
    dictionary = bytes(spark.read.parquet(f"{tmp_path}/manifest").first().dictionary)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    token_bytes = np.array(expected_rows({0: footer}, 0)[0][3], "<u2").tobytes()
    assert (
        len(compressor.compress(token_bytes)) < len(zstandard.compress(token_bytes)) / 2
    )


def test_ignores_orphan_file_from_failed_attempt_and_detects_corruption(
    spark, store, texts, tmp_path
):
    store_copy = TokenStore(spark, str(shutil.copytree(store.path, tmp_path / "copy")))
    frame_file = min(Path(store_copy.path, "frames").iterdir())
    # The file contents are deliberately truncated and corrupted for this test.
    frame_file.with_name("0000000-lost.zst").write_bytes(frame_file.read_bytes()[:50])
    assert len(store_copy.read().collect()) == len(texts)
    frame_file.write_bytes(
        frame_file.read_bytes()[:-1] + bytes([frame_file.read_bytes()[-1] ^ 1])
    )
    with pytest.raises(Exception, match="checksum"):
        store_copy.read().collect()


def test_tiny_corpus_with_token_ids_above_uint16(spark, tmp_path):
    texts = {2: "Hello there", 1: None}
    write_args = (
        documents(spark, texts.items()),
        str(tmp_path),
        tokenizer_path(BYTE_TOKENIZER),
    )
    assert_same_rows(
        read_unpacked_tokens(TokenStore.write(*write_args, 70_000)),
        expected_rows(texts, 70_000),
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(*write_args, 0)
