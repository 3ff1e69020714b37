"""Tests for the named queries and the corpus pipeline, on sample documents and empty input."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfcast.llm import queries
from shelfcast.llm.tokenizing import load_tokenizer, read_tokenizer, tokenizer_path
from shelfcast.sql_definitions import load_sql_definition
from tests.llm import (
    test_exact_dedup,
    test_near_dedup,
    test_substring_dedup,
    test_token_store,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, sample_dir

SMALL, MEDIUM = "sf0.001", "sf0.01"


def load_sample_texts(scale):
    table = pq.read_table(f"{sample_dir(scale)}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


@pytest.mark.parametrize(
    "query", [queries.shared_lines, queries.exact_copies, queries.near_copies]
)
def test_query_matches_sql_definition(spark, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir(SMALL)}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_sql_definition(query.__name__)).to_arrow_table()
    actual = query(spark, sample_dir(SMALL)).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_stored_tokens(spark):
    rows = test_token_store.expected_rows(load_sample_texts(SMALL), 0)
    expected = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in rows]
    assert_same_rows(queries.stored_tokens(spark, sample_dir(SMALL)), expected)


def test_repeated_passages(spark):
    rows = test_substring_dedup.brute_force_substring_dedup(
        load_sample_texts(SMALL), 100
    )
    expected = [
        (i, size, size - len(retained_bytes), len(spans))
        for i, size, spans, retained_bytes in rows
    ]
    actual = queries.repeated_passages(spark, sample_dir(SMALL))
    assert_same_rows(actual.drop("kept_sha256"), expected)


def test_toxicity_on_held_out_labels(spark):
    labels_df = spark.read.parquet(f"{sample_dir(MEDIUM)}/labels.parquet")
    scores_df = queries.toxicity_scores(spark, sample_dir(MEDIUM)).filter("held_out")
    confusion_matrix = Counter(
        scores_df.join(labels_df, "doc_id").select("toxic", "predicted").collect()
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] < 0.02 * confusion_matrix[0, 0]


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    docs, ids_by_stage = queries.read_documents(spark, sample_dir(SMALL)), {}
    texts = load_sample_texts(SMALL)
    schema = docs.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        stage(spark, docs, sample_dir(SMALL)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    quality_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        ids_by_stage.values()
    )

    expected_exact = test_exact_dedup.brute_force_exact_dedup(
        {i: texts[i] for i in quality_ids}
    )
    expected_near = test_near_dedup.brute_force_near_dedup(
        {i: texts[i] for i in exact_dedup_ids}, 5
    )
    assert exact_dedup_ids == sorted(row[0] for row in expected_exact if row[-1])
    assert near_dedup_ids == sorted(row[0] for row in expected_near if row[-1])
    assert (
        len(texts)
        > len(quality_ids)
        > len(exact_dedup_ids)
        > len(near_dedup_ids)
        > len(texts) / 2
    )
    assert set(mixed_ids) <= set(near_dedup_ids) and set(
        Counter(mixed_ids).values()
    ) == {1, 2}
    assert encoded_ids == mixed_ids
    tokenizer = load_tokenizer(read_tokenizer(tokenizer_path(queries.WORD_TOKENIZER)))
    assert all(
        row.ids == tokenizer.encode(texts[row.doc_id]).ids for row in docs.collect()
    )


def test_tokenize_stage_matches_reference_encode_and_decode(spark):
    tokenizer = load_tokenizer(read_tokenizer(tokenizer_path(queries.WORD_TOKENIZER)))
    rows = list(enumerate(EDGE_CASE_TEXTS)) * 2
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), ids, hashlib.sha256(decoded.encode()).hexdigest())
        )
    assert_same_rows(
        corpus_pipeline.tokenize(spark, documents(spark, rows), ""), expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.stored_tokens,
        queries.shared_lines,
        queries.toxicity_scores,
        queries.bpe_round_trip,
        queries.repeated_passages,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir(SMALL)}/{name}").empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []
