"""Tests for block-based exact deduplication, checked against grouping by the full text."""

import random
from collections import defaultdict

import pytest

from shelfcast.llm import exact_dedup
from shelfcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    lower_ascii,
    generate_prose,
)
from tests.support import assert_same_rows


def brute_force_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[lower_ascii(text)].append(doc_id)
    return [
        (i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids
    ]


def test_matches_brute_force_on_edge_case_long_and_duplicate_texts(spark):
    long_text = generate_prose(random.Random(2), 40_000)
    variants = [
        long_text,
        long_text.upper(),
        long_text + " ",
        long_text[:-1],
        long_text[:-1] + "?",
        long_text[: 1 << 16],
    ]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *variants, "É", "é", "éA", "éa", *["Same text"] * 12]
        )
    )
    actual = find_exact_duplicates(
        make_edge_case_documents(spark, texts), block_bytes=1 << 15
    )
    assert_same_rows(actual, brute_force_exact_dedup(texts))


def test_block_ids_stay_distinct_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_RUNS", 1)
    rng = random.Random(3)
    texts = {i: "".join(rng.choices("aAb", k=rng.randint(0, 9))) for i in range(600)}
    actual = find_exact_duplicates(documents(spark, texts.items()), block_bytes=2)
    assert_same_rows(actual, brute_force_exact_dedup(texts))


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs = make_edge_case_documents(
        spark, {1: "One", 2: "one", 3: "other", 4: None, 5: ""}
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(2, "one", "clash"), (3, "other", "clash"), (5, "", "clash")]
    assert_same_rows(deduplicated_df.select("doc_id", "text", "kept"), expected)


def test_rejects_zero_block_size(spark):
    with pytest.raises(ValueError):
        find_exact_duplicates(documents(spark, []), block_bytes=0)
