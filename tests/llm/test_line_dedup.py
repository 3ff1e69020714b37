"""Tests for line deduplication, checked against a brute-force implementation."""

import random
from collections import defaultdict

from shelfcast.llm.line_dedup import drop_duplicate_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    lower_ascii,
    generate_prose,
)
from tests.support import assert_same_rows


def brute_force_line_dedup(texts, min_length=40, min_documents=5):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_length and len(ids) >= min_documents
    }
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_matches_brute_force_on_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    shared_lines = [generate_prose(rng, 9) for _ in range(12)] + [
        "É" * 40,
        "é" * 40,
        "🙂" * 39,
    ]
    transforms = [str, str.upper, " \t{}\r".format, " {}".format]
    texts = dict(enumerate(EDGE_CASE_TEXTS, -3))
    for doc_id in range(20, 90):
        lines = [
            rng.choice(transforms)(rng.choice(shared_lines))
            for _ in range(rng.randint(1, 5))
        ]
        texts[doc_id] = "\n".join(lines + [generate_prose(rng, 8), ""][: doc_id % 3])
    texts[10] = "\n".join([shared_lines[0], "short"] * 20_000)
    expected = list(brute_force_line_dedup(texts))
    assert sum(row[3] for row in expected) > 20_000
    assert_same_rows(
        drop_duplicate_lines(make_edge_case_documents(spark, texts)), expected
    )


def test_requires_five_documents_and_keeps_repeats_in_highest_doc_id(spark):
    rare_line, common_line = "a" * 40, "b" * 40
    texts = {
        doc_id: f"{rare_line}\n{rare_line}\n{common_line}" for doc_id in range(4)
    } | {9: f"{common_line}\n{common_line}"}
    expected = [(doc_id, f"{rare_line}\n{rare_line}", 3, 1) for doc_id in range(4)] + [
        (9, texts[9], 2, 0)
    ]
    assert_same_rows(drop_duplicate_lines(documents(spark, texts.items())), expected)
