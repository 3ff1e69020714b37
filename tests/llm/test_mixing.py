"""Tests for source mixing, checked against sequential block allocation."""

import random
from collections import Counter

import pytest

from shelfcast.llm.mixing import mix_sources
from tests.llm.corpus import documents, with_conflicting_columns, split_words
from tests.support import assert_same_rows, collect_rows


def compute_redistributed_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_words = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            s: remaining_words * weights[s] / sum(weights[other] for other in uncapped)
            for s in uncapped
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if shares[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return {source: float((capped | shares)[source]) for source in sizes}
        capped |= newly_capped


def allocate_by_highest_quotient(targets, block_words, shard_blocks):
    allocated_blocks, quotas = Counter(), Counter()
    for block in range(round(sum(targets.values()) / block_words)):
        selected_source = max(
            targets,
            key=lambda source: targets[source] / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[selected_source] += 1
        quotas[block // shard_blocks, selected_source] += 1
    return quotas


def test_quotas_and_pieces_on_edge_case_rows(spark):
    rng = random.Random(10)
    sources = ["", "Z", "a", "big", "empty", "Ａ", "🙂", None]
    sampled_sources = rng.choices(sources, [1, 3, 3, 9, 0, 3, 3, 2], k=300)
    rows = [
        (i, "w " * rng.randrange(40), None, source)
        for i, source in enumerate(sampled_sources)
    ]
    rows += [(-1, None, None, "empty"), (-2, "w\n" * 5_000, None, "big")]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *rows[:9], (None, "w", None, "a")])
    )
    sizes = {
        source: sum(len(split_words(r[1])) for r in rows if r[3] == source)
        for source in sources
    }
    targets = compute_redistributed_targets(
        sizes, dict(zip(sources, [3, 1, 2] * 3, strict=False)), 1.5, 2
    )

    def build_mix(docs, seed=0):
        return mix_sources(
            docs, (3, 1, 2), 1.5, block_words=7, shard_blocks=101, seed=seed
        )

    mix = build_mix(docs)
    quotas = allocate_by_highest_quotient(targets, 7, 101)
    assert_same_rows(mix.quotas, [(*key, blocks) for key, blocks in quotas.items()])

    report = mix.documents.collect()
    pieces = mix.pieces.collect()
    assert_same_rows(
        [row[:5] for row in report],
        [
            (i, s, len(split_words(text)), sizes[s], targets[s])
            for i, text, _, s in rows
        ],
    )
    word_keys = [
        (p.doc_id, p.epoch, p.first_word + n) for p in pieces for n in range(p.n_words)
    ]
    assert len(word_keys) == len(set(word_keys))
    assert Counter(key[0] for key in word_keys) == {
        r.doc_id: r.taken for r in report if r.taken
    }
    word_counts = Counter((p.shard, p.source) for p in pieces for _ in range(p.n_words))
    assert all(0 <= 7 * blocks - word_counts[key] < 7 for key, blocks in quotas.items())
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source and row.size]
        assert abs(sum(row.taken for row in source_rows) - target) <= 7
        assert all(row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows) <= 1

    assert_same_rows(build_mix(docs.repartition(5)).documents, report)
    assert set(collect_rows(build_mix(docs, seed=1).documents)) != set(
        collect_rows(report)
    )


def test_named_weights_upsample_whole_documents(spark):
    rows = [
        (1, "a b c d", "en", "books"),
        (2, "e f", "en", "spam"),
        (3, "g h", "en", None),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (4, "", "en", "books")]))
    mix = mix_sources(docs, {"books": 9, None: 1}, budget=1.25, block_words=1)
    mixed_df = mix.whole_documents(docs)
    assert mixed_df.columns == docs.columns
    assert_same_rows(mixed_df.select(docs.columns[:4]), [rows[0], rows[0], rows[2]])


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        mix_sources(documents(spark, []), [1, -1])
