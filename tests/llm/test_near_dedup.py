"""Tests for near-duplicate detection by min-max hashing, checked against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.near_dedup import BlockingConfig, find_near_duplicates
from shelfcast.llm.shingles import (
    Banding,
    ShingleSets,
    symmetric_difference_lower_bounds,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    lower_ascii,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows


def shingles(text, width):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_near_dedup(texts, width, percent=80):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= percent * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = {i: low if label == high else label for i, label in labels.items()}
    return [(i, len(shingle_sets[i]), labels[i], labels[i] == i) for i in texts]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_prose(rng, 1)
    return " ".join(words)


def corpus():
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "X", "x  ", "a b", "A\nB", "b a"]
    base_text = generate_prose(rng, 120)
    passage = generate_prose(rng, 60)
    long_text = generate_prose(rng, 20_000)
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 8)) for _ in range(120)]
    texts += [f"{passage} {generate_prose(rng, rng.randint(4, 30))}" for _ in range(60)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 200),
        apply_random_edits(rng, long_text, 4_000),
        generate_prose(rng, 100),
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "blocking"), [(5, BlockingConfig()), (2, BlockingConfig(hand=2, tile=7))]
)
def test_matches_brute_force_on_clusters_chains_and_shared_passages(
    spark, width, blocking
):
    texts = corpus() | {600: "p q r s t", 601: "p q r s t u", 602: "p q r s v w"}
    actual = find_near_duplicates(
        make_edge_case_documents(spark, texts), width, blocking=blocking
    )
    assert_same_rows(actual, brute_force_near_dedup(texts, width))


def test_low_threshold_finds_all_duplicate_pairs(spark):
    rng, texts = random.Random(5), []
    for _ in range(40):
        shared_prefix = generate_prose(rng, 70)
        texts += [f"{shared_prefix} {generate_prose(rng, 30)}" for _ in range(2)]
    texts = dict(enumerate(texts))
    expected = brute_force_near_dedup(texts, 5, percent=50)
    assert sum(is_kept for *_, is_kept in expected) == 40
    assert_same_rows(
        find_near_duplicates(make_edge_case_documents(spark, texts), threshold=0.5),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.7, 0.8, 0.95, 1])
def test_lsh_banding_adapts_to_threshold(threshold):
    assert Banding.for_threshold(threshold).miss_chance(threshold) <= 2e-5
    assert (Banding.for_threshold(threshold) == Banding()) == (threshold == 0.8)


def test_min_and_max_hashes_are_unbiased_with_lower_combined_variance():
    shingle_sets = ShingleSets(pa.array(["a b c d e", "a b c f"]), 1)
    signature_a, signature_b = shingle_sets.signatures(permutations=20_000, seed=1)
    agreement = signature_a == signature_b
    assert agreement.mean(axis=0) == pytest.approx([0.5, 0.5], abs=0.02)
    assert agreement.mean(axis=1).var() < 0.9 * 0.5 * 0.5 / 2
    assert Banding().miss_chance(0.8) < 2e-5


def test_parity_bitmaps_give_lower_bound_on_symmetric_difference():
    texts = [text or "" for text in corpus().values()][::3]
    shingle_sets = [shingles(text, 2) for text in texts]
    bitmaps = ShingleSets(pa.array(texts), 2).parities().to_pylist()
    exact = np.array([[len(a ^ b) for b in shingle_sets] for a in shingle_sets])
    bounds = symmetric_difference_lower_bounds(bitmaps, bitmaps)
    assert (bounds <= exact).all()
    assert bounds[exact < 40].sum() > 0.9 * exact[exact < 40].sum()
