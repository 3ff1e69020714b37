"""Tests for quality rules, using plain Python counts and injected junk. All texts are synthetic."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.quality import (
    drop_low_quality,
    fit_language_profiles,
    jensen_shannon_distance,
    judge_quality,
)
from shelfcast.llm.text_statistics import TextStatistics
from shelfcast.session import session_option
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
GERMAN_STOPWORDS = "der die und zu mit"


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def base_row(doc_id, text):
    counts = brute_force(text)
    return doc_id, *counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"é#\n\r🙂", "a ", "a ", "b "])).map("".join),
        min_size=1,
    )
)
def test_counts_match_plain_python(texts):
    statistics = TextStatistics(pa.array(texts))
    actual = zip(*(getattr(statistics, name) for name in COUNT_COLUMNS), strict=True)
    assert list(actual) == list(map(brute_force, texts))


def test_base_rules_on_edge_case_rows_and_boundary_values(spark):
    def make_numbered_words(count):
        return " ".join(f"w{number}" for number in range(count))

    boundary_texts = [
        make_numbered_words(9),
        make_numbered_words(10),
        *(f"{make_numbered_words(n)} {make_numbered_words(5)}" for n in (44, 45)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        generate_prose(random.Random(8), 400_000),
    ]
    docs = make_edge_case_documents(spark, dict(enumerate(texts)))
    results = judge_quality(docs).toArrow()
    expected = [base_row(*row) for row in docs.select("doc_id", "text").collect()]
    assert_same_rows(
        results.select(["doc_id", *COUNT_COLUMNS, "base_failed"]), expected
    )
    assert [base_row(0, text)[-1] for text in boundary_texts] == [
        True,
        False,
        True,
        False,
    ]
    assert not any(row["kept"] and row["base_failed"] for row in results.to_pylist())


def test_drops_junk_and_keeps_clean_text_regardless_of_language_tag(spark):
    rng = random.Random(9)
    clean = [(generate_prose(rng, rng.randint(10, 400)), "en") for _ in range(60)]
    clean += [
        (generate_prose(rng, 300, GERMAN_STOPWORDS), lang)
        for lang in ["de"] * 30 + ["en", None]
    ]
    clean.append(("CALL 555-0100 OR 555-0199 TO BOOK ONE OF OUR 12 ROOMS", "en"))
    clean.append((" ".join(chr(0x4E00 + offset) * 30 for offset in range(12)), "rare"))
    junk = [
        generate_prose(rng, 200).upper(),
        generate_prose(rng, 200).replace(" ", " | "),
        " ".join(str(rng.random()) for _ in range(100)),
        generate_prose(rng, 1500, generate_prose(rng, 5000, "zzz").replace("zzz", "")),
    ]
    rows = [(i, *row) for i, row in enumerate([*clean, *product(junk, ["en", None])])]
    docs = with_conflicting_columns(documents(spark, rows))
    profiles = fit_language_profiles(docs)
    assert set(profiles["de"].common_words[:5]) == set(GERMAN_STOPWORDS.split())
    assert list(profiles) == ["de", "en"]
    assert profiles == fit_language_profiles(docs.repartition(2))
    filtered_df = drop_low_quality(docs, profiles=profiles)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id"), [(i,) for i in range(len(clean))])


def generate_junk_texts(rng, n_words):
    # Synthetic text, deliberately corrupted for the tests.
    digits = " ".join(str(rng.random()) for _ in range(n_words))
    return [
        generate_prose(rng, n_words).upper(),
        generate_prose(rng, n_words).replace(" ", " | "),
        digits,
    ]


def convert_to_script(text, first_code_point):
    return text.translate(
        {ord("a") + offset: first_code_point + offset for offset in range(26)}
    )


def numbered_documents(spark, rows):
    return documents(spark, [(i, *row) for i, row in enumerate(rows)])


def test_drops_junk_with_rare_tags_and_keeps_rare_languages(spark):
    rng = random.Random(10)
    clean = [(generate_prose(rng, 10_000), "en")] * 60
    clean += [
        (generate_prose(rng, 150, GERMAN_STOPWORDS), "de"),
        (convert_to_script(generate_prose(rng, 150), 0x0430), "ru"),
        (
            convert_to_script(generate_prose(rng, 150), 0x0E01).replace(" ", "", 130),
            "th",
        ),
        (
            convert_to_script(generate_prose(rng, 150), 0x4E00).replace(" ", "。", 130),
            "zh",
        ),
    ]
    junk = list(product(generate_junk_texts(rng, 150), ["und", "EN", ""]))
    results = sorted(judge_quality(numbered_documents(spark, clean + junk)).collect())
    assert [row.kept for row in results] == [True] * len(clean) + [False] * len(junk)
    assert all(row.class_distance is not None for row in results)


def test_profile_is_independent_of_other_language_sizes(spark):
    rng = random.Random(11)
    german_rows = [(generate_prose(rng, 300, GERMAN_STOPWORDS), "de") for _ in range(7)]
    english_rows = [(generate_prose(rng, 10_000), "en")] * 230
    baseline_profiles = fit_language_profiles(numbered_documents(spark, german_rows))
    assert (
        fit_language_profiles(numbered_documents(spark, german_rows + english_rows))[
            "de"
        ]
        == baseline_profiles["de"]
    )


def test_junk_only_language_tag_gets_no_profile(spark):
    rng = random.Random(12)
    clean = [(generate_prose(rng, 300), "en") for _ in range(20)]
    gibberish = generate_prose(rng, 4000, "zzz").replace("zzz ", "")
    junk = [*zip(generate_junk_texts(rng, 2500), "abc", strict=True), (gibberish, None)]
    docs = numbered_documents(spark, clean + junk)
    profiles = fit_language_profiles(
        docs.union(documents(spark, [(99, gibberish, "d")]))
    )
    assert list(profiles) == ["en"]
    for profile_mapping in (profiles, dict(profiles)):
        filtered_df = drop_low_quality(docs, profiles=profile_mapping).select("doc_id")
        assert_same_rows(filtered_df, [(i,) for i in range(len(clean))])


def test_filters_corpus_without_language_tags(spark):
    rng = random.Random(13)
    texts = [generate_prose(rng, 200) for _ in range(9)] + generate_junk_texts(rng, 200)
    filtered_df = drop_low_quality(numbered_documents(spark, product(texts, [None])))
    assert_same_rows(filtered_df.select("doc_id"), [(i,) for i in range(9)])


def test_joined_and_in_memory_profiles_give_same_results(spark, monkeypatch):
    rng = random.Random(14)
    stopwords = {
        lang: " ".join(lang + suffix for suffix in "abcde")
        for lang in ("aa", "bb", "cc", "dd")
    }
    rows = [
        (generate_prose(rng, 400, stopwords[lang]), lang)
        for lang in [*stopwords] * 6 + ["aa"] * 30
    ]
    outlier_texts = [
        *EDGE_CASE_TEXTS,
        *generate_junk_texts(rng, 100),
        generate_prose(rng, 400, stopwords["dd"]),
    ]
    docs = numbered_documents(
        spark, [*rows, *product(outlier_texts, ["aa", "und", None])]
    )
    docs = with_conflicting_columns(docs.union(docs.filter("doc_id % 9 = 0")))
    profiles = fit_language_profiles(docs)
    operators = (judge_quality, drop_low_quality)
    in_memory_results = [
        operator(docs, profiles=profiles).toArrow() for operator in operators
    ]
    monkeypatch.setattr("shelfcast.llm.quality.CARRIED_PROFILES", 1)
    monkeypatch.setattr("shelfcast.llm.quality._PROFILES_PER_PAGE", 1)
    with session_option(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for operator, expected in zip(operators, in_memory_results, strict=True):
            assert_same_rows(operator(docs, profiles=profiles), expected)


def test_jensen_shannon_distance():
    actual = jensen_shannon_distance(
        np.array([[4, 0], [0, 9], [1, 1]]), np.array([1.0, 0.0])
    )
    assert actual == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])
