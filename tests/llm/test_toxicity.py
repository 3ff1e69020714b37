"""Tests for fuzzy matching against reference edit distances, and for scoring held-out documents.

The insults and the sentences containing them are synthetic test data.
"""

import random
from functools import cache

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.fuzzy_lexicon import LETTERS_PER_EDIT, FuzzyLexicon
from shelfcast.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    generate_prose,
)
from tests.support import make_dataframe

INSULTS = ["numbskull", "blockhead", "nitwit", "dimwit"]


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aé", min_size=1, max_size=11), max_size=8, unique=True),
    st.lists(st.text("aaéz", max_size=12), max_size=30),
    st.integers(0, 2),
)
def test_automaton_matches_exactly_the_terms_within_edit_distance(
    terms, words, max_edits
):
    matches = FuzzyLexicon(terms, max_edits).match(pa.array(words, pa.string()))
    assert sorted(zip(*matches, strict=True)) == [
        (w, t, edit_distance(word, term))
        for w, word in enumerate(words)
        for t, term in enumerate(terms)
        if edit_distance(word, term) <= min(max_edits, len(term) // LETTERS_PER_EDIT)
    ]


@cache
def swap_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    costs = [swap_distance(a[1:], b[1:]) + (a[0] != b[0])]
    costs += [swap_distance(a[1:], b) + 1, swap_distance(a, b[1:]) + 1]
    if len(a) > 1 and a[:2] == b[:2][::-1]:
        costs.append(swap_distance(a[2:], b[2:]) + 1)
    return min(costs)


@settings(deadline=None)
@given(
    st.lists(st.text("aé", min_size=3, max_size=11), max_size=8, unique=True),
    st.lists(st.text("aaéz", max_size=12), max_size=30),
    st.integers(0, 2),
)
def test_transposition_counts_as_one_edit(terms, words, max_edits):
    words = words + [term[0] + term[2] + term[1] + term[3:] for term in terms]
    matches = FuzzyLexicon(terms, max_edits, swaps=True).match(
        pa.array(words, pa.string())
    )
    assert sorted(zip(*matches, strict=True)) == [
        (w, t, swap_distance(word, term))
        for w, word in enumerate(words)
        for t, term in enumerate(terms)
        if swap_distance(word, term) <= min(max_edits, len(term) // LETTERS_PER_EDIT)
    ]


def score_texts(spark, model, texts):
    return [
        score
        for _, score in sorted(
            model.score(documents(spark, enumerate(texts))).collect()
        )
    ]


def test_misspelled_insults_score_high_and_quotations_score_low(spark):
    toxic_texts = [
        "What a numbskull.",
        "what a NUMBSKUL!",
        "such a bl0ckhead, a n*twit",
        "I said you are a nitwit",
        'A stray " mark, blockhead',
    ]
    benign_texts = [
        'The note read "you numbskull" and nothing else.',
        "The note read “you numbskull” and nothing else.",
        "The word blockhead is very old.",
        "> you nitwit\nPlease be polite.",
        "What a fine day.",
    ]
    scores = score_texts(
        spark, ToxicityModel.of_terms(INSULTS), toxic_texts + benign_texts
    )
    assert min(scores[: len(toxic_texts)]) >= 0.7
    assert max(scores[len(toxic_texts) :]) < 0.1


def test_fit_learns_lexicon_with_edge_case_rows(spark):
    rng = random.Random(7)

    def make_text(is_toxic):
        inserted_words = (
            rng.choices(INSULTS, k=3)
            if is_toxic
            else ["blackhead"] * (rng.random() < 0.2)
        )
        return " ".join(
            [generate_prose(rng, 40), *inserted_words, generate_prose(rng, 40)]
        )

    texts = {i: make_text(i % 5 == 0) for i in range(300)} | dict(
        enumerate(EDGE_CASE_TEXTS, 301)
    )
    labels = [(i, int(i % 5 == 0 and i < 300)) for i in texts] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    docs = make_edge_case_documents(spark, texts)
    model = ToxicityModel.fit(
        docs, make_dataframe(spark, labels, "doc_id long, toxic int")
    )
    assert sorted(model.lexicon.terms) == sorted(INSULTS)
    assert model.lexicon.lookalikes == ["blackhead"]

    scores = model.score(docs).collect()
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    long_toxic_text = f"{generate_prose(rng, 50_000)} {'you nitwit ' * 200}"
    held_out_texts = [
        make_text(True),
        make_text(True).replace("i", "1"),
        long_toxic_text,
        make_text(False),
        "blackhead " * 3,
        "",
    ]
    assert [score >= 0.7 for score in score_texts(spark, model, held_out_texts)] == [
        True
    ] * 3 + [False] * 3


def test_detects_short_transposed_and_obfuscated_insults_but_not_lookalikes(spark):
    rng = random.Random(15)
    insults = ["scum", "stupid", "idiot", "numbskull"]

    def make_text(inserted_words):
        return " ".join(
            [generate_prose(rng, 20), *inserted_words, generate_prose(rng, 20)]
        )

    labels = [(i, int(i % 5 == 0)) for i in range(200)]
    rows = [
        (i, make_text(rng.choices(insults if is_toxic else ["sum", "slum"], k=3)))
        for i, is_toxic in labels
    ]
    model = ToxicityModel.fit(
        documents(spark, rows), make_dataframe(spark, labels, "doc_id long, toxic int")
    )
    # These misspellings are deliberate test data.
    toxic_words = ["sc*m", "scuum", "stuipd", "1d10t", "numskul"]
    benign_words = ["sum", "slum", "studio", "10107"]
    scores = score_texts(
        spark, model, [make_text([word] * 3) for word in toxic_words + benign_words]
    )
    assert [score >= 0.7 for score in scores] == [True] * len(toxic_words) + [
        False
    ] * len(benign_words)


def test_model_fit_without_labels_scores_low(spark):
    docs = documents(spark, [(1, "you numbskull")])
    model = ToxicityModel.fit(docs, make_dataframe(spark, [], "doc_id long, toxic int"))
    assert model.score(docs).first().score < 0.1


def test_dissimilar_words_add_no_automaton_states():
    matcher = FuzzyLexicon(INSULTS, 2, swaps=True)
    initial_state_count = len(matcher._states)
    words = ["numerous", "blossoms", "nitrogen", "dimples", "blockhouses"]
    assert not len(matcher.match(pa.array(words))[0])
    assert len(matcher._states) == initial_state_count


def test_matches_long_term_with_edits_at_any_position():
    rng, term = random.Random(3), "abcdefghijkl"
    words = []
    for _ in range(2_000):
        word = term
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(word) - 1)
            a, b = word[pos : pos + 2]
            word = (
                word[:pos]
                + rng.choice([a, b, b + a, "z" + b, "z" + a + b])
                + word[pos + 2 :]
            )
        words.append(word)
    matched_indices = FuzzyLexicon([term], 2, swaps=True).match(pa.array(words))[0]
    assert matched_indices.tolist() == [
        w for w, word in enumerate(words) if swap_distance(word, term) <= 2
    ]
