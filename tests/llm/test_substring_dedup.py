"""Tests for substring deduplication, checked against a brute-force sliding-window scan."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.arrays import flatten_bytes
from shelfcast.llm.documents import get_texts_by_id
from shelfcast.llm.substring_dedup import (
    remove_windows,
    drop_repeated_passages,
    find_repeated_windows,
)
from shelfcast.llm.suffix_index import SuffixIndex
from shelfcast.llm.suffix_sampling import KNOWN, SamplingConfig
from shelfcast.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    generate_prose,
)
from tests.support import assert_same_rows


def brute_force_substring_dedup(texts, window_size):
    seen = set()
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), spans, retained_bytes


def test_matches_brute_force_on_edge_case_long_and_periodic_texts(spark):
    rng = random.Random(5)
    long_text = generate_prose(rng, 30_000)
    passage = generate_prose(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[500:90_000],
        "a" * 50_000,
        "a" * 100,
        "ha " * 900,
        "é🙂" * 99,
    ]
    texts += [f"<{passage[:length]}>" for length in (97, 98, 99, 100, 101)]
    texts += [
        generate_prose(rng, 9) + passage[rng.randrange(150) :] + generate_prose(rng, 9)
        for _ in range(40)
    ]
    texts = dict(zip(rng.sample(range(-99, 99), len(texts)), texts, strict=True))
    assert_same_rows(
        drop_repeated_passages(make_edge_case_documents(spark, texts)),
        brute_force_substring_dedup(texts, 100),
    )


@pytest.mark.parametrize("group_windows", [1, 60])
def test_index_merges_equal_sized_levels_across_save_and_load(
    spark, tmp_path, group_windows
):
    rng = random.Random(6)
    sampling = SamplingConfig(window=17, depth=8)
    texts = {i: "".join(rng.choices("a\0", k=rng.randrange(250))) for i in range(60)}
    docs = get_texts_by_id(documents(spark, texts.items()))
    with Scratch() as scratch:
        index, level_sizes = SuffixIndex(spark, scratch, 5, sampling), []
        for batch in range(3):
            index.add(docs.filter(f"doc_id % 4 = {batch}"))
            level_sizes.append([level.batches for level in index.levels])
        index.save(str(tmp_path))
    assert level_sizes == [[1], [2], [2, 1]]

    with Scratch() as scratch:
        index = SuffixIndex.load(spark, scratch, str(tmp_path))
        index.add(docs.filter("doc_id % 4 = 3"))
        (level,) = index.levels
        for shard in level.shards.collect():
            prefixes = np.frombuffer(shard.suffixes, sampling.suffix_type)[
                "prefix"
            ].tolist()
            assert prefixes == sorted(set(prefixes))
        repeated_windows = find_repeated_windows(
            index.matches(), docs, sampling, group_windows
        )
    assert_same_rows(
        remove_windows(docs, repeated_windows, sampling.window),
        brute_force_substring_dedup(texts, sampling.window),
    )


REPEATED_TEXT_STRATEGY = st.tuples(st.text("ab", max_size=5), st.integers(1, 25)).map(
    lambda s: s[0] * s[1]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(REPEATED_TEXT_STRATEGY, max_size=5).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_every_window_has_one_anchor_or_is_known_duplicate(texts):
    sampling = SamplingConfig(window=20, depth=8)
    covered_windows, anchor_offsets = [], {}
    suffixes = sampling.suffix_array(
        np.arange(len(texts)), *flatten_bytes(pa.array(texts))
    )
    for (
        prefix,
        doc_id,
        first_start,
        n_windows,
        first_anchor_offset,
        state,
    ) in suffixes.tolist():
        for start in range(first_start, first_start + n_windows):
            window = texts[doc_id][start : start + 20]
            anchor_offset = first_start + first_anchor_offset - start
            covered_windows.append((doc_id, start))
            if state == KNOWN:
                assert texts[doc_id].find(window) < start
            else:
                assert window[anchor_offset : anchor_offset + 8].encode() == prefix
                assert anchor_offsets.setdefault(window, anchor_offset) == anchor_offset
    all_windows = [
        (i, start) for i, text in enumerate(texts) for start in range(len(text) - 19)
    ]
    assert sorted(covered_windows) == all_windows
