"""Tests that operators that number rows or write files in tasks return the same rows on retry."""

import pytest

from shelfcast.llm import queries
from tests.failures import losing_machines
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.source_mix, queries.stored_tokens]
)
def test_results_are_unchanged_after_node_failures(spark, small_dir, query):
    with losing_machines(spark) as injected_failures:
        actual = query(spark, small_dir).toArrow()
    assert injected_failures
    assert_same_rows(actual, query(spark, small_dir))
