"""Queries must succeed for a shop that has no activity data yet."""

import pytest

from shelfcast.registry import get_named_queries
from tests.support import product, write_shop

QUERIES = get_named_queries()

# Queries that still return rows when the only input is a single-product catalog.
EXPECTED_ROW_COUNTS = {
    "abc_classes": 1,
    "catalog_history": 1,
    "catalog_upsert": 1,
    "clean_catalog": 1,
    "dashboard_reports": 15,
    "feature_profiles": 1,
    "feed_profile": 18,
    "kpi_summary": 1,
    "quality_gate": 2,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"), catalog=[product("A")])


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_activity_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EXPECTED_ROW_COUNTS.get(
        name, 0
    )
