"""Verify that each query with a SQL definition exactly matches that definition's result."""

import pytest

from shelfcast.registry import get_named_queries
from shelfcast.sql_definitions import get_definition_files, load_sql_definition
from tests.support import assert_same_rows, run_sql

QUERIES = get_named_queries()

# Maps incremental and streaming queries to the SQL definition of the equivalent batch result.
BATCH_EQUIVALENTS = {
    "incremental_gold": "daily_demand",
    "stream_daily_demand": "daily_demand",
    "stream_sales_to_silver": "landed_sales",
    "stream_quality_monitor": "delivery_quality",
    "stream_stock_alerts": "stock_alerts",
    "stream_hourly_traffic": "hourly_traffic",
    "stream_click_dedup": "distinct_clicks",
    "stream_user_visits": "user_visits",
    "stream_view_to_cart": "view_to_cart",
}
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in get_definition_files()]


def check(spark, query_name: str, data_dir: str) -> int:
    actual = QUERIES[query_name](spark, data_dir).toArrow()
    expected = run_sql(
        load_sql_definition(BATCH_EQUIVALENTS.get(query_name, query_name)), data_dir
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    return actual.num_rows


@pytest.mark.parametrize("name", [*QUERIES_WITH_DEFINITIONS, *BATCH_EQUIVALENTS])
def test_query_matches_sql_definition_on_edge_cases(spark, odd_dir, name):
    assert check(spark, name, odd_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "clean_catalog",
        "clean_sales",
        "clean_trends",
        "clean_clicks",
        "daily_demand",
        "catalog_history",
        "feed_audit",
        "order_matrix",
        "sale_attribution",
    ],
)
def test_query_matches_sql_definition_on_realistic_feeds(spark, small_dir, name):
    assert check(spark, name, small_dir) > 0
