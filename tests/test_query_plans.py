"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from shelfcast.functions.nulls import all_not_null
from shelfcast.operators import layout
from shelfcast.operators.skew import SALT_COLUMN
from shelfcast.registry import get_named_queries
from shelfcast.session import session_option
from shelfcast.shop import Shop
from tests.support import get_query_plan, product, sale

QUERIES = get_named_queries()


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with session_option(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def test_gold_scans_each_feed_once_and_preaggregates_before_shuffle(spark, small_dir):
    plan = get_query_plan(Shop(spark, small_dir).gold)
    assert plan.count("FileScan") == 4
    assert "session_id" not in plan
    assert "order_id" not in plan
    assert re.search(r"partial_sum.*\n.*Union", plan)
    # Shuffles: activity by day, then by product; the catalog; and both sides of the trends join.
    assert plan.count("Exchange") == 5


def test_gold_salts_skewed_catalog_key_and_preserves_all_rows(make_shop):
    catalog = (
        [product("A")] * 50
        + [product("A", price=str(n)) for n in range(50)]
        + [product("B")]
    )
    gold_df = make_shop(
        catalog=catalog, sales=[sale("A", 1), sale("A", 2), sale("B", 1)]
    ).gold
    assert SALT_COLUMN in get_query_plan(gold_df)
    assert len(gold_df.collect()) == 201


def test_click_time_is_parsed_once_when_used_in_filter(spark, odd_dir):
    clicks_df = Shop(spark, odd_dir).clicks.filter(
        all_not_null("click_timestamp", "user_id")
    )
    assert get_query_plan(clicks_df).count("Malformed click_time") == 1
    assert "PushedFilters: [IsNotNull(user_id)]" in get_query_plan(clicks_df)


def test_date_gaps_are_filled_after_last_shuffle(spark, odd_dir):
    for name in ("demand_lag_features", "stock_margin_backtest", "service_level_stock"):
        downstream_plan = get_query_plan(QUERIES[name](spark, odd_dir)).partition(
            "Generate"
        )[0]
        assert "Exchange" not in downstream_plan


def test_top_products_are_pruned_before_the_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_query_plan(QUERIES["top_products"](spark, odd_dir)),
    )


def test_file_validation_scans_and_parses_once_without_shuffle(spark, odd_dir):
    plan = get_query_plan(QUERIES["feed_file_check"](spark, odd_dir))
    assert (
        plan.count("FileScan"),
        plan.count("from_json"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_date_range_filter_is_pushed_down_to_raw_click_scan(spark, odd_dir):
    plan = get_query_plan(QUERIES["dormant_products"](spark, odd_dir), "formatted")
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(click_time.*LessThan\(click_time", plan
    )


def test_weekly_reach_builds_hll_sketches_per_category(spark, odd_dir):
    plan = get_query_plan(QUERIES["approx_weekly_reach"](spark, odd_dir))
    assert re.findall(r"keys=\[(\w+).*partial_hll_sketch_agg", plan) == ["category"]


def test_price_changes_join_sales_on_product_and_date(spark, odd_dir):
    top_join = re.search(
        r".*Join.*", get_query_plan(QUERIES["price_change_effect"](spark, odd_dir))
    )
    assert re.search(r"\[product_id#\d+, activity_date#\d+\]", top_join[0])


@pytest.mark.parametrize(
    "name",
    [
        "abc_classes",
        "demand_calendar",
        "future_features",
        "products_carted_together",
        "revenue_by_category",
        "rolling_kpis",
        "sale_attribution",
        "sales_price_check",
        "trend_gap_fill",
    ],
)
def test_no_cross_join_forced_broadcast_python_udf_or_global_window(
    spark, odd_dir, name
):
    plan = get_query_plan(QUERIES[name](spark, odd_dir))
    assert not re.search(
        r"Cartesian|Broadcast|Python|Sort.*\n.*Exchange SinglePartition", plan
    )


def test_stock_projection_aggregates_reports_before_any_sort_or_join(spark, odd_dir):
    plan = get_query_plan(QUERIES["stock_projection"](spark, odd_dir))
    assert "SortAggregate" not in plan
    assert re.search(
        r"HashAggregate.*partial_.*\n.*Filter.*\n.*FileScan.*report_id", plan
    )


def test_reconciliation_partition_count_scales_with_report_count(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(layout, "_ROWS_PER_PARTITION", 1)
    report_count = Shop(spark, odd_dir).stock_levels.count()
    plan = get_query_plan(QUERIES["stock_reconciliation"](spark, odd_dir))
    partition_counts = [
        int(count) for count in re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan)
    ]
    assert len(partition_counts) == 3 and min(partition_counts) >= report_count
