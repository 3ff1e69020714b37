"""Test named queries on small boundary-case datasets against hand-calculated results."""

from datetime import datetime

import pytest

from shelfcast.registry import get_named_queries
from tests.support import CART, assert_same_rows, click, day, product, sale, trend

QUERIES = get_named_queries()


def time(day_number, time_of_day="12:00:00"):
    return datetime.fromisoformat(f"{day(day_number)}T{time_of_day}")


def make_price_change(day_number, price):
    return (
        day_number,
        *product("A", price=price),
        False,
        day(day_number),
        day(day_number),
    )


@pytest.fixture
def run(spark, make_shop):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, make_shop(**tables).data_dir
    )


def test_session_converts_on_cart_add_at_or_after_first_view(run):
    clicks = [
        *(click("A", 1, session=session) for session in "123"),
        click("A", 1, CART, session="1"),
        click("A", 1, CART, session="2", at="11:59:59"),
        *(
            click("A", 1, CART, session="3", at=t)
            for t in ("11:00:00", "12:01:00", "13:00:00")
        ),
        click("B", 1, CART),
    ]
    expected = [("A", 3, 3, 2, 200 / 3, 30.0), ("B", 0, 1, 0, None, None)]
    assert_same_rows(run("session_funnel", clicks=clicks), expected)


def test_bot_detection_requires_100_views_and_no_cart_adds(run):
    views = {"robot": 100, "keen": 99, "buyer": 100, None: 101}
    clicks = [
        click("A", 1, user=user) for user, count in views.items() for _ in range(count)
    ]
    result_df = run(
        "robot_traffic", clicks=[*clicks, click("A", 1, CART, user="buyer")]
    )
    assert_same_rows(result_df, [("robot", day(1), 100, 1, 1, 0.25)])


def test_sale_attribution_uses_300_second_lookback_across_midnight(run):
    clicks = [click("A", 1, CART, at="23:56:00", session=session) for session in "ba"]
    sales = [
        sale("A", 2, at="00:01:00", order="300"),
        sale("A", 2, at="00:01:01", order="301"),
    ]
    result_df = run("sale_attribution", clicks=clicks, sales=sales)
    expected = [("300", "a", time(1, "23:56:00")), ("301", None, None)]
    assert_same_rows(result_df.select("order_id", "session_id", "cart_time"), expected)


def test_price_is_effective_through_day_before_next_change(run):
    sales = [sale("A", 4), sale("A", 5), sale("A", 5, 2, "41"), sale("A", None)]
    updates = [make_price_change(5, "20")]
    result_df = run(
        "sales_price_check", catalog=[product("A")], updates=updates, sales=sales
    )
    expected = [(20, -10, "under"), (20, 1, "over"), (None, None, "unchecked")]
    assert_same_rows(result_df.select("list_price", "difference", "status"), expected)


def test_price_change_effect_compares_28_days_before_and_after(run):
    units = {1: 999, 2: 50, 29: 34, 30: 20, 57: 8, 58: 999}
    sales = [sale("A", day_number, count) for day_number, count in units.items()]
    tables = {
        "catalog": [product("A")],
        "updates": [make_price_change(30, "30")],
        "sales": sales,
    }
    expected = [("A", day(30), 10, 30, 28, 28, 3.0, 1.0, -1.0)]
    assert_same_rows(run("price_change_effect", **tables), expected)


def test_rolling_kpis_use_30_day_window_and_growth_requires_60_days(run):
    sales = [sale("A", 1), sale("A", 60, amount="25")]
    rows = run("rolling_kpis", catalog=[product("A")], sales=sales).collect()
    kpis_by_date = {
        row.activity_date: (row.revenue, row.revenue_growth_pct) for row in rows
    }
    expected = {30: (10, None), 31: (0, None), 59: (0, None), 60: (25, 150)}
    assert {
        day_number: kpis_by_date[day(day_number)] for day_number in expected
    } == expected


def test_rollup_distinguishes_null_category_from_total(run):
    sales = [sale("A", 7), sale("A", 8, 2)]
    result_df = run("revenue_rollup", catalog=[product("A", None)], sales=sales)
    weeks = [(None, day(1), 10, 1, 0, 0, 1), (None, day(8), 10, 2, 0, 0, 1)]
    expected = [(grain, *week) for grain in ("category_week", "week") for week in weeks]
    expected += [(grain, None, None, 20, 3, 0, 0, 1) for grain in ("category", "total")]
    assert_same_rows(result_df, expected)


def test_top_products_breaks_tie_at_rank_ten_by_smaller_id(run):
    ids = "ABCDEFGHIJa"
    result_df = run(
        "top_products", catalog=map(product, ids), sales=[sale(pid, 1) for pid in ids]
    )
    expected = [(rank, pid, 100 / 11) for rank, pid in enumerate(ids[:10], 1)]
    assert_same_rows(
        result_df.select("revenue_rank", "product_id", "share_pct"), expected
    )


def test_product_is_dormant_after_28_days_without_sales(run):
    result_df = run(
        "dormant_products",
        catalog=map(product, "ABC"),
        sales=[sale("A", 2), sale("B", 3), sale("UNLISTED", 30)],
        clicks=[
            click("A", d, at=t)
            for d in (2, 3, 30, 31)
            for t in ("00:00:00", "23:59:59")
        ],
    )
    assert_same_rows(result_df, [("A", day(2), 28, 4, 0), ("C", None, None, 0, 0)])


def test_trend_score_is_forward_filled_for_seven_days(run):
    trends = [trend("Garden", 1, 10), trend("Garden", 1, 21), trend("Garden", 10, 90)]
    sales = [sale("A", 8), sale("A", 10)]
    result_df = run(
        "trend_gap_fill", catalog=[product("A")], sales=sales, trends=trends
    )
    expected = [
        (15.5, "carried", day(1)),
        (50.0, "default", None),
        (90.0, "observed", day(10)),
    ]
    assert_same_rows(
        result_df, [("Garden", day(d), *row) for d, row in enumerate(expected, 8)]
    )


def test_trend_demand_correlation_detects_two_day_lag(run):
    units = {3: 1, 4: 5, 5: 2}
    result_df = run(
        "trend_demand_correlation",
        catalog=[product("A")],
        sales=[sale("A", day_number, count) for day_number, count in units.items()],
        trends=[
            trend("Garden", day_number - 2, 10 * count)
            for day_number, count in units.items()
        ],
    )
    expected_by_lag = [
        (1, None),
        (2, -1.0),
        (3, 1.0),
        (2, -1.0),
        (1, None),
        *[(0, None)] * 3,
    ]
    assert_same_rows(
        result_df, [("Garden", lag, *row) for lag, row in enumerate(expected_by_lag)]
    )


def test_weekday_mean_includes_days_without_sales(run):
    sales = [sale("A", 1), sale("A", 8, 7)]
    result_df = run("weekday_seasonality", catalog=[product("A")], sales=sales)
    zero_sales_rows = [("Garden", weekday, 1, 0.0, 0.0) for weekday in range(2, 8)]
    assert_same_rows(result_df, [("Garden", 1, 2, 4.0, 4.0), *zero_sales_rows])


def test_classifies_demand_patterns(run):
    units = {"S": [2] * 4, "E": [1, 1, 1, 9], "I": [3, 3], "L": [1, 9], "N": []}
    sales = [
        sale(pid, d, qty)
        for pid, series in units.items()
        for d, qty in enumerate(series, 1)
    ]
    assert_same_rows(
        run("demand_patterns", catalog=map(product, units), sales=sales),
        [
            ("S", 4, 1.0, 0.0, "smooth"),
            ("E", 4, 1.0, 12 / 9, "erratic"),
            ("I", 2, 2.0, 0.0, "intermittent"),
            ("L", 2, 2.0, 0.64, "lumpy"),
            ("N", 0, None, None, "none"),
        ],
    )


def test_next_day_arrivals_are_on_time(run):
    sales = [sale("A", 1, landed=arrival_day) for arrival_day in (1, 2, 2, 9)] + [
        sale("A", None)
    ]
    expected = [(-1, 1, 0.25), (0, 2, 0.75), (7, 1, 1.0), (None, 1, None)]
    assert_same_rows(
        run("late_arrivals", sales=sales), [("sales", *row) for row in expected]
    )


def test_repeated_keys_counts_rows_and_distinct_versions(run):
    result_df = run(
        "repeated_keys",
        catalog=[
            product("A"),
            product("A", price="10.001"),
            product("A", None),
            product(None),
        ]
        * 2,
        sales=[sale("A", 1), sale("A", 1, amount="-1")],
        trends=[trend("X", 1, 5), trend("X", 1, 5, landed=9), trend("X", 2, 5)],
    )
    assert_same_rows(
        result_df, [("catalog", "A", None, 6, 2), ("trends", "X", day(1), 2, 1)]
    )


def test_unknown_product_id_is_matched_to_catalog_id(run):
    result_df = run(
        "unknown_products",
        catalog=[product("a"), product("A")],
        sales=[sale(" a", 3), sale(" a", None), sale("A", 1)],
        clicks=[click(" a", 1), click("Z", None)],
    )
    expected = [(" a", 2, 20, 1, day(1), day(3), "A"), ("Z", 0, 0, 1, None, None, None)]
    assert_same_rows(result_df, expected)


def test_gold_reconciliation_detects_dropped_and_duplicated_records(run):
    result_df = run(
        "gold_reconciliation",
        catalog=map(product, "AAB"),
        sales=[sale("A", 1), sale("B", 1), sale(None, None)],
        clicks=[click("A", 1), click("A", 2), click("A", 2)],
    )
    assert_same_rows(
        result_df,
        [
            ("A", 2, 10, 0, 20, 3, 2, 2, False),
            ("B", 1, 10, 0, 10, 0, 0, 0, True),
            (None, 0, 10, 10, 0, 0, 0, 0, False),
        ],
    )


def test_hourly_traffic_accepts_clicks_arriving_within_three_days(run):
    clicks = [click("A", day_number, at="12:59:59", landed=5) for day_number in (1, 2)]
    catalog = [product("A"), product("A", "Toys")]
    result_df = run(
        "stream_hourly_traffic", catalog=catalog, clicks=[*clicks, click("Z", 4, CART)]
    )
    expected = [
        ("Garden", time(2), 1, 0),
        ("Toys", time(2), 1, 0),
        (None, time(4), 0, 1),
    ]
    assert_same_rows(result_df, expected)
