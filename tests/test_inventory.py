"""Inventory and supplier order tests with hand-computed expected results."""

import logging

from shelfcast.forecasting.horizon import FORECAST_SCHEMA
from shelfcast.inventory import queries
from shelfcast.inventory.replenishment import net_order_plan, stock_projection
from shelfcast.inventory.stockouts import evaluate_lost_sales_estimate
from tests.support import (
    assert_same_rows,
    click,
    day,
    make_dataframe,
    product,
    purchase,
    sale,
    stock_reports,
)


def test_order_plan_and_projection_use_forecast_stock_and_open_orders(spark, make_shop):
    products = [("A", 1.0), ("A", 2.0), ("UNREPORTED", 1.0), ("UNPRICED", None)]
    forecast = [
        (day(n), product_id, "n", "c", price, 4, 6)
        for product_id, price in products
        for n in (11, 12, 13)
    ]
    shop = make_shop(
        stock=stock_reports(
            ("A", 1, 9), ("A", 1, 5), ("A", 9, None), ("A", 11, 99), ("A", 10, -4, 2)
        ),
        purchases=[
            *[purchase(1, "A", 8, 5, 10, (10, 4), (11, 6), (None, 1))] * 2,
            purchase(2, "A", 5, 5, 2),
            purchase(3, "A", 5, 7, 2, (6, 50)),
            purchase(4, "A", 5, 7, 50, cancelled=True),
            purchase(5, "A", 11, 1, 50),
        ],
    )
    tables = (
        make_dataframe(spark, forecast, FORECAST_SCHEMA),
        shop.stock_levels,
        shop.supplier_orders,
    )
    assert_same_rows(
        net_order_plan(*tables), [("A", 18, 5, 8, 5), ("UNREPORTED", 18, None, 0, 18)]
    )
    daily_projection = [(11, 0, 1, 0), (12, 0, 0, 3), (13, 6, 2, 0)]
    expected = [
        ("A", day(n), 4, *measures, day(12)) for n, *measures in daily_projection
    ]
    assert_same_rows(stock_projection(*tables), expected)


def test_stockout_requires_two_days_of_zero_closing_stock_in_all_warehouses(
    spark, make_shop, caplog
):
    levels = [(0, 0), (3, 1), (4, 0), (5, 1), (6, -2), (6, 1, 2), (7, 0, 2)]
    shop = make_shop(
        catalog=[product("A"), product("UNREPORTED")],
        sales=[sale("A", 1), sale("A", 9, 3)],
        clicks=[click("A", 7), click("A", 8)],
        stock=stock_reports(*(("A", *level) for level in levels), ("UNLISTED", 1, 0)),
    )
    with caplog.at_level(logging.INFO, "shelfcast"):
        periods_df = queries.stockout_periods(spark, shop.data_dir)
    expected = [
        ("A", day(1), day(2), 2, False, 0, 0, 1),
        ("A", day(8), day(9), 2, True, 1, 0, 3),
    ]
    assert_same_rows(periods_df, expected)
    assert "finds 0 stock-outs, misses 2 and raises 0 false alarms" in caplog.text


def test_estimated_stockout_must_overlap_observed_stockout_to_match(spark):
    observed = [("A", day(1), day(3)), ("A", day(8), day(9))]
    estimated = [("A", day(3), day(5)), ("A", day(3), day(5)), ("A", day(7), day(7))]
    actual_df = evaluate_lost_sales_estimate(
        make_dataframe(
            spark, observed, "product_id string, first_day date, last_day date"
        ),
        make_dataframe(
            spark,
            estimated,
            "product_id string, stockout_start date, stockout_end date",
        ),
    )
    expected = [
        (*observed[0], "found"),
        (*observed[1], "missed"),
        (*estimated[2], "false_alarm"),
    ]
    assert_same_rows(actual_df, expected)


def test_reconciliation_uses_only_complete_stock_counts(spark, make_shop):
    levels = [(1, 10), (1, -1, 2), (2, 99), (3, 9), (3, 0, 2), (4, 8), (4, 0, 2)]
    shop = make_shop(
        catalog=[product("A")],
        sales=[sale("A", 1, 7), sale("A", 2, 2), sale("A", 3), sale("A", 4)],
        stock=stock_reports(*(("A", *level) for level in levels)),
        purchases=[
            purchase(1, "A", 0, 1, 9, (1, 9), (2, 3), (2, 3), (3, -1), cancelled=True)
        ]
        * 2,
    )
    expected = [("A", day(3), day(1), 9, 5, 3, 9, -2)]
    assert_same_rows(queries.stock_reconciliation(spark, shop.data_dir), expected)


def test_order_completion_is_evaluated_at_end_of_day(spark, make_shop):
    orders = [
        purchase(1, "A", 1, 2, 5, (4, -5), (3, 5)),
        purchase(2, "A", 1, 2, 5, (3, 5), (3, -1), (9, 1)),
        purchase(3, "A", 1, 8, 5),
        purchase(4, "A", 1, 9, 5, (2, 5)),
    ]
    actual_df = queries.supplier_reliability(
        spark, make_shop(purchases=orders * 2).data_dir
    )
    assert_same_rows(actual_df, [(1, 3, 2, 1, 1 / 3, 4.0, 2, 8)])


def test_stock_aging_allocates_on_hand_stock_to_latest_receipts(spark, make_shop):
    shop = make_shop(
        catalog=[product("A"), product("B", price=None)],
        stock=stock_reports(("A", 9, 5), ("B", 1, 3), ("B", 10, None)),
        purchases=[
            purchase(1, "A", 1, 1, 9, (2, 9), (4, 4), (8, 2), (8, -1), (11, 9)),
            purchase(2, "B", 1, 1, 9, (10, 1)),
        ],
    )
    expected = [("A", day(8), 2, 2, 20), ("A", day(4), 6, 3, 30)]
    expected += [("B", day(10), 0, 1, None), ("B", None, None, 2, None)]
    assert_same_rows(queries.stock_aging(spark, shop.data_dir), expected)
