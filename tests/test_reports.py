import random
from bisect import bisect_left, bisect_right

import pytest

from shelfcast.forecasting.horizon import FORECAST_SCHEMA
from shelfcast.reports import dashboard, estimates, merchandising
from shelfcast.sql_definitions import prepend_definitions
from tests.support import (
    CART,
    click,
    day,
    make_dataframe,
    product,
    collect_rows,
    run_sql,
    sale,
)


def run_query(shop, sql):
    return collect_rows(run_sql(prepend_definitions(sql), shop.data_dir))


def test_kpi_labels(make_shop):
    clicks = [click("A", 1)] * 2 + [click("A", 1, CART)] * 25
    shop = make_shop(
        catalog=[product("A")], sales=[sale("A", 1, 1234, "1234.5")], clicks=clicks
    )
    labels = dashboard.kpi_summary(shop.gold).first()[4:]
    assert labels == ("1,234.50 €", "1,234 pcs", "2 clics", "1250.00 %")


def test_order_matrix_is_filtered_sorted_and_labelled(spark):
    products = [("B", "", "X"), ("A", "a", "X"), ("C", None, "X"), ("D", "d", "x")]
    rows = [
        (day(day_num), *details, 1.0, 1, 2)
        for details in products
        for day_num in range(7)
    ]
    orders_df = dashboard.order_matrix(
        make_dataframe(spark, rows, FORECAST_SCHEMA), "X"
    )
    assert collect_rows(orders_df) == [
        ("A", "a", "X", 1.0, 7, 14),
        ("B", "", "X", 1.0, 7, 14),
    ]
    assert dashboard.with_order_labels(orders_df).columns == [
        "Code Article",
        "Nom du Produit",
        "Catégorie",
        "Prix Unitaire (€)",
        "Demande Totale Estimée (7j)",
        "Stock Cible Recommandé (Inclus Marge Sécurité)",
    ]


def test_revenue_reports_are_in_ascending_order(shop):
    for report_fn in (dashboard.revenue_by_day, dashboard.revenue_by_category):
        rows = collect_rows(report_fn(shop.stored_gold))
        assert rows == sorted(rows)


def test_abc_class_thresholds_are_exact(make_shop):
    revenues = {"P": "80", "Q": "15", "R": "2.5", "S": "2.5"}
    shop = make_shop(
        catalog=[product(product_id) for product_id in "PQRST"],
        sales=[
            sale(product_id, 1, amount=amount)
            for product_id, amount in revenues.items()
        ],
    )
    classes = (
        merchandising.abc_classes(shop.catalog, shop.sales)
        .orderBy("revenue_rank")
        .collect()
    )
    assert [row.product_id + row.abc_class for row in classes] == [
        "PA",
        "QB",
        "RC",
        "SC",
        "TC",
    ]


def test_reach_estimate_is_close_to_exact_distinct_count(make_shop):
    rng = random.Random(4)
    users = [None, "", *(f"U{i}" for i in range(30_000))]
    shop = make_shop(
        catalog=[
            product("A", "X"),
            product("A", "X"),
            product("A", "Y"),
            product("B", "Y"),
        ],
        clicks=[
            click(
                rng.choice("AABZ"),
                rng.choice([1, 2, 7, 8, 20, None]),
                user=rng.choice(users),
            )
            for _ in range(60_000)
        ],
    )
    expected = run_query(
        shop,
        """-- uses: clean_clicks, product_categories
        SELECT DISTINCT category, day, count(DISTINCT user_id) OVER (PARTITION BY category, day),
            count(DISTINCT user_id) OVER (PARTITION BY category ORDER BY day RANGE 6 PRECEDING)
        FROM (SELECT *, click_timestamp::DATE AS day FROM clean_clicks WHERE day IS NOT NULL)
        JOIN product_categories USING (product_id)
        """,
    )
    actual = collect_rows(estimates.estimate_weekly_reach(shop.catalog, shop.clicks))
    for estimate, exact in zip(sorted(actual), sorted(expected), strict=True):
        assert estimate[:2] == exact[:2]
        assert all(abs(estimate[i] - exact[i]) <= 0.03 * exact[i] for i in (2, 3))


@pytest.mark.parametrize("fixture", ["shop", "odd_shop"])
def test_quantiles_are_observed_amounts_within_rank_tolerance(request, fixture):
    shop = request.getfixturevalue(fixture)
    amounts = dict(
        run_query(
            shop,
            """-- uses: clean_sales, product_categories
            SELECT NULL, list(amount ORDER BY amount) FROM clean_sales
            UNION ALL
            SELECT category, list(amount ORDER BY amount)
            FROM clean_sales JOIN product_categories USING (product_id) GROUP BY category
            """,
        )
    )
    rows = estimates.estimate_amount_quantiles(shop.catalog, shop.sales).collect()
    assert {row.category: row.sale_rows for row in rows} == {
        c: len(a) for c, a in amounts.items()
    }
    for category, row_count, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            left, right = (
                fn(amounts[category], value) for fn in (bisect_left, bisect_right)
            )
            tolerance = 0.001 * row_count + 1
            assert left < right
            assert left + 1 - tolerance <= probability * row_count <= right + tolerance


def test_finds_hot_products_when_cardinality_exceeds_sketch_capacity(make_shop):
    views = {"HOT": 20_000, "WARM": 81, "TEPID": 39} | {
        f"P{n}": 1 for n in range(60_000)
    }
    clicks = [
        click(product_id, 3)
        for product_id, count in views.items()
        for _ in range(count)
    ]
    random.Random(5).shuffle(clicks)
    ignored_clicks = [click("HOT", None), click(None, 3), click("HOT", 3, CART)]
    actual = estimates.find_hot_products(
        make_shop(clicks=clicks + ignored_clicks).clicks
    ).collect()
    assert sorted(row.product_id for row in actual) == ["HOT", "WARM"]
    for week, product_id, estimate, week_views in actual:
        assert (week, week_views) == (day(1), len(clicks))
        assert abs(estimate - views[product_id]) <= 0.0005 * week_views
