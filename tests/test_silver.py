from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from shelfcast.functions.nulls import all_not_null
from shelfcast.session import session_option
from shelfcast.silver.cleaning import CLEANERS, get_rejected_sales
from shelfcast.silver.orders import OrderTable
from shelfcast.silver.privacy import pseudonymize, publish_pseudonymous_clicks
from shelfcast.silver.products import CatalogTable, catalog_history
from shelfcast.sources.feeds import CATALOG, CLICKS, SALES, TRENDS
from tests.support import (
    assert_same_rows,
    click,
    day,
    make_dataframe,
    get_query_plan,
    product,
    collect_rows,
    sale,
    trend,
)

# Dummy secrets for tests only.
SECRET = "made-up secret"
OTHER_SECRET = "another made-up secret"


def update(update_id, price, on, *, delisted=None):
    return update_id, *product("A", price=price), delisted, day(on), day(update_id)


@pytest.mark.parametrize(
    ("feed", "row", "field"),
    [
        (CATALOG, product("A", price="12,50"), "price"),
        (CATALOG, product("A", price="-100000000"), "price"),
        (SALES, sale("A", 1, quantity="deux"), "quantity"),
        (SALES, sale("A", 1, at="12:00"), "sale_time"),
        (TRENDS, trend("Toys", 1, "fort"), "popularity"),
        (TRENDS, ("keyword", "5", "", "Toys", day(1)), "collected"),
        (CLICKS, click("A", 1, at="25:00:00"), "click_time"),
    ],
)
def test_malformed_value_raises_even_with_ansi_mode_disabled(spark, feed, row, field):
    with (
        session_option(spark, "spark.sql.ansi.enabled", "false"),
        pytest.raises(Exception, match=f"Malformed {field} in the {feed.name} feed"),
    ):
        CLEANERS[feed](make_dataframe(spark, [row], feed.schema)).collect()


def test_malformed_values_in_dropped_sale_do_not_fail_downstream_filter(make_shop):
    shop = make_shop(sales=[sale("A", 1), ("O", "junk", "A", "deux", "-1", day(2))])
    assert (
        shop.sales.filter((col("quantity") > 0) & all_not_null("sale_date")).count()
        == 1
    )


def test_rejected_sales_report_first_matching_reason(spark):
    reasons = {
        None: "missing",
        "  ": "missing",
        "NaN": "not_a_number",
        "0.004": "not_positive",
    }
    reasons |= {"-1e8": "too_large", "-3": "not_positive"}
    raw_df = make_dataframe(
        spark,
        [sale("A", 1, amount=amount) for amount in [*reasons, "0.005"]],
        SALES.schema,
    )
    assert (
        dict(get_rejected_sales(raw_df).select("amount", "reason").collect()) == reasons
    )


def test_merged_orders_are_independent_of_batch_arrival_order(
    spark, make_shop, tmp_path
):
    shop = make_shop(
        sales=[
            sale("A", 1, amount="99", order="mended", landed=2),
            sale("A", 1, amount="10", order="mended", landed=3),
            sale("A", 1, amount="-1", order="mended", landed=4),
            sale("A", 1, None, amount="5", order="tied", landed=2),
            sale("A", 1, -2, amount="5", order="tied", landed=2),
            sale("A", 1, order=None, landed=2),
        ]
    )
    orders = OrderTable(spark, str(tmp_path))
    for landing_day in (3, 2, 4, 2):
        orders.merge(
            shop.sales.filter(col("landed_on") == day(landing_day)), str(landing_day)
        )
    actual_df = orders.read().select("order_id", "quantity", "amount")
    assert_same_rows(actual_df, [("mended", 1, 10), ("tied", -2, 5)])
    assert orders.set_aside().count() == 1


def test_late_arriving_stale_update_does_not_undo_delisting(spark, make_shop, tmp_path):
    updates = [
        update(1, None, on=9, delisted=True),
        update(2, "20", on=5),
        update(3, "30", on=9),
    ]
    shop = make_shop(catalog=[product("A")], updates=updates)
    catalog = CatalogTable(spark, str(tmp_path))
    catalog.load(shop.catalog)
    for update_id, expected in [
        (1, []),
        (2, []),
        (3, [(Decimal(30), 3)]),
        (1, [(Decimal(30), 3)]),
    ]:
        catalog.merge(shop.catalog_updates.filter(col("update_id") == update_id))
        assert collect_rows(catalog.read().select("price", "update_id")) == expected


def test_history_merges_unchanged_periods_except_across_delisting(make_shop):
    updates = [
        update(1, "10.00", on=2),
        update(2, "99", on=3),
        update(3, "20", on=3),
        update(4, "20", on=5, delisted=True),
        update(5, "20", on=7),
    ]
    shop = make_shop(catalog=[product("A"), product("A", price="9")], updates=updates)
    history_df = catalog_history(shop.catalog, shop.catalog_updates)
    assert_same_rows(
        history_df.select("version_no", "price", "valid_from", "valid_to"),
        [(1, 10, None, day(3)), (2, 20, day(3), day(5)), (3, 20, day(7), None)],
    )


def test_tokens_are_deterministic_per_user_and_depend_on_secret(make_shop, tmp_path):
    users = ["ann", "ann", "ann", "Ann", "Ann", "", None]
    clicks_df = make_shop(clicks=[click("A", 1, user=user) for user in users]).clicks

    def count_tokens(df):
        return Counter(token for (token,) in df.select("user_token").collect())

    published_df = publish_pseudonymous_clicks(
        clicks_df, SECRET, str(tmp_path / "clicks")
    )
    assert_same_rows(published_df.drop("user_token"), clicks_df.drop("user_id"))
    assert sorted(count_tokens(published_df).values()) == [1, 1, 2, 3]
    assert count_tokens(
        pseudonymize(clicks_df.filter("user_id = 'Ann'"), SECRET)
    ) <= count_tokens(published_df)
    assert set(
        count_tokens(pseudonymize(clicks_df, OTHER_SECRET)) & count_tokens(published_df)
    ) == {None}


def test_secret_is_required_and_not_exposed_in_query_plan(make_shop):
    clicks_df = make_shop(clicks=[click("A", 1)]).clicks
    plan = get_query_plan(pseudonymize(clicks_df, SECRET), "extended")
    assert SECRET not in plan
    assert "36363636" not in plan
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(clicks_df, "")
