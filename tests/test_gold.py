from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfcast.functions.dates import DateRange
from shelfcast.gold import queries
from shelfcast.gold.demand import daily_demand
from shelfcast.gold.incremental import IncrementalGold
from shelfcast.gold.storage import backfill_gold, publish_gold, read_gold
from shelfcast.quality.gate import QualityGateError
from shelfcast.sources import folders
from shelfcast.sql_definitions import load_sql_definition
from tests.odd_rows import NUM_DAYS
from tests.support import (
    CART,
    assert_same_rows,
    click,
    day,
    list_parquet_files,
    product,
    count_parquet_rows,
    collect_rows,
    run_sql,
    sale,
    trend,
)

CATALOG = [
    product("A", "X"),
    product("B", "X"),
    product("C", "Y"),
    product("IDLE", "Y"),
]
SALES = [
    sale("A", 1, 2, "20"),
    sale("A", 1),
    sale("A", 3),
    sale("B", 1, amount="-5"),
    sale("UNLISTED", 1),
]
CLICKS = [
    *(click("A", 1), click("A", 1), click("A", 1, CART), click("A", 2)),
    *(click("B", 1), click("B", 2, CART), click("C", 2, "lecture avis")),
]
TRENDS = [trend("X", 1, 70), trend("Y", 2, 40)]
TABLES = {"catalog": CATALOG, "sales": SALES, "clicks": CLICKS, "trends": TRENDS}
NIGHTLY_TABLES = ("sales_feed", "click_feed", "trend_feed")


def collect_measures(gold_df):
    return collect_rows(gold_df.drop("product_name", "category", "unit_price"))


def get_nightly_delivery(shop, day_number):
    return shop.silver.delivered(col("landed_on") == day(day_number))


def compute_gold_with_sql(data_dir, where=None):
    return collect_rows(run_sql(load_sql_definition("daily_demand"), data_dir, where))


def test_gold_uses_sale_dates_or_falls_back_to_click_dates_newest_first(
    spark, make_shop
):
    assert collect_measures(
        queries.daily_demand(spark, make_shop(**TABLES).data_dir)
    ) == [
        (day(3), "A", 1, 10, 0, 0, 50),
        (day(2), "B", 0, 0, 0, 1, 50),
        (day(2), "C", 0, 0, 0, 0, 40),
        (day(1), "A", 3, 30, 2, 1, 70),
        (day(1), "B", 0, 0, 1, 0, 70),
    ]


def test_undated_sales_add_a_row_for_each_click_date(make_shop):
    gold_df = make_shop(**TABLES | {"sales": [*SALES, sale("A", None, 5, "8")]}).gold
    assert_same_rows(
        gold_df.filter("product_id = 'A'").select(
            "activity_date", "units_sold", "views"
        ),
        [(day(1), 3, 2), (day(3), 1, 0), (day(1), 5, 2), (day(2), 5, 1)],
    )


def test_duplicate_trend_join_key_fans_out_rows(make_shop):
    gold_df = make_shop(**TABLES | {"trends": [*TRENDS, trend("X", 1, None)]}).gold
    assert tuple(gold_df.agg(count("*"), F.sum("revenue")).first()) == (7, 70)


def test_incremental_merge_matches_full_rebuild_after_each_delivery(
    spark, make_shop, tmp_path
):
    late_tables = {
        "sales": [*SALES, sale("B", 4), sale("A", None, landed=6)],
        "trends": [*TRENDS, trend("X", 3, 1, landed=7), trend("Y", 2, 2, landed=7)],
    }
    shop = make_shop(**TABLES | late_tables)
    gold = IncrementalGold(spark, str(tmp_path))
    for day_number in range(2, 8):
        assert gold.merge(get_nightly_delivery(shop, day_number), str(day_number))
        landed_filters = dict.fromkeys(
            NIGHTLY_TABLES, f"landed_on <= '{day(day_number)}'"
        )
        assert_same_rows(
            gold.read(), compute_gold_with_sql(shop.data_dir, landed_filters)
        )
    files_before = list_parquet_files(tmp_path)
    assert not gold.merge(get_nightly_delivery(shop, 5), "5")
    assert list_parquet_files(tmp_path) == files_before


def test_merge_rewrites_only_changed_partitions_and_recovers_from_crash(
    spark, make_shop, tmp_path, monkeypatch
):
    shop = make_shop(**TABLES)
    gold = IncrementalGold(spark, str(tmp_path))
    gold.merge(get_nightly_delivery(shop, 2), "2")
    first_day_files = list_parquet_files(f"{gold.gold_path}/activity_date={day(1)}")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folders, "touch", lambda *_: 1 / 0)
        gold.merge(get_nightly_delivery(shop, 3), "3")
    gold.merge(get_nightly_delivery(shop, 4), "4")
    gold.merge(get_nightly_delivery(shop, 3), "3")
    assert_same_rows(gold.read(), compute_gold_with_sql(shop.data_dir))
    assert (
        list_parquet_files(f"{gold.gold_path}/activity_date={day(1)}")
        == first_day_files
    )


def test_rows_written_by_merge_do_not_grow_with_history(spark, make_shop, tmp_path):
    def count_rows_written(num_products: int) -> int:
        product_ids = [f"P{i}" for i in range(num_products)]
        history = [
            sale(product_id, n, landed=9)
            for product_id in product_ids
            for n in range(1, 9)
        ]
        shop = make_shop(
            catalog=map(product, product_ids),
            sales=[*history, sale("P0", 3, landed=10)],
        )
        gold = IncrementalGold(spark, f"{tmp_path}/{num_products}")
        gold.merge(get_nightly_delivery(shop, 9), "9")
        files_before = list_parquet_files(tmp_path)
        gold.merge(get_nightly_delivery(shop, 10), "10")
        assert_same_rows(
            read_gold(spark, gold.gold_path), compute_gold_with_sql(shop.data_dir)
        )
        return count_parquet_rows(list_parquet_files(tmp_path) - files_before)

    assert count_rows_written(2) == count_rows_written(200)


def test_rebuild_applies_new_catalog_without_raw_rows(spark, make_shop, tmp_path):
    shop = make_shop(**TABLES)
    gold = IncrementalGold(spark, str(tmp_path))
    new_shop = make_shop(
        **TABLES | {"catalog": [product("A", "Y", "99"), product("UNLISTED")]}
    )
    with pytest.raises(ValueError, match="No delivery"):
        gold.rebuild(new_shop.catalog)
    gold.merge(shop.silver, "all")
    gold.rebuild(new_shop.catalog)
    assert_same_rows(gold.read(), compute_gold_with_sql(new_shop.data_dir))


def test_merge_raises_on_quality_gate_failure_or_non_incremental_table(
    spark, make_shop, tmp_path
):
    shop = make_shop(**TABLES)
    gold = IncrementalGold(spark, str(tmp_path))
    with pytest.raises(QualityGateError):
        gold.merge(
            replace(shop.silver, sales=shop.sales.withColumn("amount", lit(0))), "bad"
        )
    publish_gold(shop.gold, gold.gold_path)
    with pytest.raises(ValueError, match="not built by merges"):
        gold.merge(get_nightly_delivery(shop, 4), "4")
    assert gold.applied() == []


def test_backfill_clears_stale_partition_and_preserves_those_out_of_range(
    spark, make_shop, tmp_path
):
    clicks = [click("A", 1), click("A", 2)]
    shop = make_shop(catalog=CATALOG, clicks=clicks, sales=[sale("A", 3, landed=9)])
    path = str(tmp_path)
    assert (
        publish_gold(
            daily_demand(shop.silver.delivered(col("landed_on") < day(9))), path
        )
        == 2
    )
    out_of_range_files = list_parquet_files(f"{path}/activity_date={day(1)}")
    for _ in range(2):
        backfill_gold(shop.silver, path, DateRange(day(2), day(3)))
        actual_df = read_gold(spark, path).select("activity_date", "units_sold")
        assert_same_rows(actual_df, [(day(1), 0), (day(3), 1)])
    assert list_parquet_files(f"{path}/activity_date={day(1)}") == out_of_range_files


def test_backfill_query_includes_late_rows_within_two_week_lookback(spark, odd_dir):
    epoch_date_sql = "epoch_ms(TRY_CAST(collected AS BIGINT) * 1000)::DATE"
    trend_date_sql = f"coalesce({epoch_date_sql}, TRY_CAST(collected AS DATE))"
    event_date_exprs = (
        "TRY_CAST(sale_time AS DATE)",
        "click_time::DATE",
        trend_date_sql,
    )
    on_time_filters = {
        table: f"coalesce(landed_on - {event_date_expr} <= 1, true)"
        for table, event_date_expr in zip(NIGHTLY_TABLES, event_date_exprs, strict=True)
    }
    days = DateRange(day(NUM_DAYS - 13), day(NUM_DAYS)).days()
    expected = [
        row
        for row in compute_gold_with_sql(odd_dir, on_time_filters)
        if row[0] not in days
    ]
    expected += [row for row in compute_gold_with_sql(odd_dir) if row[0] in days]
    assert_same_rows(queries.gold_backfill(spark, odd_dir), expected)


def test_restatements_match_diff_between_two_rebuilds(spark, odd_dir):
    def aggregate_measures(where=None):
        sums = defaultdict(lambda: np.zeros(6, dtype=object))
        for row in compute_gold_with_sql(odd_dir, where):
            sums[row[:2]] += np.array([1, *row[5:]], dtype=object)
        return sums

    old = aggregate_measures(
        dict.fromkeys(NIGHTLY_TABLES, f"landed_on <= '{day(NUM_DAYS)}'")
    )
    new = aggregate_measures()
    change_types = dict.fromkeys(old, "removed") | {
        k: "changed" if k in old else "added" for k in new
    }
    changes = [
        (*key, change_type, *(new[key] - old[key]))
        for key, change_type in change_types.items()
    ]
    expected = [row for row in changes if any(row[3:])]
    assert {row[2] for row in expected} == {"added", "removed", "changed"}
    assert_same_rows(queries.gold_restatements(spark, odd_dir), expected)
