"""End-to-end tests from feed files to published tables. Corrupt file contents are synthetic."""

import logging
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull, when

from shelfcast.forecasting.horizon import FORECAST_SCHEMA, baseline_forecast
from shelfcast.gold.storage import publish_gold, read_gold
from shelfcast.plans import refresh as refresh_module
from shelfcast.plans.dashboard import build_dashboard
from shelfcast.plans.forecast import plan_orders, publish_forecast
from shelfcast.plans.refresh import RetryPolicy, rebuild_silver, refresh
from shelfcast.quality.gate import QualityGateError, enforce_quality_gate
from shelfcast.quality.presence import MissingFeedError
from shelfcast.quality.profiling import summarize_silver
from shelfcast.session import session_option
from shelfcast.silver.cleaning import CLEANERS, clean_sales
from shelfcast.sources.feed_files import CorruptFileError, FeedFolder, MissingFieldError
from shelfcast.sources.feeds import CATALOG, CLICKS, SALES, TRENDS
from shelfcast.sources.tables import MissingTableError, replace_table
from tests.support import (
    assert_same_rows,
    click,
    day,
    list_parquet_files,
    make_dataframe,
    product,
    collect_rows,
    sale,
    trend,
    write_feed_files,
)

NO_RETRY_POLICY = RetryPolicy(retries=0)
TABLES = {
    "catalog": [
        product(" A", name='#say "hi",\nback\\slash '),
        product("B", None, None),
    ],
    "sales": [sale(" A", 1, 2), sale(" A", 2), sale("B", 2, amount="")],
    "trends": [trend("Garden", 1, 70)],
    "clicks": [click(" A", 1), click("B", 2, user=None)],
}


@pytest.fixture
def feeds(tmp_path):
    return write_feed_files(tmp_path / "feed files", **TABLES)


def test_refresh_publishes_and_overwrites_gold_from_feed_files(
    spark, make_shop, feeds, warehouse
):
    assert refresh(spark, feeds, warehouse, NO_RETRY_POLICY) == 3
    assert_same_rows(read_gold(spark, warehouse.gold_path), make_shop(**TABLES).gold)

    reduced_tables = TABLES | {"sales": [sale(" A", 2)]}
    refresh(
        spark,
        write_feed_files(Path(feeds.path), **reduced_tables),
        warehouse,
        NO_RETRY_POLICY,
    )
    assert_same_rows(
        read_gold(spark, warehouse.gold_path), make_shop(**reduced_tables).gold
    )
    assert spark.table(f"{warehouse.table_prefix}sales").count() == 1


def test_silver_summary(spark, feeds, warehouse):
    load = rebuild_silver(spark, feeds, warehouse)
    assert_same_rows(
        summarize_silver(load.silver, load.raw_rows),
        [
            ("catalog", 2, 2, 2, None, None, 10),
            ("sales", 3, 2, 0, day(1), day(2), 20),
            ("trends", 1, 1, 0, day(1), day(1), 70),
            ("clicks", 2, 2, 1, day(1), day(2), None),
        ],
    )


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    feed_dir = tmp_path / CATALOG.file_name
    feed_dir.mkdir()
    file_contents = {
        "plain.csv": "Produit ID,Nom du produit,Catégorie,Prix\nA,Prix choc,X,1\n",
        "other [2].csv": (
            '\N{BYTE ORDER MARK}Prix,Extra,"Catégorie",Nom du produit,Produit ID\r\n'
            '2,?,Y,"b,\nb",B\r\n'
        ),
        "header only.csv": "Produit ID,Nom du produit,Catégorie,Prix",
        "empty.csv": "",
    }
    for name, text in file_contents.items():
        (feed_dir / name).write_bytes(text.encode())
    df = FeedFolder(str(tmp_path)).read(spark, CATALOG)
    assert_same_rows(df, [("A", "Prix choc", "X", "1"), ("B", "b,\nb", "Y", "2")])


@pytest.mark.parametrize(
    ("feed", "field"), [(SALES, "Quantité vendue"), (CLICKS, "Utilisateur")]
)
def test_missing_field_fails_before_any_table_is_written(
    spark, feeds, warehouse, feed, field
):
    file = Path(feeds.path_of(feed))
    file.write_bytes(file.read_bytes().replace(field.encode(), b"Renamed"))
    with pytest.raises(MissingFieldError, match=field):
        rebuild_silver(spark, feeds, warehouse)
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize("json_lines", [False, True])
def test_all_null_json_field_is_not_treated_as_missing(spark, tmp_path, json_lines):
    feeds = write_feed_files(tmp_path, trends=[trend(None, 1, 5)])
    if json_lines:
        file = Path(feeds.path_of(TRENDS))
        file.write_bytes(file.read_bytes().strip(b"[]"))
    df = replace(feeds, json_lines=json_lines).read(spark, TRENDS)
    assert collect_rows(df) == [("keyword", "5", "2024-01-01", None)]


def test_corrupt_file_is_reported_and_tables_are_unchanged(spark, feeds, warehouse):
    refresh(spark, feeds, warehouse, NO_RETRY_POLICY)
    published_files = list_parquet_files(warehouse.root)
    file = Path(feeds.path_of(SALES))
    header = file.read_bytes().splitlines()[0].decode()
    valid_line = "O,2024-01-01T12:00:00,A,1,10"
    unclosed_quote_line = valid_line.replace(",10", ',"10')
    for corrupt_lines in (
        [unclosed_quote_line, *[valid_line] * 97],
        [unclosed_quote_line, valid_line.replace("A", '"A"')],
        [valid_line.replace("A", '"A\n"'), unclosed_quote_line],
        [valid_line, valid_line[:25]],
        [f"{valid_line},surplus", valid_line],
    ):
        file.write_bytes("\n".join([header, valid_line, *corrupt_lines]).encode())
        with pytest.raises(CorruptFileError, match=SALES.file_name):
            refresh(spark, feeds, warehouse, NO_RETRY_POLICY)
    assert list_parquet_files(warehouse.root) == published_files


def test_valid_quoting_edge_cases_are_not_treated_as_corrupt(spark, tmp_path):
    names = ["ends in a break\n", "\nstarts with one", "a\nb,", 'a\n""\nb', '\n"', "\n"]
    feeds = write_feed_files(
        tmp_path, catalog=[product(name, name=name) for name in names]
    )
    with open(feeds.path_of(CATALOG), "a") as file:
        file.write('last,24" screen,X,1')
    actual_df = feeds.read(spark, CATALOG).select("product_name")
    assert_same_rows(actual_df, [(name,) for name in (*names, '24" screen')])


def test_each_json_file_is_checked_for_missing_fields_and_truncation(spark, feeds):
    feed_path = Path(feeds.path_of(CLICKS))
    content = feed_path.read_bytes()
    feed_path.unlink()
    feed_path.mkdir()
    (feed_path / "good.json").write_bytes(content)
    (feed_path / "bad.json").write_bytes(content.replace(b"prod_concerne", b"renamed"))
    with pytest.raises(MissingFieldError, match="bad.json lacks .*prod_concerne"):
        feeds.read(spark, CLICKS)
    (feed_path / "bad.json").write_bytes(content[:-9])
    with pytest.raises(CorruptFileError, match="bad.json"):
        feeds.read(spark, CLICKS)


def test_single_large_file_is_cleaned_in_parallel(spark, feeds, warehouse, monkeypatch):
    monkeypatch.setattr("shelfcast.sources.feed_files.ROWS_PER_PART", 10)
    write_feed_files(Path(feeds.path), sales=[sale("A", 1)] * 100)
    assert rebuild_silver(spark, feeds, warehouse).silver.sales.count() == 100
    assert len(list_parquet_files(warehouse.silver_path(SALES))) >= 4


@pytest.mark.parametrize(
    ("name", "split"),
    [("plain", True), (' say "hi", \\ é', True), ("two\nlines", False)],
)
def test_csv_without_multiline_records_is_parsed_in_parallel(
    spark, tmp_path, name, split
):
    rows = [(f"#{i}", name, None, "1") for i in range(400)]
    feeds = write_feed_files(tmp_path, catalog=rows)
    with session_option(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        parsed_df = feeds.read(spark, CATALOG)
    assert_same_rows(parsed_df, rows)
    assert (len(parsed_df.inputFiles()) > 1) == split


def test_bare_carriage_return_is_not_a_record_delimiter(spark, tmp_path):
    text = "Produit ID,Nom du produit,Catégorie,Prix\nA,a\rb,X,1\n"
    (tmp_path / CATALOG.file_name).write_bytes(text.encode())
    assert_same_rows(
        FeedFolder(str(tmp_path)).read(spark, CATALOG), [("A", "a\rb", "X", "1")]
    )


def test_missing_and_empty_feeds_abort_order_planning(spark, tmp_path, warehouse):
    feeds = write_feed_files(tmp_path, catalog=TABLES["catalog"], sales=TABLES["sales"])
    Path(feeds.path_of(TRENDS)).touch()
    with pytest.raises(
        MissingFeedError, match="clickstream.json, tendances_externes.json"
    ):
        plan_orders(spark, feeds, warehouse, NO_RETRY_POLICY)
    assert not Path(warehouse.root).exists()


def test_failed_refresh_preserves_previous_gold_and_rerun_recovers(
    spark, make_shop, feeds, warehouse, monkeypatch
):
    refresh(spark, feeds, warehouse, NO_RETRY_POLICY)
    original_gold_files = list_parquet_files(warehouse.gold_path)
    updated_tables = TABLES | {"sales": [*TABLES["sales"], sale("B", 3)]}

    write_feed_files(Path(feeds.path), **updated_tables)
    clicks_file = Path(feeds.path_of(CLICKS))
    clicks_file.write_bytes(clicks_file.read_bytes().replace(b"T12", b"T99"))
    with pytest.raises(Exception, match="Malformed click_time"):
        refresh(spark, feeds, warehouse, NO_RETRY_POLICY)
    assert spark.table(f"{warehouse.table_prefix}sales").count() == 3
    assert warehouse.read_silver(spark).clicks.count() == len(TABLES["clicks"])

    write_feed_files(Path(feeds.path), **updated_tables)
    with monkeypatch.context() as patch:
        invalid_amount = when(col("product_id") == "B", -col("amount"))
        patch.setitem(
            CLEANERS,
            SALES,
            lambda df: clean_sales(df).withColumn("amount", invalid_amount),
        )
        with pytest.raises(
            QualityGateError, match="2 null amounts, 1 non positive amounts"
        ):
            refresh(spark, feeds, warehouse, NO_RETRY_POLICY)
    assert list_parquet_files(warehouse.gold_path) == original_gold_files

    refresh(spark, feeds, warehouse, NO_RETRY_POLICY)
    assert_same_rows(
        read_gold(spark, warehouse.gold_path), make_shop(**updated_tables).gold
    )


def test_quality_gate_accepts_additional_rules(make_shop):
    sales_df = make_shop(sales=[sale("A", 1), sale("A", None)]).sales
    enforce_quality_gate(sales_df)
    with pytest.raises(QualityGateError, match="1 undated sales"):
        enforce_quality_gate(sales_df, {"undated_sales": isnull("sale_date")})


def test_stage_is_retried_twice_with_five_minute_delay(monkeypatch):
    delays = []
    monkeypatch.setattr(refresh_module.time, "sleep", delays.append)
    divisors = iter([0, 0, 1, 0, 0, 0, 1])
    assert RetryPolicy().run("divide", lambda: 1 / next(divisors)) == 1
    with pytest.raises(ZeroDivisionError):
        RetryPolicy().run("divide", lambda: 1 / next(divisors))
    assert delays == [300] * 4


def test_order_plan_sums_published_forecast(spark, feeds, warehouse, caplog):
    with caplog.at_level(logging.INFO, "shelfcast"):
        (order,) = plan_orders(spark, feeds, warehouse, NO_RETRY_POLICY).collect()
    forecast = spark.read.parquet(warehouse.forecast_path).collect()
    assert {row.forecast_date for row in forecast} == {
        day(day_num) for day_num in range(3, 10)
    }
    product_forecast = [
        row for row in forecast if row.product_id == order.product_id == " A"
    ]
    assert (
        order.predicted_units
        == sum(row.predicted_units for row in product_forecast)
        > 0
    )
    assert order.target_stock == sum(row.target_stock for row in product_forecast)
    for message in ("Gold has 3 rows", "on 3 rows, R squared", "14 forecast rows"):
        assert message in caplog.text


def test_forecasting_requires_published_gold_table(spark, warehouse):
    with pytest.raises(MissingTableError):
        publish_forecast(spark, warehouse)


def test_dashboard_builds_available_reports_and_flags_missing_tables(
    spark, make_shop, warehouse
):
    def build():
        return build_dashboard(spark, warehouse.gold_path, warehouse.forecast_path)

    dashboard = build()
    assert len(dashboard.suppressed) == 5
    assert all(report.isEmpty() for report in dashboard.reports.values())
    assert "Gold is missing" in dashboard.notice

    gold_df = make_shop(**TABLES).gold
    publish_gold(gold_df, warehouse.gold_path)
    dashboard = build()
    assert dashboard.suppressed == ("forecast_by_day", "order_matrix")
    assert "forecast is missing" in dashboard.notice

    replace_table(baseline_forecast(gold_df), warehouse.forecast_path)
    dashboard = build()
    assert (dashboard.suppressed, dashboard.notice) == ((), None)
    dashboard.publish(f"{warehouse.root}/reports")
    assert spark.read.parquet(f"{warehouse.root}/reports/order_matrix").count() == 1


def test_dashboard_category_filter_preserves_overall_total(spark, make_shop, warehouse):
    publish_gold(make_shop(**TABLES).gold, warehouse.gold_path)
    rows = [
        (day(n), c, "n", c, 1.0, units, 9)
        for n in (2, 1)
        for c, units in [("Y", 5), ("X", 2)]
    ]
    replace_table(make_dataframe(spark, rows, FORECAST_SCHEMA), warehouse.forecast_path)
    dashboard = build_dashboard(
        spark, warehouse.gold_path, warehouse.forecast_path, "X"
    )
    expected = [
        (None, day(1), 7),
        (None, day(2), 7),
        ("X", day(1), 2),
        ("X", day(2), 2),
    ]
    assert collect_rows(dashboard.reports["forecast_by_day"]) == expected
    assert [row.category for row in dashboard.reports["order_matrix"].collect()] == [
        "X"
    ]


def get_compression_codecs(df):
    footers = (
        pq.read_metadata(file.removeprefix("file://")) for file in df.inputFiles()
    )
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_tables_use_zstd_compression_unless_session_overrides_codec(spark, tmp_path):
    assert get_compression_codecs(replace_table(spark.range(9), str(tmp_path))) == {
        "ZSTD"
    }
    with session_option(spark, "spark.sql.parquet.compression.codec", "snappy"):
        assert get_compression_codecs(replace_table(spark.range(9), str(tmp_path))) == {
            "SNAPPY"
        }


def test_parsed_feeds_use_zstd_compression(spark, feeds, warehouse, monkeypatch):
    codecs, original_read = set(), FeedFolder.read

    def spy_read(*args):
        parsed_df = original_read(*args)
        codecs.update(get_compression_codecs(parsed_df))
        return parsed_df

    monkeypatch.setattr(FeedFolder, "read", spy_read)
    rebuild_silver(spark, feeds, warehouse)
    assert codecs == {"ZSTD"}


def test_json_field_validation_does_not_rescan_data_columns(spark, feeds, monkeypatch):
    plans, dataframe_cls = [], type(spark.range(0))
    original_collect = dataframe_cls.collect

    def spy_collect(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    assert feeds.read(spark, CLICKS).columns == list(CLICKS.fields)
    (plan,) = plans
    assert not any(column in plan for column in CLICKS.fields)
