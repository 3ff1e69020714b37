import pytest

from shelfcast.cli import main
from shelfcast.gold.storage import read_gold
from shelfcast.sources.feeds import CLICKS
from shelfcast.streaming.clicks import HourlyTraffic
from tests.support import (
    click,
    make_dataframe,
    product,
    sale,
    stock_reports,
    trend,
    write_feed_files,
)

TABLES = {
    "catalog": [product("A"), product("NEW")],
    "sales": [sale("A", 1), sale("A", 2)],
    "trends": [trend("Garden", 1, 70)],
    "clicks": [click("A", 1)],
}


@pytest.fixture
def run(spark, warehouse):
    warehouse_args = [
        "--warehouse",
        warehouse.root,
        "--table-prefix",
        warehouse.table_prefix,
    ]
    return lambda *args: main([*map(str, args), *warehouse_args])


def units(spark, warehouse):
    return [
        row.units_sold
        for row in sorted(read_gold(spark, warehouse.gold_path).collect())
    ]


def test_pipeline_commands_end_to_end(spark, run, warehouse, tmp_path, capsys):
    feeds_dir = tmp_path / "feeds"
    write_feed_files(feeds_dir, **TABLES)
    run("refresh", "--feeds", feeds_dir, "--retries", 0)
    run("forecast")
    run("dashboard", "--category", "Garden")
    assert "Code Article" in capsys.readouterr().out
    run("score", "--output", tmp_path / "scores")
    assert spark.read.parquet(f"{tmp_path}/scores").count() == 2

    make_dataframe(spark, [click("NEW", 3)], CLICKS.schema).write.parquet(
        f"{tmp_path}/clicks"
    )
    run(
        "nowcast",
        "2024-01-03",
        "2024-01-03",
        "--inbox",
        tmp_path,
        "--folder",
        tmp_path / "live",
    )
    assert spark.read.parquet(f"{tmp_path}/live/estimates").first().expected_units == 1

    # Dummy key for testing only.
    (tmp_path / "key").write_text("made-up key\n")
    run("pseudonymize", "--secret-file", tmp_path / "key")
    assert "user_token" in capsys.readouterr().out

    write_feed_files(feeds_dir, sales=TABLES["sales"] * 2)
    run("load-silver", "--feeds", feeds_dir)
    run("backfill", "2024-01-02", "2024-01-02")
    assert units(spark, warehouse) == [1, 2]


def test_merge_applies_each_delivery_once(spark, run, warehouse, tmp_path):
    feeds = write_feed_files(tmp_path / "feeds", **TABLES)
    for delivery_id in ("first", "second", "second"):
        run("merge", delivery_id, "--feeds", feeds.path)
    # The second delivery also repeats day 1's trend record, which duplicates that day's gold row.
    assert units(spark, warehouse) == [2, 2, 2]


def test_best_plan_selects_method_and_replenish_subtracts_stock(
    spark, run, make_shop, tmp_path, capsys
):
    run("load-silver", "--feeds", write_feed_files(tmp_path / "feeds", **TABLES).path)
    run("best-plan")
    assert "baseline" in capsys.readouterr().out
    data_dir = make_shop(stock=stock_reports(("A", 1, 3))).data_dir
    run("replenish", "--data", data_dir, "--output", tmp_path / "net")
    assert [tuple(row) for row in spark.read.parquet(f"{tmp_path}/net").collect()] == [
        ("A", 4, 3, 0, 1)
    ]


def test_affiliates_command_reports_missing_feeds(make_shop, tmp_path, capsys):
    shop = make_shop(files=[(1, 7, "notes.txt", "hello")])
    main(["affiliates", "--data", shop.data_dir, "--folder", str(tmp_path)])
    assert capsys.readouterr().out.count("absent") == 4


def test_query_and_stream_commands(spark, make_shop, tmp_path, capsys):
    shop = make_shop(**TABLES)
    main(["query", "kpi_summary", "--data", shop.data_dir])
    assert "20.00 €" in capsys.readouterr().out
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(
            [
                "query",
                "clean_catalog",
                "--data",
                shop.data_dir,
                "--output",
                shop.data_dir,
            ]
        )

    make_dataframe(spark, TABLES["clicks"], CLICKS.schema).write.parquet(
        f"{tmp_path}/clicks"
    )
    command = [
        "stream",
        "hourly-traffic",
        "--inbox",
        str(tmp_path),
        "--folder",
        f"{tmp_path}/job",
    ]
    with pytest.raises(SystemExit, match="--data"):
        main(command)
    main([*command, "--data", shop.data_dir])
    assert (
        HourlyTraffic(spark, f"{tmp_path}/job", shop.catalog).read().first().views == 1
    )
