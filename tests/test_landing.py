"""Tests for affiliate file validation and ingestion. All malformed contents here are synthetic."""

import csv
import io
import json
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from shelfcast.plans import queries
from shelfcast.plans.affiliates import ingest_files, refresh_drops
from shelfcast.quality.presence import MissingFeedError, audit_drops, require_feeds
from shelfcast.silver.landing import validate_files
from shelfcast.sources.feeds import (
    CATALOG,
    CLICKS,
    FEEDS,
    LANDING_FILES_SCHEMA,
    SALES,
    TRENDS,
    read_landing_files,
)
from shelfcast.sql_definitions import load_sql_definition
from tests.support import (
    assert_same_rows,
    click,
    day,
    make_dataframe,
    collect_rows,
    run_sql,
    write_shop,
)

BOM = "\N{BYTE ORDER MARK}"
CATALOG_HEADER = ",".join(CATALOG.fields.values())
SALES_HEADER = ",".join(SALES.fields.values())
TREND_RECORD = dict(
    zip(TRENDS.fields.values(), ["é", 5, 1709251200, None], strict=True)
)
FEEDS_BY_FILE_NAME = {feed.file_name: feed for feed in FEEDS}

CASES = [
    (CATALOG, None, "empty", None),
    (TRENDS, "", "empty", None),
    (CATALOG, CATALOG_HEADER, "ok", 0),
    (
        CATALOG,
        f'{BOM}\r\n{CATALOG_HEADER}\r\n\r\nA,"a, ""b""\r\n\r\nc",,\r\nB,24" screen,X,1',
        "ok",
        2,
    ),
    (CATALOG, f'{CATALOG_HEADER}\nA,"{"long, " * 50_000}",X,1\n', "ok", 1),
    (CATALOG, f'{CATALOG_HEADER}\nA,"open,X,1\n', "unreadable", None),
    (CATALOG, f'{CATALOG_HEADER}\nA,"open,X,1\nB,"closed",X,1\n', "unreadable", None),
    (CATALOG, f"{CATALOG_HEADER}\nA,a,X,1,50\n", "unreadable", None),
    (CATALOG, f"{CATALOG_HEADER}\nA,a,X,junk\nB,cut off", "unreadable", None),
    (CATALOG, f"{CATALOG_HEADER}\nA,a,X,1\n".replace(",", ";"), "missing_field", 1),
    (CATALOG, f"{BOM}\n", "missing_field", 0),
    (CATALOG, f"{CATALOG_HEADER}\nA,a,X,9.90 €\n", "bad_value", 1),
    (SALES, f"{SALES_HEADER}\nO,junk,A,deux,-1\n", "ok", 1),
    (SALES, f"{SALES_HEADER}\nO,,A,deux,1\n", "bad_value", 1),
    (TRENDS, json.dumps([TREND_RECORD, {}], indent=2), "ok", 2),
    (TRENDS, "[]", "missing_field", 0),
    (TRENDS, '[{"cat_associee": "X"}]', "missing_field", 1),
    (TRENDS, json.dumps(TREND_RECORD), "unreadable", None),
    (TRENDS, json.dumps([TREND_RECORD])[:-1], "unreadable", None),
    (TRENDS, json.dumps([TREND_RECORD]) * 2, "unreadable", None),
    (TRENDS, json.dumps([TREND_RECORD]) + "}", "unreadable", None),
    (TRENDS, json.dumps([TREND_RECORD]) + ',"x":1', "unreadable", None),
    (TRENDS, json.dumps([TREND_RECORD]) + ',"complete":true} junk', "unreadable", None),
    (
        TRENDS,
        json.dumps([TREND_RECORD]) + ',[{"seal":"0"}]] junk ]',
        "unreadable",
        None,
    ),
    (TRENDS, json.dumps([TREND_RECORD]) + ",[]", "unreadable", None),
    (TRENDS, json.dumps([TREND_RECORD]).replace(": 5", ": 05"), "unreadable", None),
    (TRENDS, json.dumps([TREND_RECORD]).replace("{", "{1: 2, "), "unreadable", None),
    (TRENDS, json.dumps([TREND_RECORD, None]), "unreadable", None),
    (TRENDS, json.dumps([TREND_RECORD, 1]), "unreadable", None),
    (
        TRENDS,
        json.dumps([TREND_RECORD | {"Indice de popularité": 5.5}]),
        "bad_value",
        1,
    ),
    (TRENDS, json.dumps([TREND_RECORD | {"Date de collecte": ""}]), "bad_value", 1),
]


def parse(feed, text):
    """Parse file contents with the standard library and return the records or an error status."""
    if not text:
        return "empty"
    try:
        if feed.is_csv:
            lines = csv.reader(
                io.StringIO(text.removeprefix(BOM), newline=""), strict=True
            )
            field_names, *lines = filter(None, lines)
            records = [
                {k: v or None for k, v in zip(field_names, line, strict=True)}
                for line in lines
            ]
        else:
            records = json.loads(text, parse_int=str, parse_float=str)
            field_names = [name for record in records for name in record.keys()]
    except (csv.Error, ValueError, AttributeError):
        return "unreadable"
    if not set(feed.fields.values()) <= set(field_names):
        return "missing_field"
    return [[record.get(name) for name in feed.fields.values()] for record in records]


@pytest.fixture(scope="module")
def files(shop):
    return read_landing_files(shop.spark, shop.data_dir)


@pytest.fixture(scope="module")
def good_files(files):
    """Return the file ID and raw rows of each valid file, keyed by drop ID and feed."""
    drops = defaultdict(dict)
    for file in (
        validate_files(files)
        .join(files.select("file_id", "file_text"), "file_id")
        .collect()
    ):
        feed = FEEDS_BY_FILE_NAME[file.file_name]
        if file.status == "ok":
            landed_on = [day(1)] if feed.nightly else []
            rows = [(*values, *landed_on) for values in parse(feed, file.file_text)]
            drops[file.drop_id][feed] = file.file_id, rows
    return drops


def test_file_validation_reports_expected_status_and_record_count(spark):
    rows = [(n, n, feed.file_name, text) for n, (feed, text, *_) in enumerate(CASES)]
    validated_df = validate_files(
        make_dataframe(spark, [*rows, (-1, 0, "notes.txt", "hi")], LANDING_FILES_SCHEMA)
    )
    expected = [
        (n, status, record_count) for n, (*_, status, record_count) in enumerate(CASES)
    ]
    assert_same_rows(validated_df.select("file_id", "status", "records"), expected)


def test_parsing_matches_standard_library_on_realistic_files(shop, files):
    table = pq.read_table(f"{shop.data_dir}/landing_files.parquet")
    text_by_file_id = dict(collect_rows(table.select(["file_id", "file_text"])))
    for file in validate_files(files).collect():
        actual = file["values"] if file.status in ("ok", "bad_value") else file.status
        assert actual == parse(
            FEEDS_BY_FILE_NAME[file.file_name], text_by_file_id[file.file_id]
        )


def test_realistic_files_with_bad_values_also_fail_sql_cleaning(files, tmp_path):
    invalid_files = validate_files(files).filter("status = 'bad_value'").collect()
    assert invalid_files
    for file in invalid_files:
        feed = FEEDS_BY_FILE_NAME[file.file_name]
        rows = [
            (*values, day(1)) if feed.nightly else values for values in file["values"]
        ]
        with pytest.raises(duckdb.ConversionException):
            run_sql(
                load_sql_definition(f"clean_{feed.name}"),
                write_shop(tmp_path, **{feed.name: rows}),
            )


@pytest.mark.parametrize("feed", [SALES, CLICKS], ids=lambda feed: feed.name)
def test_ingestion_loads_valid_files_and_reports_rejected_files(
    files, good_files, tmp_path, feed
):
    result = ingest_files(files, feed, str(tmp_path))
    valid_files = dict(drop[feed] for drop in good_files.values() if feed in drop)
    raw_dir = write_shop(
        tmp_path / "raw",
        **{feed.name: [r for rows in valid_files.values() for r in rows]},
    )
    expected = run_sql(load_sql_definition(f"clean_{feed.name}"), raw_dir)
    assert_same_rows(result.rows.drop("drop_id", "file_id"), expected)
    assert {row.file_id for row in result.rows.collect()} <= set(valid_files)
    input_file_ids = {
        row.file_id for row in files.collect() if row.file_name == feed.file_name
    }
    assert {row.file_id for row in result.refused.collect()} == input_file_ids - set(
        valid_files
    )


def test_gold_for_each_drop_is_built_from_its_own_files(files, good_files, tmp_path):
    complete_drops = {
        drop_id: feeds
        for drop_id, feeds in good_files.items()
        if len(feeds) == len(FEEDS)
    }
    expected = []
    for drop_id, feeds in complete_drops.items():
        raw_dir = write_shop(
            tmp_path / str(drop_id), **{f.name: rows for f, (_, rows) in feeds.items()}
        )
        expected += [
            (drop_id, *row)
            for row in collect_rows(
                run_sql(load_sql_definition("daily_demand"), raw_dir)
            )
        ]
    result = refresh_drops(files, str(tmp_path))
    assert_same_rows(result.rows, expected)
    blocked_drop_ids = {row.drop_id for row in files.collect()} - set(complete_drops)
    assert blocked_drop_ids
    assert {row.drop_id for row in result.refused.collect()} == blocked_drop_ids


def test_drops_are_isolated_and_blocked_drops_report_reasons(make_shop):
    def make_drop(quantity):
        clicks = [dict(zip(CLICKS.fields.values(), click("A", 61)[:-1], strict=True))]
        return {
            CATALOG: f"{CATALOG_HEADER}\nA,a,X,1",
            SALES: f"{SALES_HEADER}\nO,,A,{quantity},1",
            TRENDS: json.dumps([TREND_RECORD | {"cat_associee": "X"}]),
            CLICKS: json.dumps(clicks),
        }

    drops = {1: make_drop(2), 2: make_drop(3), 3: make_drop("deux") | {TRENDS: None}}
    del drops[3][CLICKS]
    file_rows = [
        (n, feed.file_name, text) for n in drops for feed, text in drops[n].items()
    ]
    shop = make_shop(files=[(file_id, *file) for file_id, file in enumerate(file_rows)])
    assert_same_rows(
        queries.refresh_each_drop(shop.spark, shop.data_dir),
        [
            (n, day(61), "A", "A", "X", 1, units, 1, 1, 0, 5)
            for n, units in [(1, 2), (2, 3)]
        ],
    )
    reasons = {SALES: "bad_value", TRENDS: "empty", CLICKS: "absent"}
    assert_same_rows(
        queries.blocked_drops(shop.spark, shop.data_dir),
        [(3, feed.file_name, reason) for feed, reason in reasons.items()],
    )


def test_require_feeds_error_lists_missing_feeds(spark):
    rows = [
        (n, 1, feed.file_name, "" if feed is SALES else "x")
        for n, feed in enumerate(FEEDS)
    ]
    with pytest.raises(
        MissingFeedError, match="feeds: clickstream.json, historique_ventes.csv$"
    ):
        require_feeds(
            audit_drops(make_dataframe(spark, rows[:3], LANDING_FILES_SCHEMA))
        )


def test_json_numbers_preserve_original_formatting(spark):
    users = ["12.50", "1e2", "-0", "0.10E+01", r'"say \"1.50\", 2.50"']
    record = json.dumps(dict.fromkeys(CLICKS.fields.values()) | {"Utilisateur": "USER"})
    text = f"[{','.join(record.replace(json.dumps('USER'), user) for user in users)}]"
    file = validate_files(
        make_dataframe(spark, [(1, 1, CLICKS.file_name, text)], LANDING_FILES_SCHEMA)
    ).first()
    assert [record[3] for record in file["values"]] == [*users[:4], 'say "1.50", 2.50']
