"""Helpers for building test data and comparing results."""

import csv
import io
import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.functions.measures import CART_ACTION, VIEW_ACTION
from shelfcast.sources.feed_files import FeedFolder
from shelfcast.sources.feeds import (
    CATALOG_UPDATES_SCHEMA,
    FEEDS,
    LANDING_FILES_SCHEMA,
    STOCK_LEVELS_SCHEMA,
    SUPPLIER_ORDERS_SCHEMA,
)

VIEW, CART = VIEW_ACTION, CART_ACTION

# Maps each write_shop keyword argument to its table name and schema.
TABLES = {feed.name: (feed.table, feed.schema) for feed in FEEDS} | {
    "updates": ("catalog_updates", CATALOG_UPDATES_SCHEMA),
    "files": ("landing_files", LANDING_FILES_SCHEMA),
    "stock": ("stock_levels", STOCK_LEVELS_SCHEMA),
    "purchases": ("supplier_orders", SUPPLIER_ORDERS_SCHEMA),
}

Rows = DataFrame | pa.Table | Iterable[Sequence]


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(day_number: int) -> date:
    """Convert a day number to a date, where day 1 is Monday 2024-01-01."""
    return date(2023, 12, 31) + timedelta(day_number)


def product(product_id, category="Garden", price="10", name="Spade") -> tuple:
    return product_id, name, category, price


def sale(
    product_id,
    day_number,
    quantity=1,
    amount="10",
    *,
    at="12:00:00",
    order="O",
    landed=None,
) -> tuple:
    """Build a raw sales row, undated if ``day_number`` is None. It lands on time by default."""
    quantity = None if quantity is None else str(quantity)
    return (
        order,
        _format_timestamp(day_number, at),
        product_id,
        quantity,
        amount,
        _resolve_landing_date(day_number, landed),
    )


def click(
    product_id,
    day_number,
    action=VIEW,
    *,
    at="12:00:00",
    session="S",
    user="U",
    landed=None,
) -> tuple:
    return (
        session,
        _format_timestamp(day_number, at),
        action,
        user,
        product_id,
        _resolve_landing_date(day_number, landed),
    )


def trend(category, day_number, popularity, *, landed=None) -> tuple:
    popularity = None if popularity is None else str(popularity)
    return (
        "keyword",
        popularity,
        day(day_number).isoformat(),
        category,
        _resolve_landing_date(day_number, landed),
    )


def stock_reports(*reports: tuple) -> list[tuple]:
    """Build stock rows in arrival order from (product_id, day_number, units[, warehouse]) tuples."""
    return [
        (
            report_id,
            product_id,
            (*warehouse, 1)[0],
            day(day_number),
            units,
            day(day_number + 1),
        )
        for report_id, (product_id, day_number, units, *warehouse) in enumerate(reports)
    ]


def purchase(
    purchase_id,
    product_id,
    day_number,
    lead_days,
    units,
    *receipts,
    supplier=1,
    cancelled=None,
) -> tuple:
    """Build a supplier order row. Each receipt is a (day_number, units) tuple."""
    receipt_records = [
        {"received_on": None if n is None else day(n), "units": qty}
        for n, qty in receipts
    ]
    return (
        purchase_id,
        supplier,
        product_id,
        1,
        day(day_number),
        lead_days,
        units,
        cancelled,
        receipt_records,
    )


def _format_timestamp(day_number: int | None, at: str) -> str | None:
    return None if day_number is None else f"{day(day_number)}T{at}"


def _resolve_landing_date(day_number: int | None, landed: int | None) -> date:
    return day(landed if landed is not None else (day_number or 1) + 1)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_shop(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all raw tables to a folder and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    assert set(tables) <= set(TABLES)
    for table_key, (name, schema) in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(table_key, ()), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_feed_files(folder: Path, **tables: Iterable[Sequence]) -> FeedFolder:
    """Write the raw rows of each given feed to a single CSV or JSON file."""
    folder.mkdir(parents=True, exist_ok=True)
    for feed in (feed for feed in FEEDS if feed.name in tables):
        field_names = list(feed.fields.values())
        rows = [row[: len(field_names)] for row in tables[feed.name]]
        with open(folder / feed.file_name, "w", encoding="utf-8", newline="") as file:
            if feed.is_csv:
                csv.writer(file).writerows([field_names, *rows])
            else:
                records = [dict(zip(field_names, row, strict=True)) for row in rows]
                json.dump(records, file, ensure_ascii=False)
    return FeedFolder(str(folder))


def list_parquet_files(folder: Path | str) -> set[Path]:
    """List a folder's Parquet files recursively. File names change on every rewrite."""
    files = set(Path(folder).rglob("*.parquet"))
    assert files
    return files


def count_parquet_rows(files: Iterable[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def run_sql(
    statement: str, data_dir: str, filters: Mapping[str, str] | None = None
) -> pa.Table:
    """Run SQL in DuckDB against the raw tables in ``data_dir``, with optional per-table filters."""
    with duckdb.connect() as connection:
        for name, _ in TABLES.values():
            relation = connection.read_parquet(f"{data_dir}/{name}.parquet")
            relation.filter((filters or {}).get(name, "true")).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: Rows) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    left, right = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(left)} and {len(right)} rows)"
    assert len(left) == len(
        right
    ), f"surplus {left[len(right) :]}, missing {right[len(left) :]}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> list[tuple]:
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]
