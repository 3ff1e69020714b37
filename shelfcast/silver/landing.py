"""Validation and ingestion of file drops from affiliate shops.

A drop is one shop's directory of feed files. There are many small drops, so they are stored in
one table with a row per file and processed by a single job. Invalid files are flagged with a
status and never fail the job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    forall,
    get,
    lit,
    map_keys,
    size,
    transform,
    when,
)

from shelfcast.silver.cleaning import (
    CLEANERS,
    SilverTables,
    clean_feeds,
    fails_cleaning,
)
from shelfcast.sources.feeds import FEEDS, Feed
from shelfcast.sources.file_text import (
    parse_csv_lines,
    parse_json_objects,
    strip_byte_order_mark,
)
from shelfcast.sources.scratch import materialize

STATUS_OK = "ok"

_FILE_NAMES = [feed.file_name for feed in FEEDS]


def validate_files(files: DataFrame) -> DataFrame:
    """Parse and validate every file whose name matches a feed, in one pass with no shuffle.

    ``status`` is the first match among ``empty``, ``unreadable``, ``missing_field``,
    ``bad_value`` and ``ok``. ``records`` is a readable file's record count, and ``values``
    holds each record as an array of strings in the feed's field order.
    """
    text = strip_byte_order_mark(col("file_text"))
    is_csv = col("file_name").isin([feed.file_name for feed in FEEDS if feed.is_csv])
    required_fields = coalesce(
        *(when(_is_file_of(f), lit(list(f.fields.values()))) for f in FEEDS)
    )
    tokenized_files = files.filter(col("file_name").isin(_FILE_NAMES)).withColumns(
        {
            "wanted": required_fields,
            "lines": when(is_csv, parse_csv_lines(text)),
            "objects": when(~is_csv, parse_json_objects(text)),
        }
    )
    parsed_files = tokenized_files.withColumns(
        {
            "names": when(is_csv, _csv_header()).otherwise(_json_keys()),
            "values": when(is_csv, _csv_values()).otherwise(_json_values()),
        }
    )
    is_empty = col("file_text").isNull() | (col("file_text") == "")
    status = (
        when(is_empty, "empty")
        .when(col("values").isNull(), "unreadable")
        .when(size(array_except("wanted", "names")) > 0, "missing_field")
        .when(exists("values", _has_bad_value), "bad_value")
        .otherwise(STATUS_OK)
    )
    return parsed_files.select(
        "file_id",
        "drop_id",
        "file_name",
        status.alias("status"),
        when(~is_empty, array_size("values")).cast("long").alias("records"),
        "values",
    )


def _is_file_of(feed: Feed) -> Column:
    return col("file_name") == feed.file_name


def _csv_header() -> Column:
    return coalesce(get("lines", 0), array())


def _csv_values() -> Column:
    header = _csv_header()

    def select_required_fields(cells: Column) -> Column:
        return transform(
            "wanted",
            lambda name: get(cells, array_position(header, name).cast("int") - 1),
        )

    field_counts_match = forall("lines", lambda cells: size(cells) == size(header))
    return when(
        field_counts_match,
        transform(F.slice("lines", 2, size("lines")), select_required_fields),
    )


def _json_keys() -> Column:
    return flatten(transform("objects", map_keys))


def _json_values() -> Column:
    return transform(
        "objects", lambda record: transform("wanted", lambda name: record[name])
    )


def _has_bad_value(record: Column) -> Column:
    def is_invalid_for_feed(feed: Feed) -> Column:
        columns = list(feed.fields)
        return _is_file_of(feed) & fails_cleaning(
            feed, lambda c: get(record, columns.index(c))
        )

    return reduce(or_, map(is_invalid_for_feed, FEEDS))


@dataclass(frozen=True)
class ValidatedFiles:
    """The result of :func:`validate_files`, materialized to avoid parsing files twice."""

    files: DataFrame

    @classmethod
    def of(cls, files: DataFrame) -> ValidatedFiles:
        """Validate the files and materialize the result."""
        return cls(materialize(validate_files(files), partition_by="file_name"))

    def rejected(self) -> DataFrame:
        """Return the files that failed validation, each with its ``reason``."""
        return self.files.filter(col("status") != STATUS_OK).select(
            "drop_id", "file_id", "file_name", col("status").alias("reason")
        )

    def blocked_drops(self, drops: DataFrame) -> DataFrame:
        """Return the rejected or ``absent`` feed files for each ``drop_id`` in ``drops``."""
        drop_ids = drops.select("drop_id").distinct()
        return (
            drop_ids.withColumn("file_name", explode(lit(_FILE_NAMES)))
            .join(self.files, ["drop_id", "file_name"], "left")
            .select(
                "drop_id",
                "file_name",
                coalesce("status", lit("absent")).alias("reason"),
            )
            .filter(col("reason") != STATUS_OK)
        )

    def load(self, feed: Feed) -> DataFrame:
        """Return cleaned rows from a feed's valid files, with ``drop_id`` and ``file_id`` first."""
        cleaned = CLEANERS[feed](self._raw(feed))
        return cleaned.select(
            "drop_id", "file_id", *cleaned.drop("drop_id", "file_id").columns
        )

    def silver_without(self, blocked_drops: DataFrame) -> SilverTables:
        """Build the Silver tables from all drops except those in ``blocked_drops``."""
        return clean_feeds(
            ValidatedFiles(self.files.join(blocked_drops, "drop_id", "left_anti"))._raw
        )

    def _raw(self, feed: Feed) -> DataFrame:
        records = self.files.filter(
            _is_file_of(feed) & (col("status") == STATUS_OK)
        ).select("drop_id", "file_id", explode("values").alias("record"))
        fields = (
            col("record")[i].alias(column) for i, column in enumerate(feed.fields)
        )
        return records.select(*fields, "drop_id", "file_id")
