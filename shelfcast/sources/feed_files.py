"""Readers for feeds delivered as CSV or JSON files.

A feed's file name refers to either a single file or a folder of files. Fields are resolved by
name, so field order and extra fields are ignored. CSV files with one record per line are
splittable across tasks; multiline CSV files and JSON arrays are not. Each file is parsed once
into a scratch table, so corrupt input is detected before any table is modified and downstream
processing runs in parallel.
"""

import csv
import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    coalesce,
    col,
    collect_list,
    every,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from shelfcast.sources import folders
from shelfcast.sources.feeds import FEEDS, Feed
from shelfcast.sources.file_text import ends_inside_quotes, strip_byte_order_mark
from shelfcast.sources.scratch import Scratch
from shelfcast.sources.tables import create_empty_dataframe

# Maximum number of parsed rows per part file. Each file can be read by a separate task.
ROWS_PER_PART = 500_000

_GLOB_CHARACTER = re.compile(r"[\\{}\[\]*?]")
_QUOTED_CELL = r'(?<![^,])"(?:[^"]++|"")*+"'
_READ_ERROR_PATTERN = re.compile(r"Encountered error while reading file (\S+?)\.?\s")


class CorruptFileError(ValueError):
    """Raised when a feed file cannot be loaded. The message includes the file path."""


class MissingFieldError(CorruptFileError):
    """Raised when a feed file is missing a required field."""


@dataclass(frozen=True)
class FeedFolder:
    """A landing folder for the four feeds.

    Attributes:
        json_lines: Whether JSON files contain one object per line instead of a single array.
    """

    path: str
    json_lines: bool = False

    def sizes(self, spark: SparkSession) -> DataFrame:
        """Return the feed ``file_name`` and ``size_bytes`` for each file without reading it."""
        listing_dfs = [
            spark.read.format("binaryFile")
            .load(self.path_of(feed))
            .select(lit(feed.file_name), "length")
            for feed in FEEDS
            if folders.exists(spark, self.path_of(feed))
        ]
        empty_df = create_empty_dataframe(spark, "file_name string, size_bytes bigint")
        return reduce(DataFrame.union, listing_dfs, empty_df)

    def read(
        self, spark: SparkSession, feed: Feed, scratch: Scratch | None = None
    ) -> DataFrame:
        """Validate all files of a feed and return its raw rows as string columns.

        Args:
            scratch: Storage for the parsed rows. By default, they are retained until the
                application exits.

        Raises:
            MissingFieldError: A field is missing from a CSV header or from every object in a
                JSON file.
            CorruptFileError: A file is truncated, or contains an unclosed quote or a record with
                the wrong number of fields.
        """
        path = self.path_of(feed)
        scratch = scratch or Scratch()
        if feed.is_csv:
            return _materialize_parsed_rows(_read_csv(spark, path, feed), scratch)
        df = _materialize_parsed_rows(
            _read_json(spark, path, feed, self.json_lines, StringType()), scratch
        )
        _require_json_fields(df, path, feed, self.json_lines)
        return df.select(*feed.fields)

    def path_of(self, feed: Feed) -> str:
        """Return the path to the feed's file or folder."""
        return f"{self.path}/{feed.file_name}"


def _build_schema(names: list[str], data_type: DataType = StringType()) -> StructType:
    return StructType([StructField(name, data_type) for name in names])


def _location() -> Column:
    return col("_metadata.file_path").alias("location")


def _materialize_parsed_rows(df: DataFrame, scratch: Scratch) -> DataFrame:
    try:
        return scratch.store(df, rows_per_file=ROWS_PER_PART)
    except Py4JJavaError as error:
        if "MALFORMED_RECORD" in str(error) or "TextParsingException" in str(error):
            raise CorruptFileError(
                f"{_READ_ERROR_PATTERN.search(str(error))[1]} is malformed"
            ) from error
        raise


def _read_csv(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read CSV files grouped by header, because Spark binds CSV columns by position."""
    fields, group_dfs = list(feed.fields.values()), []
    for (header, splittable), files in _group_files_by_layout(
        spark, path, feed
    ).items():
        header_names = next(csv.reader([header]))
        missing_fields = [field for field in fields if field not in header_names]
        if missing_fields:
            raise MissingFieldError(f"{files[0]} lacks the fields {missing_fields}")
        fields_by_index = {header_names.index(field): field for field in fields}
        schema = _build_schema(
            [fields_by_index.get(i, f"extra_{i}") for i in range(len(header_names))]
        )
        escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", file) for file in files]
        # Disable column pruning so the parser validates each record's field count.
        df = spark.read.option("columnPruning", False).csv(
            escaped_paths,
            schema,
            header=True,
            multiLine=not splittable,
            escape='"',
            mode="FAILFAST",
            unescapedQuoteHandling="RAISE_ERROR",
        )
        group_dfs.append(df.select(*fields).toDF(*feed.fields))
    return reduce(
        DataFrame.union, group_dfs, create_empty_dataframe(spark, feed.text_schema)
    )


def _group_files_by_layout(
    spark: SparkSession, path: str, feed: Feed
) -> dict[tuple[str, bool], list[str]]:
    """Validate quoting in the non-empty files at a path and group by header and ``splittable``.

    Collects one row per file to the driver, no more than the file listing Spark already holds.
    """
    files_df = spark.read.format("binaryFile").load(path).select(_location(), "path")
    paths_by_layout: dict[tuple[str, bool], list[str]] = {}
    for file in files_df.join(
        _inspect_csv(spark, path, feed), "location", "left"
    ).collect():
        if file.left_open:
            raise CorruptFileError(
                f"{file.path} has a quoted cell that is not closed properly"
            )
        paths_by_layout.setdefault(
            (file.header or "", bool(file.splittable)), []
        ).append(file.path)
    return paths_by_layout


def _inspect_csv(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Scan files in parallel for their ``header`` and any unclosed quote (``left_open``).

    The CSV parser silently treats everything after an unclosed quote as one cell. Most lines
    containing a quote have only one possible end state, inside or outside a quoted cell; a few
    toggle their start state. A file's final state is determined by the last line with a fixed end
    state and the number of toggles after it.

    A file is ``splittable`` if all non-empty lines are complete records with the same field count.
    """
    line = col("line")
    position = col("place")
    end_state = col("ending")
    is_header_candidate = (position["block"] == 0) & reduce(
        or_, map(line.contains, feed.fields.values())
    )
    block_start = col("_metadata.file_block_start").alias("block")
    lines_df = spark.read.text(path).select(
        _location(),
        strip_byte_order_mark(col("value")).alias("line"),
        struct(block_start, monotonically_increasing_id()).alias("place"),
    )
    possible_end_states = array(
        *(ends_inside_quotes(line, starts_inside) for starts_inside in (False, True))
    )
    lines_df = lines_df.withColumn(
        "ending", when(line.contains('"'), possible_end_states)
    )
    toggles_state = end_state[0] & ~end_state[1]
    sets_state = coalesce(end_state[0] == end_state[1], end_state.isNotNull())
    in_quotes = coalesce(end_state[0], end_state[1], lit(True)).alias("inside")
    unquoted_text = when(
        line.contains('"'), regexp_replace(line, _QUOTED_CELL, "")
    ).otherwise(line)
    comma_count = regexp_count(unquoted_text, lit(","))
    lines_df = lines_df.withColumn("commas", when(line != "", comma_count))
    is_complete_record = end_state.isNull() | end_state[0].eqNullSafe(False)
    files_df = lines_df.groupBy("location").agg(
        (every(is_complete_record) & (F.min("commas") == F.max("commas"))).alias(
            "splittable"
        ),
        F.min(when(is_header_candidate, struct(position, line)))["line"].alias(
            "header"
        ),
        F.max(when(sets_state, struct(position, in_quotes))).alias("last"),
        collect_list(when(toggles_state, position)).alias("flips"),
    )
    trailing_toggles = F.filter(
        "flips", lambda pos: coalesce(pos > col("last.place"), lit(True))
    )
    has_unclosed_quote = coalesce("last.inside", lit(False)) != (
        size(trailing_toggles) % 2 == 1
    )
    return files_df.select(
        "location", "header", "splittable", has_unclosed_quote.alias("left_open")
    )


def _read_json(
    spark: SparkSession, path: str, feed: Feed, json_lines: bool, data_type: DataType
) -> DataFrame:
    """Read the feed's fields, adding the file ``location`` and a non-null bitmask (``given``)."""
    schema = _build_schema(list(feed.fields.values()), data_type)
    df = spark.read.json(path, schema, multiLine=not json_lines, mode="FAILFAST")
    non_null_mask = sum(
        isnotnull(column).cast("int") * 2**bit for bit, column in enumerate(feed.fields)
    )
    return (
        df.select("*", _location())
        .toDF(*feed.fields, "location")
        .withColumn("given", non_null_mask)
    )


def _require_json_fields(
    df: DataFrame, path: str, feed: Feed, json_lines: bool
) -> None:
    """Raise :class:`MissingFieldError` if a field is absent from every object in a file.

    Only files with an all-null field are re-read to distinguish explicit nulls from missing keys.
    """

    def find_files_with_null_fields(parsed_df: DataFrame) -> DataFrame:
        non_null_mask = bit_or("given")
        indexed_fields = enumerate(feed.fields.values())
        null_fields = (
            when(non_null_mask.bitwiseAND(2**bit) == 0, name)
            for bit, name in indexed_fields
        )
        files_df = parsed_df.groupBy("location").agg(
            array_compact(array(*null_fields)).alias("fields")
        )
        return files_df.filter(size("fields") > 0)

    candidate_paths = [
        file.location for file in find_files_with_null_fields(df).collect()
    ]
    if candidate_paths:
        # With VariantType, an explicit JSON null is read as a value rather than SQL NULL.
        variant_df = _read_json(df.sparkSession, path, feed, json_lines, VariantType())
        file = find_files_with_null_fields(
            variant_df.filter(col("location").isin(candidate_paths))
        ).first()
        if file:
            raise MissingFieldError(f"{file.location} lacks the fields {file.fields}")
