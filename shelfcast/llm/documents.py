"""Document, word-count and lowercasing helpers shared by all corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    max_by,
    octet_length,
    regexp_count,
    struct,
    to_json,
    translate,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    The ids are checked first to avoid shuffling full rows when there are no duplicates.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs_with_id
    row = struct("*")
    ranked = docs_with_id.select(
        "doc_id", row.alias("row"), struct(text_or_empty(), to_json(row)).alias("rank")
    )
    return (
        ranked.groupBy("doc_id").agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text``, one row per id (see ``deduplicate_by_id``)."""
    return deduplicate_by_id(docs.select(doc_id(), text_or_empty()))


def join_by_id(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join narrow result rows on ``doc_id``, using a shuffle hash join to avoid sorting texts.

    ``results`` is never broadcast, because it grows with the corpus and is far larger than its
    compressed file size suggests.
    """
    return docs.join(results.hint("shuffle_hash"), "doc_id", how)


def filter_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row, with all columns, for each id marked as ``kept`` in ``keep_flags``."""
    return join_by_id(
        deduplicate_by_id(docs), keep_flags.filter("kept").select("doc_id"), "left_semi"
    )


def replace_texts(docs: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return one row per id in ``cleaned``, with its ``text`` and the other columns of ``docs``."""
    metadata = deduplicate_by_id(docs).select(
        doc_id(), struct("*").dropFields("text").alias("row")
    )
    joined = join_by_id(cleaned.select("doc_id", "text"), metadata)
    columns = (
        name if name == "text" else col("row")[name].alias(name)
        for name in docs.columns
    )
    return joined.select(*columns)
