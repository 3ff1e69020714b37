"""Line-level deduplication of boilerplate: long lines shared by many documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    transform,
    unhex,
    when,
)

from shelfcast.llm.documents import (
    WHITE_SPACE,
    join_by_id,
    lower_ascii,
    get_texts_by_id,
)
from shelfcast.operators.skew import salted_join
from shelfcast.sources.scratch import Scratch, materialize


def drop_duplicate_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Drop each frequently duplicated line from all documents but the one with the largest id.

    Texts are split on line feeds; a null or empty text is one empty line. Lines are normalised
    (trimmed and ASCII-lowercased) and compared by SHA-256 digest. A line repeated within a
    document counts once, and all its occurrences are kept or dropped together. Rows with a null
    id are dropped and duplicate ids count once (see ``deduplicate_by_id``).

    Only digests and positions are shuffled to find duplicates; the texts are shuffled once, for
    reassembly.

    Args:
        min_length: Lines with fewer code points after normalisation are never dropped.
        min_documents: Lines found in fewer documents are never dropped.

    Returns:
        ``doc_id``, the remaining ``text``, ``n_lines`` before dropping, and ``n_dropped``.
    """
    texts = get_texts_by_id(docs)
    with Scratch() as scratch:
        line_hashes = scratch.store(_hash_lines(texts, min_length))
        docs_by_digest = (
            line_hashes.select("digest", "doc_id").distinct().groupBy("digest")
        )
        doc_counts = docs_by_digest.agg(
            count("*").alias("documents"), F.max("doc_id").alias("keeper")
        )
        frequent_lines = scratch.store(
            doc_counts.filter(col("documents") >= min_documents)
        )
        dropped_positions = materialize(
            salted_join(line_hashes, frequent_lines, ["digest"])
            .filter(col("doc_id") != col("keeper"))
            .groupBy("doc_id")
            .agg(collect_list("position").alias("dropped"))
        )
    return _reassemble_texts(join_by_id(texts, dropped_positions, "left"))


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(WHITE_SPACE)))
    digest = unhex(sha2(lower_ascii(col("line")), 256))
    eligible_lines = trimmed.filter(length("line") >= min_length)
    return eligible_lines.select("doc_id", "position", digest.alias("digest"))


def _reassemble_texts(texts: DataFrame) -> DataFrame:
    lines = col("lines")
    dropped_positions = col("dropped")
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
    cleaned_text = array_join(
        transform(kept_positions, lambda position: lines[position]), "\n"
    )
    return texts.withColumn("lines", split("text", "\n")).select(
        "doc_id",
        when(dropped_positions.isNull(), col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(dropped_positions), lit(0)).cast("long").alias("n_dropped"),
    )
