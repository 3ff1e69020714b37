"""Named queries that run each operator on the full ``documents`` table of a data directory.

Queries return counts and digests instead of texts and token ids, so runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from shelfcast.llm.bpe import encode_and_decode
from shelfcast.llm.documents import lower_ascii, get_texts_by_id
from shelfcast.llm.exact_dedup import find_exact_duplicates
from shelfcast.llm.line_dedup import drop_duplicate_lines
from shelfcast.llm.mixing import MixPlan, mix_sources
from shelfcast.llm.near_dedup import find_near_duplicates
from shelfcast.llm.quality import judge_quality
from shelfcast.llm.substring_dedup import drop_repeated_passages
from shelfcast.llm.suffix_sampling import SamplingConfig
from shelfcast.llm.token_store import TokenStore
from shelfcast.llm.tokenizing import tokenizer_path
from shelfcast.llm.toxicity import ToxicityModel
from shelfcast.sources.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def build_training_mix(docs: DataFrame) -> MixPlan:
    """Mix sources with cycling weights 3, 1, 2, a budget of 150% of all words and a 2-epoch cap."""
    return mix_sources(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's offset, token count and checksum."""
    docs = read_documents(spark, data_dir)
    path = create_scratch_folder(spark, "tokens")
    store = TokenStore.write(docs, path, tokenizer_path(BYTE_TOKENIZER), end_id=0)
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by five or more documents and summarize the result per document."""
    cleaned = drop_duplicate_lines(
        read_documents(spark, data_dir), min_length=40, min_documents=5
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a digest of its normalized text."""
    docs = read_documents(spark, data_dir)
    digest = _sha256(lower_ascii(col("text"))).alias("text_sha256")
    return find_exact_duplicates(docs).join(
        get_texts_by_id(docs).select("doc_id", digest), "doc_id"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using profiles fitted on the corpus."""
    return judge_quality(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mix = build_training_mix(read_documents(spark, data_dir))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from model training."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    scores = ToxicityModel.fit(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (2-word shingles, similarity threshold 0.8)."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=2, threshold=0.8
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and of the decoded text."""
    docs = read_documents(spark, data_dir)
    return encode_and_decode(docs, tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        "n_tokens",
        _sha256("ids").alias("ids_sha256"),
        _sha256("text").alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier and summarize the result per document."""
    return drop_repeated_passages(
        read_documents(spark, data_dir), SamplingConfig(window=100)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
