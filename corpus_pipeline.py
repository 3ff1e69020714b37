"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from shelfcast.llm.bpe import encode_and_decode
from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.near_dedup import drop_near_duplicates
from shelfcast.llm.quality import drop_low_quality
from shelfcast.llm.queries import WORD_TOKENIZER, read_documents, build_training_mix
from shelfcast.llm.tokenizing import tokenizer_path
from shelfcast.sources.scratch import Scratch, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or match none of the corpus languages."""
    return drop_low_quality(docs)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. A document sampled twice appears in two rows."""
    return build_training_mix(docs).whole_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document in the mix as token ids, then decode the ids back to text.

    Returns:
        ``doc_id``, ``n_tokens``, the ``ids`` array and the decoded text's hash, ``decoded_sha256``.
    """
    tokens = encode_and_decode(docs, tokenizer_path(WORD_TOKENIZER), packed=False)
    return tokens.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared scratch storage as Parquet."""
    docs = read_documents(spark, sf_dir)
    scratch = Scratch()
    previous_outputs = []
    for _, stage in STAGES:
        with scratch_scope():
            docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.release(*previous_outputs)
        previous_outputs = [docs]
    return docs
