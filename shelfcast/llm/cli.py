"""Run a corpus operator on a Parquet table and write the result to a new directory."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shelfcast.llm.bpe import decode_documents, encode_documents
from shelfcast.llm.documents import replace_texts
from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.line_dedup import drop_duplicate_lines
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.near_dedup import drop_near_duplicates
from shelfcast.llm.preferences import format_preferences
from shelfcast.llm.quality import drop_low_quality
from shelfcast.llm.substring_dedup import drop_repeated_passages, decode_remaining_texts
from shelfcast.llm.suffix_sampling import SamplingConfig
from shelfcast.llm.token_store import TokenStore
from shelfcast.llm.toxicity import ToxicityModel
from shelfcast.session import build_session
from shelfcast.sources.folders import exists
from shelfcast.sources.scratch import scratch_scope

# A command returns the DataFrame to write, or None if it writes its own output.
Command = Callable[[DataFrame, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand, failing fast if the output path already exists."""
    options = _build_parser().parse_args(argv)
    spark = build_session(options.master)
    if exists(spark, options.output):
        raise FileExistsError(options.output)
    with scratch_scope():
        result = options.command(spark.read.parquet(options.input), options)
        if result is not None:
            result.write.parquet(options.output)


def _quality(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Drop documents that are too short, too repetitive, or match no language in the corpus."""
    return drop_low_quality(docs)


def _toxicity(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Fit a toxicity model on the labelled documents and score every document."""
    return ToxicityModel.fit(
        docs, docs.sparkSession.read.parquet(options.labels)
    ).score(docs)


def _exact_dedup(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Deduplicate documents by exact text, ignoring ASCII case."""
    return drop_exact_duplicates(docs)


def _near_dedup(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, options.shingle_words, options.threshold)


def _line_dedup(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Remove long lines that are duplicated across many documents."""
    return replace_texts(
        docs, drop_duplicate_lines(docs, options.min_length, options.min_documents)
    )


def _passage_dedup(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence."""
    deduplicated = drop_repeated_passages(docs, SamplingConfig(options.window))
    return replace_texts(docs, decode_remaining_texts(deduplicated))


def _mix(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Downsample or upsample each source so its word count is proportional to its weight."""
    mix = mix_sources(
        docs,
        dict(options.weights),
        options.budget,
        options.max_epochs,
        seed=options.seed,
    )
    return mix.whole_documents(docs)


def _encode(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Encode each text into token ids, packed as little-endian 32-bit integers."""
    return encode_documents(docs, options.tokenizer)


def _decode(tokens: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Decode packed token ids back into text."""
    return decode_documents(tokens, options.tokenizer)


def _store_tokens(docs: DataFrame, options: argparse.Namespace) -> None:
    """Write a compressed token store with random access to individual documents."""
    TokenStore.write(docs, options.output, options.tokenizer, options.end_id)


def _preferences(chosen: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Pair chosen (input) and rejected conversations as a prompt and two masked completions."""
    return format_preferences(
        chosen, chosen.sparkSession.read.parquet(options.rejected)
    )


def _parse_source_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(command=command)
        return subparser

    add_command("quality", _quality)
    toxicity_parser = add_command("toxicity", _toxicity)
    toxicity_parser.add_argument(
        "--labels", required=True, help="a table of doc_id and toxic (0 or 1)"
    )
    add_command("exact-dedup", _exact_dedup)
    near_dedup_parser = add_command("near-dedup", _near_dedup)
    near_dedup_parser.add_argument("--shingle-words", type=int, default=5)
    near_dedup_parser.add_argument(
        "--threshold", type=float, default=0.8, help="the least Jaccard similarity"
    )
    line_dedup_parser = add_command("line-dedup", _line_dedup)
    line_dedup_parser.add_argument("--min-length", type=int, default=40)
    line_dedup_parser.add_argument("--min-documents", type=int, default=5)
    passage_dedup_parser = add_command("passage-dedup", _passage_dedup)
    passage_dedup_parser.add_argument(
        "--window", type=int, default=100, help="the shortest repeat, in bytes"
    )
    mix_parser = add_command("mix", _mix)
    mix_parser.add_argument(
        "--weights",
        type=_parse_source_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    mix_parser.add_argument(
        "--budget", type=float, default=1.0, help="as a multiple of all words"
    )
    mix_parser.add_argument("--max-epochs", type=int, default=2)
    mix_parser.add_argument("--seed", type=int, default=0)
    store_parser = add_command("store-tokens", _store_tokens)
    store_parser.add_argument(
        "--end-id", type=int, required=True, help="the id that ends each document"
    )
    for command_parser in (
        store_parser,
        add_command("encode", _encode),
        add_command("decode", _decode),
    ):
        command_parser.add_argument(
            "--tokenizer", required=True, help="a tokenizers JSON file"
        )
    add_command("preferences", _preferences).add_argument("--rejected", required=True)
    return parser
