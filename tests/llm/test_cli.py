"""Tests for the CLI, using synthetic documents and conversations."""

import random
from itertools import count

import pytest

from shelfcast.llm.cli import main
from shelfcast.llm.queries import BYTE_TOKENIZER
from shelfcast.llm.token_store import TokenStore
from shelfcast.llm.tokenizing import tokenizer_path
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns
from tests.support import make_dataframe


@pytest.fixture
def stored(tmp_path):
    """Return a function that writes a DataFrame to a new Parquet table and returns its path."""
    table_ids = count()

    def write_table(df):
        path = f"{tmp_path}/table-{next(table_ids)}"
        df.write.parquet(path)
        return path

    return write_table


@pytest.fixture
def run(spark, stored):
    """Return a function that runs a CLI command on a DataFrame and reads its output."""

    def run_command(command, df, *options):
        path = stored(df)
        main([command, path, f"{path}-output", *options])
        return spark.read.parquet(f"{path}-output")

    return run_command


def collect_texts(docs):
    return [row.text for row in sorted(docs.select("doc_id", "text").collect())]


def test_filter_and_mix_commands_can_be_chained(spark, run):
    rng = random.Random(3)
    first, second, forum_text = (generate_prose(rng, 300) for _ in range(3))
    rows = [(1, first), (2, first), (3, f"{first} more"), (4, "too short"), (5, second)]
    docs = documents(spark, [*rows, (6, forum_text, "en", "forum")])
    for command in ("quality", "exact-dedup", "near-dedup"):
        docs = run(command, docs)
    assert collect_texts(docs) == [first, second, forum_text]
    mixed_df = run("mix", docs, "--weights", "web=1", "--budget", "2")
    assert collect_texts(mixed_df) == [first, first, second, second]


def test_text_cleaning_preserves_other_columns(spark, run):
    footer = "f" * 40
    passage = generate_prose(random.Random(4), 40)
    # The duplicate span includes the last byte of "©" and the first of "è", both shared with "é".
    rows = [
        (1, f"é{passage}é\n{footer}"),
        (2, f"ü©{passage}è end\n{footer}"),
        (3, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned_df = run("passage-dedup", run("line-dedup", docs, "--min-documents", "2"))
    assert collect_texts(cleaned_df) == [f"é{passage}é", f"ü end\n{footer}", ""]
    assert cleaned_df.columns == docs.columns
    assert sorted(cleaned_df.drop("text").collect()) == sorted(
        docs.drop("text").collect()
    )


def test_tokens_round_trip(spark, run, stored, tmp_path):
    texts = ["Hello there", "Ça va 🙂"]
    tokenizer_args = ["--tokenizer", tokenizer_path(BYTE_TOKENIZER)]
    docs = documents(spark, enumerate(texts))
    tokens_df = run("encode", docs, *tokenizer_args)
    assert collect_texts(run("decode", tokens_df, *tokenizer_args)) == texts
    main(
        [
            "store-tokens",
            stored(docs),
            f"{tmp_path}/store",
            *tokenizer_args,
            "--end-id",
            "0",
        ]
    )
    stored_rows = (
        TokenStore(spark, f"{tmp_path}/store").read().select("doc_id", "ids").collect()
    )
    assert dict(stored_rows) == {
        row.doc_id: row.ids + bytes(4) for row in tokens_df.collect()
    }


def test_commands_with_second_input_table(spark, run, stored):
    def make_conversation(reply):
        turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", reply)]
        return make_dataframe(
            spark, turns, "conv_id long, turn int, role string, text string"
        )

    pairs_df = run(
        "preferences",
        make_conversation("Hello"),
        "--rejected",
        stored(make_conversation("No")),
    )
    (pair,) = pairs_df.collect()
    assert "Hi" in pair.prompt and "Hello" in pair.chosen and "No" in pair.rejected

    docs = documents(
        spark, [(i, "what a nitwit" if i < 9 else "what a day") for i in range(30)]
    )
    labels_df = make_dataframe(
        spark, [(i, int(i < 9)) for i in range(30)], "doc_id long, toxic int"
    )
    scores_df = run("toxicity", docs, "--labels", stored(labels_df))
    assert sorted(
        row.doc_id for row in scores_df.filter("score >= 0.7").collect()
    ) == list(range(9))


def test_rejects_existing_output_path(spark, stored):
    path = stored(documents(spark, [(1, "kept")]))
    with pytest.raises(FileExistsError):
        main(["exact-dedup", path, path])
    assert collect_texts(spark.read.parquet(path)) == ["kept"]
