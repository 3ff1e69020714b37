"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "Ünïcödé ÉTÉ İstanbul ΟΔΟΣ straße é 日本語 🙂🙂",
    "wide space  　and\u0085 more  \n",
    "nul\x00byte \x1c\x1f and \\ 'quotes' \"too\"",
    "It's 12,345.6; they'll  go...  \n\n  we'd, I'M",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|></w>",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    kept digest position name names level count size key rank row symbol bucket label
    component_id verdict ids score start taken n_words
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def generate_prose(
    rng: random.Random, num_words: int, stop_words: str = "the of and to in"
) -> str:
    """Generate text in which about a third of the words are stop words and the rest rarely repeat."""
    return " ".join(
        (
            rng.choice(stop_words.split())
            if rng.random() < 0.35
            else "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
        )
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from rows of ID, text and optional language and source."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return make_dataframe(spark, padded_rows, SCHEMA).coalesce(3)


def make_edge_case_documents(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build documents with conflicting columns, a duplicate row, a duplicate ID and a null ID."""
    longest_id = max(texts, key=lambda doc_id: len(texts[doc_id] or ""))
    rows = [
        *texts.items(),
        (longest_id, texts[longest_id]),
        (longest_id, None),
        (None, texts[longest_id]),
    ]
    return with_conflicting_columns(documents(spark, rows))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})
