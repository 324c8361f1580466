"""Synthetic text and DataFrames for the tests."""

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricelens.storage.tables import literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "ONE",
    "two words",
    "École ÉCOLE école İ ß \u00a0 no\u00a0break \u2003 \x00 nul\x00 😀😀 漢字",
    "x" * 70_000,
    "x" * 69_999 + "y",
    "again " * 3_000,
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "score",
    "spans",
    "masked",
    "kept",
    "block",
    "node",
    "value",
    "kind",
    "pool",
    "a.b`c",
)

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, word: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(word, (text or "").translate(_LOWER_CASE))


def prose(rng: Random, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate text with a Zipf-like distribution: a few words are frequent and most are rare."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("bo ka li mu ne pa ri so tu ve".split()[int(digit)] for digit in str(n))
        for n in word_ids
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None] | dict[int, str | None]
) -> DataFrame:
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in id_text_pairs
    ]
    return literal_table(spark, rows, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_dirty_table(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Duplicate every row, add a third copy with a null key, and append the conflicting columns."""
    return with_conflicting_columns(
        df.union(df).union(df.withColumn(key, lit(None).cast("long")))
    ).coalesce(3)
