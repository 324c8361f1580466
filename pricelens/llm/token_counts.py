"""Token totals by source, language and tokenizer version, maintained incrementally from deltas.

A delta is a signed count: positive for an insert and negative for a delete. An update produces one of each.
Totals are additive, so the cost of a batch is proportional to its deltas and the corpus is never rescanned.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from pricelens.llm.arrays import split_text_batches
from pricelens.llm.tokenizing import Encoder, Vocabulary
from pricelens.storage.files import Journal, literal_path
from pricelens.storage.tables import CURRENT, empty_table, generate_version_name

GROUP_KEYS = ["source", "lang", "tokenizer_version"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_docs long, n_tokens long"
)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return (doc_id, source, lang, n_tokens, tokenizer_version) for every row, including duplicates.

    Null text has 0 tokens.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) doc_id",
        "string(source) source",
        "string(lang) lang",
        "string(text) text",
    )
    counts = texts.mapInArrow(
        partial(_count_batch_tokens, vocabulary),
        "doc_id long, source string, lang string, n_tokens long",
    )
    return counts.withColumn("tokenizer_version", lit(vocabulary.version))


def inserted(counts: DataFrame) -> DataFrame:
    """Build positive deltas from the token counts of inserted documents."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build negative deltas for deleted documents from the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Build deltas for documents whose token count, source, language or tokenizer version changed."""
    return build_delete_deltas(old_counts).union(inserted(new_counts))


class TokenTotals:
    """Token totals stored in a shared folder. Supports one writer at a time and any number of readers.

    The totals and their batch ids are published in a single journal entry, so commits are atomic and idempotent
    regardless of duplicate deliveries, out-of-order batches or job failures.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._journal = Journal(spark, f"{folder}/{CURRENT}")

    def read(self) -> DataFrame:
        """Return the current totals as (source, lang, tokenizer_version, n_docs, n_tokens).

        Null is a valid grouping key. Groups whose totals are both zero are omitted.
        """
        return self._version(self._journal.latest().get("version"))

    def commit(self, batch_id: int, deltas: DataFrame) -> bool:
        """Apply a batch of deltas unless its id is already committed. Return whether it was applied.

        A delete that arrives before its insert leaves a negative total until the insert arrives.
        """
        journal_entry = self._journal.latest()
        batches = journal_entry.get("batches", [])
        if any(first <= batch_id <= last for first, last in batches):
            return False
        combined = self._version(journal_entry.get("version")).unionByName(
            deltas.select(*GROUP_KEYS, "n_docs", "n_tokens")
        )
        totals = combined.groupBy(GROUP_KEYS).agg(
            F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
        )
        version = generate_version_name()
        totals.filter("n_docs != 0 OR n_tokens != 0").write.parquet(
            f"{self._folder}/{version}"
        )
        self._journal.append(
            {"version": version, "batches": _add_batch_id(batches, batch_id)}
        )
        return True

    def _version(self, name: str | None) -> DataFrame:
        if name is None:
            return empty_table(self._spark, _TOTALS_SCHEMA)
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            literal_path(f"{self._folder}/{name}")
        )


def _count_batch_tokens(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_text_batches(batches):
        encoder = encoder or Encoder(vocabulary)
        yield batch.drop_columns("text").append_column(
            "n_tokens", pa.array(encoder.encode(batch["text"]).lengths)
        )


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    sign_col = lit(sign).cast("long")
    return counts.select(
        *GROUP_KEYS,
        sign_col.alias("n_docs"),
        (sign_col * zeroifnull("n_tokens")).alias("n_tokens"),
    )


def _add_batch_id(batches: list[list[int]], batch_id: int) -> list[list[int]]:
    """Merge `batch_id` into the [first, last] id ranges. Consecutive ids share a range to keep the journal entry small."""
    ranges = []
    for first, last in sorted([*batches, [batch_id, batch_id]]):
        if ranges and ranges[-1][1] + 1 == first:
            ranges[-1][1] = last
        else:
            ranges.append([first, last])
    return ranges
