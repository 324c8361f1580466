"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory containing the `documents`, `labels` and
`benchmark` tables. All but the last preserve the columns of `docs`. Null text is treated as empty and stays null.
From the second stage on, doc_id is unique and non-null.
"""

from pyspark.sql import DataFrame, SparkSession

from pricelens.llm import (
    decontamination,
    near_duplicates,
    personal_data,
    quality_classifier,
    queries,
)
from pricelens.storage.scratch import IterationScratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in `sf_dir`."""
    return quality_classifier.filter_by_score(
        docs, queries.fit_quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 0.8), keeping the first document in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as [EMAIL] and recompute `n_chars` for the affected documents."""
    return personal_data.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a sequence of at most 1024 tokens."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch = IterationScratch(spark)
    for _, stage in STAGES:
        with scratch.next_pass():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
