"""Predefined corpus queries. Each takes a SparkSession and a folder of Parquet tables and reads its tables in full."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from pricelens.llm import (
    decontamination,
    html_extraction,
    language_model,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    vector_search,
)
from pricelens.llm.page_layouts import generate_example_pages
from pricelens.llm.tokenizing import Vocabulary
from pricelens.storage.files import literal_path

QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
MODEL_ORDER = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(literal_path(f"{folder}/{name}.parquet"))


def find_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate class, using a Jaccard threshold of 0.85 on five-word shingles."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates.duplicate_classes(
        docs, near_duplicates.SimilarityConfig(threshold=0.85)
    )


def extract_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text with a model fitted on synthetic layouts and pages labelled from their markup."""
    pages = read_table(spark, folder, "pages")
    model = html_extraction.fit_extractor(
        html_extraction.auto_label_pages(pages), also=generate_example_pages()
    )
    texts = html_extraction.extract_main_text(pages, model)
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "confidence",
    )


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, ranked by integer inner product."""
    index = vector_search.build_index(
        vector_search.quantize(read_table(spark, folder, "embeddings"))
    )
    return vector_search.search_top_k(
        index, index.table.filter(col("vec_id") % 50 == 0), k=5
    )


def build_personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a digest of each document's strict-format spans, and list all spans, including learned ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    strict_spans = F.filter("spans", lambda span: ~span["learned"])
    return personal_data.find_personal_data(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        *map(count_strict_spans, personal_data.PII_KINDS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Build the `pack_corpus` result for any documents. A checksum replaces the token ids before anything is stored."""
    chunks = packing.chunk_documents(
        docs, Vocabulary.load(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word count covered by benchmark 10-grams, with a count and digest of the matched items."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def compute_language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a backoff model fitted with one of seven folds held out."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, of=7)
    model = language_model.fit(docs.filter(~is_held_out), MODEL_ORDER)
    return language_model.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def compute_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's probability of being high quality, with one of five folds held out from training."""
    docs = read_table(spark, folder, "documents")
    scored = quality_classifier.classify(
        docs, fit_quality_model(spark, folder), QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def fit_quality_model(
    spark: SparkSession, folder: str
) -> quality_classifier.SubwordClassifier:
    """Fit the classifier on the folder's quality labels, holding out one of five folds."""
    labels = read_table(spark, folder, "labels").filter(~_in_fold(0, of=5))
    quality_labels = labels.select("doc_id", col("quality").alias("label"))
    return quality_classifier.fit_classifier(
        read_table(spark, folder, "documents"), quality_labels
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
