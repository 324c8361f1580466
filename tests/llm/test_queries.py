"""Test the built-in queries and the pipeline on the sample corpus against the other tests' reference implementations."""

import zlib
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pricelens.llm import queries
from pricelens.llm.personal_data import PII_KINDS
from pricelens.storage.scratch import materialize
from pricelens.storage.tables import literal_table
from tests.comparing import assert_rows
from tests.llm.made_up import documents, prose, make_dirty_table
from tests.llm.test_decontamination import TWELVE_WORDS, benchmark, brute_force_overlaps
from tests.llm.test_language_model import ReferenceKatzModel
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_personal_data import reference_pii_spans
from tests.llm.test_quality_classifier import make_labelled_texts
from tests.llm.test_vector_search import brute_force_top_k


@pytest.fixture(scope="module")
def table(larger_dir):
    def read_column_by_id(table_name: str, column: str) -> dict:
        arrow_table = pq.read_table(f"{larger_dir}/{table_name}.parquet")
        return dict(
            sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
        )

    return read_column_by_id


@pytest.fixture(scope="module")
def texts(table) -> list[str]:
    text_by_id = table("documents", "text")
    assert list(text_by_id) == list(range(len(text_by_id)))
    return list(text_by_id.values())


def digest(parts) -> str:
    return sha256(",".join(parts).encode()).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_find_duplicate_classes(spark, larger_dir, texts):
    assert_rows(
        queries.find_duplicate_classes(spark, larger_dir),
        brute_force_near_duplicates(texts, 85),
    )


def test_extracted_main_texts_match_source_documents(spark, larger_dir, texts):
    normalized_texts = {" ".join(text.split()) for text in texts}
    for row in queries.extract_main_texts(spark, larger_dir).collect():
        headline, _, article = row.text.partition("\n")
        assert (
            headline
            and " ".join(article.split()) in normalized_texts
            and row.n_chars == len(row.text)
        )


def test_find_nearest_vectors(spark, larger_dir, table):
    expected = brute_force_top_k(
        list(table("embeddings", "embedding").values()), step=50, k=5
    )
    assert_rows(queries.find_nearest_vectors(spark, larger_dir), expected)


def test_personal_data_report(spark, larger_dir, texts):
    for row in queries.build_personal_data_report(spark, larger_dir).collect():
        spans = reference_pii_spans(texts[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row[1:6] == (
            *(sum(span[2] == kind for span in spans) for kind in PII_KINDS),
            digest(formatted_spans),
        )
        assert row.spans == ",".join(formatted_spans)


def test_pack_corpus(spark, larger_dir, texts):
    pieces = queries.pack_corpus(spark, larger_dir).collect()
    token_ids = [[*reference_token_ids(text), 2] for text in texts]
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
    total_capacity = 1024 * len({row.sequence_id for row in pieces})
    assert (
        sum(row.length for row in pieces)
        == sum(map(len, token_ids))
        >= 0.99 * total_capacity
    )


def test_contamination_report(spark, larger_dir, table, texts):
    overlaps = brute_force_overlaps(texts, table("benchmark", "text").items())
    expected = [
        (n, n_words, n_hit, len(items), digest(sorted(map(str, items))), n_hit > 0)
        for n, n_words, n_hit, items in overlaps
    ]
    assert_rows(queries.build_contamination_report(spark, larger_dir), expected)


def test_language_model_scores(spark, larger_dir, texts):
    reference = ReferenceKatzModel(
        (text for n, text in enumerate(texts) if assign_fold(n, 7) != 2),
        queries.MODEL_ORDER,
    )
    rows = enumerate(map(reference.row, texts))
    num_tokens = reference.followers[()].total()
    expected = [
        (n, assign_fold(n, 7) == 2, *row[:2], num_tokens, *row[2:]) for n, row in rows
    ]
    assert_rows(
        queries.compute_language_model_scores(spark, larger_dir), expected, margin=1e-6
    )


def test_quality_scores_on_held_out_labels(spark, larger_dir, table):
    labels = table("labels", "quality")
    rows = queries.compute_quality_scores(spark, larger_dir).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )


def write_corpus(
    spark, folder, examples: list[tuple[str, int]], benchmark_items: list[tuple]
) -> str:
    documents(spark, [text for text, _ in examples]).write.parquet(
        f"{folder}/documents.parquet"
    )
    label_rows = [(doc_id, quality) for doc_id, (_, quality) in enumerate(examples)]
    literal_table(spark, label_rows, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark(spark, benchmark_items).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    folder = write_corpus(
        spark, tmp_path, make_labelled_texts(1, 200), [(0, TWELVE_WORDS)]
    )
    rng = Random(7)
    clean_text = prose(rng, 900)
    other_text = prose(rng, 100)
    # The low-quality text and the email address are synthetic test data.
    input_texts = [
        clean_text,
        "BO!! KA!! " * 50,
        clean_text + " bo",
        f"{prose(rng, 99)} {TWELVE_WORDS}",
        f"{other_text} jo@example.com",
    ]
    docs_df = make_dirty_table(documents(spark, [*input_texts, None]))
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, folder)
        )
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append({row.doc_id for row in docs_df.collect()})
    assert doc_ids_by_stage == [
        {0, 2, 3, 4, 5, None},
        {0, 3, 4, 5},
        {0, 4, 5},
        {0, 4, 5},
    ]
    expected_texts = {0: clean_text, 4: f"{other_text} [EMAIL]", 5: None}
    assert_rows(docs_df.select("doc_id", "text"), expected_texts.items())
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert_rows(
        packed_df.groupBy("doc_id").sum("length"),
        [(n, len(reference_token_ids(text)) + 1) for n, text in expected_texts.items()],
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
