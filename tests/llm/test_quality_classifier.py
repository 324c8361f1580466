from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pricelens.llm import quality_classifier
from pricelens.llm.quality_classifier import classify, fit_classifier, filter_by_score
from pricelens.llm.rows import sample_training_rows
from pricelens.storage.tables import literal_table
from tests.comparing import assert_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose, make_dirty_table


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate synthetic (text, label) pairs, with a quarter corrupted in one of three ways and labelled 0."""
    rng = Random(seed)
    corruptions = [
        lambda word: word.upper() + "!!",
        lambda word: word + " |",
        lambda word: " ".join([word] * 6),
    ]
    texts = [prose(rng, rng.randrange(20, 200)) for _ in range(count)]
    return [
        (text, 1) if n % 4 else (" ".join(map(corruptions[n % 3], text.split())), 0)
        for n, text in enumerate(texts)
    ]


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def examples(spark):
    texts, true_labels = zip(*make_labelled_texts(1, 300))
    return documents(spark, [*texts, None]), labels(
        spark, [*enumerate(true_labels), (300, 1)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_classifier(*examples)


def test_held_out_accuracy(spark, model):
    texts, true_labels = zip(*make_labelled_texts(2, 400))
    predictions = classify(documents(spark, texts), model).collect()
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in predictions])
        >= 0.99
    )


def test_scores_match_softmax_of_per_document_mean_embedding(spark, model):
    texts = [*EDGE_CASE_TEXTS, *(text for text, _ in make_labelled_texts(3, 8))]
    expected = []
    for doc_id, text in enumerate(texts):
        [(buckets, weights)] = quality_classifier._build_feature_bags(
            model.features, pa.array([text], pa.string())
        )
        exp_logits = np.exp(
            weights @ model.embeddings[buckets].astype(float) @ model.output
            + model.bias
        )
        expected.append((doc_id, float(exp_logits[1] / exp_logits.sum())))
    assert_rows(
        classify(documents(spark, texts), model).drop("predicted"),
        expected,
        margin=1e-5,
    )


def test_long_texts_are_not_truncated(spark, model):
    clean_text = prose(Random(4), 50_000)
    result_df = classify(
        documents(spark, [clean_text, clean_text + " BO!! KALI!!" * 100_000]), model
    )
    assert_rows(result_df.drop("score"), [(0, 1), (1, 0)])


def test_training_is_unaffected_by_duplicates_invalid_labels_and_partitioning(
    spark, examples, model
):
    docs_df, labels_df = examples
    invalid_labels_df = labels(spark, [(None, 0), (1, None), (2, 7), (9_999, 0)])
    retrained_model = fit_classifier(
        make_dirty_table(docs_df).repartition(5),
        make_dirty_table(labels_df.union(invalid_labels_df)),
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_filter_by_score_preserves_all_columns(spark, model):
    docs_df = make_dirty_table(
        documents(spark, [prose(Random(5), 50), "BO!! KA!! LI!! " * 20])
    )
    filtered_df = filter_by_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id"), [(0,), (0,), (None,)])


def test_untrained_model_scores_every_text_one_half(spark, model):
    untrained_model = fit_classifier(documents(spark, []), labels(spark, []))
    assert_rows(
        classify(documents(spark, ["some text", None]), untrained_model),
        [(0, 0.5, 1), (1, 0.5, 1)],
    )
    assert classify(documents(spark, []), model).count() == 0


def test_training_sample_respects_row_and_byte_limits(spark):
    texts_df = documents(
        spark, ["x" * 5_000, *(f"text {n:05d}" for n in range(200))]
    ).select("text")
    assert (
        len(sample_training_rows(texts_df, "text", max_rows=50, max_bytes=1 << 20))
        == 50
    )
    assert (
        len(sample_training_rows(texts_df, "text", max_rows=500, max_bytes=1_000))
        == 100
    )
