"""A text classifier based on averaged subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words, word bigrams and character n-grams are hashed into buckets, each with a learned embedding. A softmax layer maps
the mean of a text's feature embeddings to the probability of label 1. Training uses stochastic gradient descent on a
bounded sample of the labelled rows; scoring takes a single scan of the full texts, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from pricelens.llm.arrays import RaggedArray, hash_columns, split_text_batches
from pricelens.llm.rows import sample_training_rows
from pricelens.llm.words import split_words

_SLICE_BYTES = 1 << 17
# An odd multiplier near 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Number of zero vectors included in each text's mean, to avoid overconfident scores on very short texts.
_NEUTRAL_FEATURES = 100
# Hash shared by all repeated-word bigrams, so that repetition is detected even for unseen words.
_STUTTER = 1

_FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings: character n-gram sizes and the number of buckets (2**bucket_bits)."""

    char_grams: tuple[int, ...] = (3, 4)
    bucket_bits: int = 18

    def of(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Yield the bucket indices of each text, one array per feature type. Case and punctuation are preserved."""
        words = split_words(texts, lower_case=False)
        previous_words = np.roll(words.values, 1)
        previous_words[words.offsets[:-1][words.lengths > 0]] = 0
        bigrams = np.where(
            previous_words == words.values,
            _STUTTER,
            hash_columns([previous_words, words.values]),
        )
        for hashes in (words.values, bigrams):
            yield RaggedArray(hashes & ((1 << self.bucket_bits) - 1), words.offsets)

        # Pad with trailing spaces so that n-grams never include characters from the previous text.
        padded = [
            (text or "") + " " * max(self.char_grams) for text in texts.to_pylist()
        ]
        chars = RaggedArray.of_lengths(
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"),
            list(map(len, padded)),
        )
        ngram_hashes = np.zeros_like(chars.values)
        for ngram_size in range(1, max(self.char_grams) + 1):
            ngram_hashes = (np.roll(ngram_hashes, 1) + chars.values) * _HASH_MULTIPLIER
            if ngram_size in self.char_grams:
                yield RaggedArray(
                    ngram_hashes >> (32 - self.bucket_bits), chars.offsets
                )


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Samples up to `max_examples` full labelled texts by hash, totalling at most `max_bytes`."""

    max_examples: int = 5_000
    max_bytes: int = 16 << 20
    dimensions: int = 8
    updates: int = 20_000
    max_epochs: int = 40
    learning_rate: float = 0.1
    # Set high because each feature contributes little to the mean, so its gradient is tiny.
    embedding_rate: float = 150.0
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted model: `embeddings` is buckets x dimensions, `output` is dimensions x 2 and `bias` has 2 entries."""

    features: FeatureConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability of label 1. Null and empty texts are scored from the bias and padding n-grams."""
        # The output layer is linear, so it can be applied to each bucket once instead of to each text's mean.
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        predict = partial(
            _predict_probabilities,
            self.features,
            margins,
            float(self.bias[1] - self.bias[0]),
        )

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            batch_scores = [
                predict(batch["text"])
                for batch in split_text_batches(
                    [pa.record_batch({"text": texts})], _SLICE_BYTES
                )
            ]
            return pa.array(np.concatenate([np.empty(0), *batch_scores]))

        return quality_score(text.cast("string"))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    config: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Fit a classifier on the `text` of documents labelled 0 or 1 in `labels` (doc_id, label).

    Other label values, null ids and labels without a matching document are ignored. Duplicate examples count once,
    and examples with conflicting labels are both kept. With no examples, every text scores 0.5. The model does not
    depend on partitioning.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .select("doc_id", col("label").cast("int"))
        .distinct()
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id", "label")).limit(
        config.max_examples
    )
    examples = (
        docs.select("doc_id", col("text").cast("string"))
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
    sample = sample_training_rows(
        examples, "text", config.max_examples, config.max_bytes
    )
    bags = (
        bag
        for batch in split_text_batches(sample.to_batches(), _SLICE_BYTES)
        for bag in _build_feature_bags(features, batch["text"])
    )
    return _train_sgd(_compact_bags(bags), sample["label"].to_numpy(), features, config)


def classify(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return (doc_id, score, predicted) for every row, including duplicates and rows with a null id."""
    scored = docs.select("doc_id", model.score(col("text")).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_score(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all columns."""
    return docs.filter(model.score(col("text")) >= threshold)


def _predict_probabilities(
    features: FeatureConfig, margins: np.ndarray, bias: float, texts: pa.Array
) -> np.ndarray:
    margin_sums = 0.0
    feature_counts = _NEUTRAL_FEATURES
    for buckets in features.of(texts):
        margin_sums += RaggedArray(margins.take(buckets.values), buckets.offsets).sums(
            np.float64
        )
        feature_counts += buckets.lengths
    return (1 + np.tanh((margin_sums / feature_counts + bias) / 2)) / 2


def _build_feature_bags(
    features: FeatureConfig, texts: pa.Array
) -> Iterator[_FeatureBag]:
    """Yield each text's distinct buckets and their weights in its mean embedding."""
    for buckets_by_type in zip(
        *(buckets.rows() for buckets in features.of(texts)), strict=True
    ):
        buckets, counts = np.unique(
            np.concatenate(buckets_by_type, dtype=np.int32, casting="unsafe"),
            return_counts=True,
        )
        yield buckets, (counts / (counts.sum() + _NEUTRAL_FEATURES)).astype(np.float32)


def _compact_bags(bags: Iterator[_FeatureBag]) -> list[_FeatureBag]:
    """Copy the bags into large buffers, which, unlike thousands of small arrays, are returned to the OS when freed."""
    all_buckets = bytearray()
    all_weights = bytearray()
    lengths = []
    for buckets, weights in bags:
        all_buckets += buckets.data
        all_weights += weights.data
        lengths.append(len(buckets))
    buffers = np.frombuffer(all_buckets, np.int32), np.frombuffer(
        all_weights, np.float32
    )
    return list(
        zip(
            *(RaggedArray.of_lengths(values, lengths).rows() for values in buffers),
            strict=True,
        )
    )


def _train_sgd(
    bags: list[_FeatureBag],
    labels: np.ndarray,
    features: FeatureConfig,
    config: TrainingConfig,
) -> SubwordClassifier:
    """Minimise the cross-entropy one example at a time, with learning rates that decay linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << features.bucket_bits, config.dimensions), np.float32)
    output_weights = rng.normal(size=(config.dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    shuffled_indices = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(config.max_epochs)]
    )[: config.updates]
    for step, example_index in enumerate(shuffled_indices):
        buckets, weights = bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = weights @ vectors
        logits = mean_embedding @ output_weights + bias
        gradient = np.exp(logits - np.logaddexp(*logits))
        gradient[labels[example_index]] -= 1
        gradient *= 1 - step / len(shuffled_indices)
        embeddings[buckets] = vectors - np.outer(
            weights, config.embedding_rate * (output_weights @ gradient)
        )
        output_weights -= config.learning_rate * np.outer(mean_embedding, gradient)
        bias -= config.learning_rate * gradient
    return SubwordClassifier(features, embeddings, output_weights, bias)
