from collections import Counter, defaultdict
from functools import cache
from math import log10
from random import Random

import numpy as np
import pytest

from pricelens.llm import language_model
from pricelens.llm.good_turing import reductions
from pricelens.llm.language_model import KatzModel, fit, score
from tests.comparing import assert_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_dirty_table,
    words_of,
)

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the textbook Katz backoff recursion."""

    def __init__(self, texts, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.followers[ngram[start:-1]][ngram[-1]] += 1
        count_of_counts = Counter(
            (len(context), n)
            for context, counts in self.followers.items()
            for n in counts.values()
        )
        self.taken = [
            reductions(np.array([count_of_counts[size, n] for n in range(7)]))
            for size in range(order)
        ]
        self.discounted, self.weight = cache(self.discounted), cache(self.weight)

    def grams(self, text) -> list[tuple]:
        tokens = [START] * (self.order - 1) + words_of(text) + [END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def discounted(self, context: tuple) -> dict[str, float]:
        counts = self.followers[context]
        total = counts.total() + all(n > 5 for n in counts.values())
        return {
            word: (n - self.taken[len(context)][min(n, 6)]) / total
            for word, n in counts.items()
        }

    def weight(self, context: tuple) -> float:
        lower_order_mass = (
            sum(self.chance(context[1:], word) for word in self.discounted(context))
            if context
            else 0
        )
        return (1 - sum(self.discounted(context).values())) / (1 - lower_order_mass)

    def chance(self, context: tuple, word: str) -> float:
        if word in self.discounted(context):
            return self.discounted(context)[word]
        return self.weight(context) * (self.chance(context[1:], word) if context else 1)

    def row(self, text) -> tuple:
        unigram_counts = self.followers[()]
        ngrams = self.grams(text)
        counts = [unigram_counts[ngram[-1]] for ngram in ngrams]
        total = unigram_counts.total() + len(unigram_counts) + 1
        log_prob = sum(log10(self.chance(ngram[:-1], ngram[-1])) for ngram in ngrams)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            sum(log10((n + 1) / total) for n in counts),
            log_prob,
        )


@pytest.mark.parametrize(
    ("order", "shard_tokens", "frequent"),
    [(2, 2_000_000, 1 << 19), (2, 700, 20), (3, 1_500, 50), (4, 3_000, 0)],
)
def test_scores_match_reference_model_regardless_of_sharding(
    spark, monkeypatch, order, shard_tokens, frequent
):
    monkeypatch.setattr(language_model, "_FAN_OUT", 4)
    rng = Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randrange(120)) for _ in range(150)),
        *["always the same"] * 9,
    ]
    texts = [
        *train_texts,
        *(prose(rng, 80, 20_000) for _ in range(30)),
        "always different",
        "never seen",
    ]
    model = fit(
        make_dirty_table(documents(spark, train_texts)), order, shard_tokens, frequent
    )
    reference = ReferenceKatzModel(train_texts, order)
    expected = [(doc_id, *reference.row(text)) for doc_id, text in enumerate(texts)]
    assert_rows(
        score(make_dirty_table(documents(spark, texts)), model), expected, margin=1e-6
    )
    assert (model.tokens, model.vocabulary_size) == (
        reference.followers[()].total(),
        len(reference.followers[()]),
    )
    if shard_tokens == 700:
        assert model.grams.filter("copies > 1").count() > 0


def test_probabilities_sum_to_one_for_each_context():
    rng = Random(1)
    reference = ReferenceKatzModel(
        [prose(rng, 100, 300) for _ in range(40)] + ["always the same"] * 9, order=3
    )
    vocabulary = [*reference.followers[()], UNKNOWN]
    for context in [
        *list(reference.followers)[:150],
        ("always", "the"),
        ("never", "seen"),
    ]:
        assert sum(
            reference.chance(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)


def test_total_discount_equals_singleton_count():
    count_of_counts = np.array([0, 1_000, 300, 140, 80, 50, 35])
    discounts = reductions(count_of_counts)
    assert discounts @ count_of_counts == pytest.approx(1_000)
    assert (
        1 - discounts[1] == pytest.approx((2 * 300 / 1_000 - 0.21) / 0.79)
        and discounts[6] == 0
    )
    assert reductions(np.array([0, 0, 4, 0, 0, 0, 0])).tolist() == [
        0,
        0.5,
        0.5,
        0.5,
        0.5,
        0.5,
        0,
    ]


def test_reloaded_model_scores_held_out_text_above_shuffled_text(spark, tmp_path):
    rng = Random(2)
    phrases = [prose(rng, 6) for _ in range(60)]
    *train_texts, held_out = (" ".join(rng.choices(phrases, k=20)) for _ in range(40))
    shuffled = " ".join(rng.sample(held_out.split(), 120))
    model = fit(documents(spark, train_texts))
    test_df = documents(spark, [held_out, shuffled])
    model.save(str(tmp_path))
    rows = sorted(score(test_df, KatzModel.load(spark, str(tmp_path))).collect())
    assert_rows(score(test_df, model), rows)
    assert rows[0].score > rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[1].base_score > rows[1].score


def test_empty_tables(spark):
    empty_model = fit(documents(spark, []))
    assert_rows(
        score(documents(spark, ["a b", None]), empty_model),
        [(0, 3, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)],
    )
    assert score(documents(spark, []), empty_model).count() == 0
