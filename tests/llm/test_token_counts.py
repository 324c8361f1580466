import pytest

from pricelens.llm.token_counts import (
    TokenTotals,
    count_tokens,
    build_delete_deltas,
    inserted,
    build_update_deltas,
)
from pricelens.llm.tokenizing import Vocabulary
from pricelens.storage.files import Journal
from pricelens.storage.tables import CURRENT, literal_table
from tests.comparing import assert_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, make_dirty_table
from tests.llm.test_packing import reference_token_ids


@pytest.fixture
def counts(spark):
    schema = "source string, lang string, tokenizer_version string, n_tokens long"
    return lambda *rows: literal_table(spark, rows, schema)


@pytest.fixture
def totals(spark, tmp_path):
    return TokenTotals(spark, str(tmp_path))


def test_totals_match_reference_counts_for_each_tokenizer(spark, totals):
    expected = []
    for batch_id, file in enumerate(["byte_bpe_50k.json", "word_bpe_49k.json"]):
        vocabulary = Vocabulary.load(file)
        totals.commit(
            batch_id,
            inserted(
                count_tokens(
                    make_dirty_table(documents(spark, EDGE_CASE_TEXTS)), vocabulary
                )
            ),
        )
        num_tokens = sum(
            len(reference_token_ids(text, file)) for text in EDGE_CASE_TEXTS
        )
        expected.append(
            ("web", "en", vocabulary.version, 3 * len(EDGE_CASE_TEXTS), 3 * num_tokens)
        )
    assert_rows(totals.read(), expected)


def test_updates_and_deletes_adjust_totals_and_drop_empty_groups(totals, counts):
    old_rows = [("a", "en", "v1", 5), (None, None, "v1", 7)]
    totals.commit(
        0, inserted(counts(("a", "en", "v1", 10), *old_rows, ("b", "de", "v1", None)))
    )
    totals.commit(
        1,
        build_update_deltas(
            counts(*old_rows), counts(("a", "en", "v1", 8), (None, None, "v2", 6))
        ),
    )
    assert_rows(
        totals.read(),
        [("a", "en", "v1", 2, 18), (None, None, "v2", 1, 6), ("b", "de", "v1", 1, 0)],
    )
    totals.commit(
        2, build_delete_deltas(counts(("a", "en", "v1", 10), ("b", "de", "v1", None)))
    )
    assert_rows(totals.read(), [("a", "en", "v1", 1, 8), (None, None, "v2", 1, 6)])


def test_commits_are_idempotent_and_order_independent(spark, tmp_path, totals, counts):
    counts_df = counts(("a", "en", "v1", 10))
    deltas_by_batch = {
        0: inserted(counts_df),
        1: inserted(counts_df),
        2: build_delete_deltas(counts_df),
    }
    assert [
        totals.commit(batch_id, deltas_by_batch[batch_id])
        for batch_id in (2, 0, 2, 1, 0)
    ] == [True, True, False, True, False]
    assert_rows(TokenTotals(spark, str(tmp_path)).read(), [("a", "en", "v1", 1, 10)])
    assert Journal(spark, f"{tmp_path}/{CURRENT}").latest()["batches"] == [[0, 2]]


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(
    totals, counts, monkeypatch
):
    deltas_df = inserted(counts(("a", "en", "v1", 10)))
    totals.commit(0, deltas_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Journal, "append", lambda *_: 1 / 0)
        totals.commit(1, deltas_df)
    assert_rows(totals.read(), [("a", "en", "v1", 1, 10)])
    assert totals.commit(1, deltas_df)
    assert_rows(totals.read(), [("a", "en", "v1", 2, 20)])


def test_totals_are_empty_initially_and_after_empty_batch(spark, totals):
    assert totals.read().count() == 0
    assert totals.commit(
        0, inserted(count_tokens(documents(spark, []), Vocabulary.load()))
    )
    assert totals.read().count() == 0
