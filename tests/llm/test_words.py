import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.llm.arrays import split_text_batches
from pricelens.llm.words import ASCII_NON_ALPHANUMERIC, shingles, split_words
from tests.llm.made_up import EDGE_CASE_TEXTS, words_of

TEXTS = st.lists(st.none() | st.text("aAbéÉ.\x00 \n\u00a0😀", max_size=60), max_size=6)


def assert_one_to_one_mapping(hashed, token_rows: list[list]) -> None:
    assert hashed.lengths.tolist() == list(map(len, token_rows))
    pairs = set(
        zip(
            hashed.values.tolist(),
            (token for row in token_rows for token in row),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({token_hash for token_hash, _ in pairs})
        == len({token for _, token in pairs})
    )


@settings(deadline=None)
@given(TEXTS)
def test_hashes_map_one_to_one_to_words(texts):
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    assert_one_to_one_mapping(split_words(batch), [words_of(text) for text in texts])
    alphanumeric = [
        words_of(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+") for text in texts
    ]
    assert_one_to_one_mapping(split_words(batch, ASCII_NON_ALPHANUMERIC), alphanumeric)


@settings(deadline=None)
@given(TEXTS)
def test_shingles_do_not_cross_text_boundaries(texts):
    expected = [
        [tuple(w[n : n + 3]) for n in range(max(len(w) - 2, bool(w)))]
        for w in map(words_of, texts)
    ]
    assert_one_to_one_mapping(
        shingles(split_words(pa.array(texts, pa.string())), 3), expected
    )


def test_long_words_differing_in_last_character_get_distinct_hashes():
    assert_one_to_one_mapping(
        split_words(pa.array(EDGE_CASE_TEXTS)), list(map(words_of, EDGE_CASE_TEXTS))
    )


def test_split_text_batches_preserves_rows_and_order():
    batches = list(
        split_text_batches([pa.record_batch({"text": EDGE_CASE_TEXTS})], limit=1_000)
    )
    assert (
        len(batches) > 1
        and [text for batch in batches for text in batch["text"].to_pylist()]
        == EDGE_CASE_TEXTS
    )
