from collections import defaultdict
from random import Random

import pytest

from pricelens.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from pricelens.storage.tables import literal_table
from tests.comparing import assert_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_dirty_table,
    with_conflicting_columns,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def benchmark(spark, items):
    return literal_table(spark, items, "item_id long, text string")


def brute_force_overlaps(texts, items) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text, WORD_PATTERN)
        for start in range(
            max(len(words) - 9, bool(words)) if item_id is not None else 0
        ):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    rows = []
    for doc_id, words in enumerate(words_of(text, WORD_PATTERN) for text in texts):
        spans = [
            (n, n + length)
            for length in lengths
            for n in range(len(words) - length + 1)
        ]
        matches = {
            span: item_ids_by_ngram[ngram]
            for span in spans
            if (ngram := tuple(words[slice(*span)])) in item_ids_by_ngram
        }
        matched_positions = {position for span in matches for position in range(*span)}
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(set().union(*matches.values())),
            )
        )
    return rows


@pytest.mark.parametrize("shard_bytes", [8 << 20, 1_500])
def test_overlaps_match_brute_force(spark, shard_bytes):
    rng = Random(1)
    items = [(n, prose(rng, rng.randrange(4, 25), vocabulary=6)) for n in range(30)]
    items += [
        (30, "ONE"),
        (31, "again " * 12),
        (32, None),
        (33, "?!"),
        (None, "two words"),
        (3, "ÉCOLE"),
        *items[:2],
    ]
    items += [(100, items[5][1])]
    texts = [
        prose(rng, rng.randrange(200), vocabulary=6) for _ in range(60)
    ] + EDGE_CASE_TEXTS
    for n, text in items[:30]:
        texts.append(
            f"{prose(rng, n % 3)} {text.upper().replace(' ', ', ')}.{prose(rng, n % 2)}"
        )
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), shard_bytes=shard_bytes
    )
    assert_rows(result_df.drop("spans"), brute_force_overlaps(texts, items))


def test_spans_are_merged_and_do_not_cross_document_boundaries(spark):
    words = TWELVE_WORDS.split()
    texts = [
        f"a {TWELVE_WORDS} b c {TWELVE_WORDS} {TWELVE_WORDS}",
        " ".join(words[:6]),
        " ".join(words[6:]),
        " ".join(words[:9]),
    ]
    result_df = find_contamination(
        documents(spark, texts).coalesce(1), benchmark(spark, [(1, TWELVE_WORDS)])
    )
    assert {row.doc_id: row.spans for row in result_df.collect()} == {
        0: [(1, 13), (15, 39)],
        1: [],
        2: [],
        3: [],
    }


def test_lower_containment_tolerates_one_substitution_at_any_position(spark):
    words = TWELVE_WORDS.split()[:10]
    texts = [" ".join([*words[:n], "changed", *words[n + 1 :]]) for n in range(10)] + [
        "one two x four five x 7 8 9 10"
    ]
    benchmark_df = benchmark(spark, [(1, " ".join(words))])
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, MatchConfig(containment=0.6)
    )
    assert_rows(result_df.select("doc_id", "n_hit"), enumerate([10] * 10 + [0]))


def test_drop_contaminated_keeps_clean_documents_and_all_columns(spark):
    docs_df = make_dirty_table(documents(spark, [TWELVE_WORDS, "clean", None]))
    clean_df = drop_contaminated(
        docs_df, with_conflicting_columns(benchmark(spark, [(1, TWELVE_WORDS)]))
    )
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [1, 2]


def test_empty_tables(spark):
    assert_rows(
        find_contamination(documents(spark, [TWELVE_WORDS]), benchmark(spark, [])),
        [(0, 12, [], 0, [])],
    )
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, TWELVE_WORDS)])
        ).count()
        == 0
    )
