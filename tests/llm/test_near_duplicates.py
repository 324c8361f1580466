from itertools import combinations
from random import Random

import pytest

from pricelens.llm import near_duplicates
from pricelens.llm.components import connected_components
from pricelens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from pricelens.storage.scratch import BROADCAST_LIMIT_SETTING
from pricelens.storage.tables import literal_table
from tests.comparing import assert_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_dirty_table,
    words_of,
)


def reference_connected_components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low != high:
            component_ids = {
                node: low if label == high else label
                for node, label in component_ids.items()
            }
    return component_ids


def brute_force_near_duplicates(
    texts: list[str | None], threshold_pct: int
) -> list[tuple]:
    shingle_sets = [
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, bool(w)))}
        for w in map(words_of, texts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b) and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    return [
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in reference_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_corpus() -> list[str | None]:
    """Build a shuffled corpus for near-duplicate detection.

    It contains edited copies above and below the similarity threshold, a chain of successive edits,
    texts with a shared passage, and unrelated texts.
    """
    rng = Random(1)
    original = prose(rng, 130)
    passage = prose(rng, 80)
    chain = [prose(rng, 90)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *(apply_random_edits(rng, original, rng.randrange(5)) for _ in range(150)),
        *(f"{passage} {prose(rng, rng.randrange(1, 40))}" for _ in range(60)),
        *(prose(rng, rng.randrange(1, 300)) for _ in range(40)),
        *chain,
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("percent", "block_weight"), [(85, 300_000), (85, 6_000), (80, 20_000)]
)
def test_duplicate_classes_match_brute_force_regardless_of_block_size(
    spark, percent, block_weight
):
    texts = make_near_duplicate_corpus()
    result_df = duplicate_classes(
        documents(spark, texts), SimilarityConfig(percent / 100), block_weight
    )
    assert_rows(result_df, brute_force_near_duplicates(texts, percent))


def test_similarity_threshold_is_inclusive_and_exact(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    texts = [
        make_text("a", 20),
        make_text("a", 17),
        make_text("b", 2_000),
        make_text("b", 1_700),
        make_text("c", 2_000),
        make_text("c", 1_699),
    ]
    result_df = duplicate_classes(documents(spark, texts), SimilarityConfig(0.85))
    assert_rows(
        result_df.select("doc_id", "component_id"), enumerate([0, 0, 2, 2, 4, 5])
    )


@pytest.mark.parametrize(("own_words", "classes"), [(0, 1), (60, 300)])
def test_tile_count_is_linear_for_duplicated_or_templated_pages(
    spark, monkeypatch, own_words, classes
):
    rng = Random(2)
    tile_counts = []
    original_links = near_duplicates._CandidateMatcher._links
    template = prose(rng, 200)
    pages = [f"{template} {prose(rng, own_words)} page{n}" for n in range(300)]
    texts = pages + [f"{page} again" for page in pages]

    def links_spy(matcher, members_df, tiles_df):
        tile_counts.append(tiles_df.distinct().count())
        return original_links(matcher, members_df, tiles_df)

    monkeypatch.setattr(near_duplicates._CandidateMatcher, "_links", links_spy)
    result_df = duplicate_classes(documents(spark, texts), block_weight=12_000)
    assert result_df.filter("kept").count() == classes
    assert sum(tile_counts) < 100


def test_deduplication_keeps_one_row_per_class_and_all_columns(spark):
    docs_df = make_dirty_table(
        documents(spark, {7: "the same", 3: "The  same", 5: None, 6: None, -1: "other"})
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [-1, 3, 5, 6]


def test_empty_table_has_no_duplicate_classes(spark):
    assert duplicate_classes(documents(spark, [])).count() == 0


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="miss chance"):
        SimilarityConfig(threshold=0.2, sketch_size=8)


def test_connected_components_of_path_and_star_graphs_with_broadcast_disabled(
    spark, configure
):
    configure(BROADCAST_LIMIT_SETTING, -1)
    path = Random(3).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(100, 300)),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        literal_table(spark, [*edges, (None, 1)], "a long, b long")
    )
    assert_rows(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )
