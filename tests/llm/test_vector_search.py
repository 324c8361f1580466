from math import floor, inf, isfinite, nan

import numpy as np
import pyarrow as pa
import pytest

from pricelens.llm import vector_search
from pricelens.llm.vector_search import build_index, quantize, search_top_k
from pricelens.storage.tables import literal_table
from tests.comparing import assert_rows
from tests.llm.made_up import make_dirty_table

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(embeddings: list, step: int, k: int) -> list[tuple]:
    valid_embeddings = (
        (n, v)
        for n, v in enumerate(embeddings)
        if v is not None and None not in v and all(map(isfinite, v))
    )
    vectors = {n: [floor(256 * x) for x in vector] for n, vector in valid_embeddings}
    rows = []
    for query_id in (n for n in vectors if n % step == 0):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], v)), n)
            for n, v in vectors.items()
            if n != query_id
        ]
        rows += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(
    ("dimensions", "block_values"), [(2, 1 << 19), (3, 500), (48, 6_000)]
)
def test_top_k_matches_brute_force(spark, dimensions, block_values):
    rng = np.random.default_rng(dimensions)
    embeddings = (
        (rng.normal(size=(500, dimensions)) * rng.uniform(0, 3, (500, 1)))
        .astype("f4")
        .tolist()
    )
    embeddings += [embeddings[0]] * 200 + [
        None,
        [],
        [0.0],
        [1.0, None],
        [nan],
        [inf, 1.0],
        [-inf],
        [1.0] * 60,
    ] * 7
    embeddings_df = make_dirty_table(
        literal_table(spark, enumerate(embeddings), EMBEDDING_SCHEMA), "vec_id"
    )
    index = build_index(quantize(embeddings_df), 8, block_values)
    result_df = search_top_k(
        index, index.table.filter("vec_id % 7 = 0"), 5, block_values // 2
    )
    assert_rows(result_df, brute_force_top_k(embeddings, 7, 5))


def test_upper_bounds_hold_and_prune_most_candidates_in_low_dimensions():
    vectors = np.random.default_rng(1).integers(-256, 256, (5_000, 3))
    block = vector_search._build_block_index(
        pa.table({"vec_id": range(5_000), "vector": list(vectors)}), pivots=16
    )
    upper_bound_fn = vector_search._make_upper_bound_fn(block, vectors)
    for query in vectors[:50]:
        upper_bounds = upper_bound_fn(query)
        scores = vectors @ query
        assert (upper_bounds >= scores).all() and np.mean(
            upper_bounds >= np.sort(scores)[-5]
        ) < 0.15


def test_handles_fewer_than_k_candidates_and_very_large_components(spark):
    embeddings = [[2.0**40], [-0.5], [2.0**41], [1e30]]
    index = build_index(
        quantize(literal_table(spark, enumerate(embeddings), EMBEDDING_SCHEMA))
    )
    expected = [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, -(2**55)),
        (1, 1, 0, -(2**55)),
        (1, 2, 2, -(2**56)),
    ]
    assert_rows(search_top_k(index, index.table.filter("vec_id < 2"), 5), expected)


@pytest.mark.parametrize("bits", [4, 9, 10, 11, 12, 24, 25, 26, 27, 29, 30])
def test_scores_are_exact_near_dtype_limits(bits):
    vectors = np.random.default_rng(bits).integers(2**bits - 9, 2**bits, (40, 5))
    table = pa.table({"vec_id": range(40), "vector": list(vectors)})
    result = vector_search._search_tile(
        vector_search._build_block_index(table, pivots=4), table.slice(0, 1), k=5
    )
    scores = vectors.astype(object) @ vectors[0].astype(object)
    top_k_ids = sorted(range(1, 40), key=lambda n: -scores[n])[:5]
    assert result.to_pylist() == [
        {"query_id": 0, "vec_id": n, "score": scores[n]} for n in top_k_ids
    ]


def test_empty_index_or_empty_queries_return_no_rows(spark):
    empty_index = build_index(quantize(literal_table(spark, [], EMBEDDING_SCHEMA)))
    populated_index = build_index(
        quantize(literal_table(spark, [(0, [1.0])], EMBEDDING_SCHEMA))
    )
    assert (
        search_top_k(empty_index, populated_index.table, 5).count()
        == search_top_k(populated_index, empty_index.table, 5).count()
        == 0
    )
