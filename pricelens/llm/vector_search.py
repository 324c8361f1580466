"""Exact top-k inner product search using pivot tables (LAESA: Micó, Oncina and Vidal, 1994).

The index stores each vector's distance to the pivots of its block. By the triangle inequality, max |d(q, p) - d(x, p)|
is a lower bound on d(q, x). Since 2 q.x = |q|^2 + |x|^2 - d(q, x)^2, this gives an upper bound on the score. Candidates
are scored in descending order of upper bound until no remaining bound reaches the k-th best score.

Each task searches one index block for one query block, so neither side has to fit in memory in full. Pruning depends on
the data: it skips nearly all candidates at low intrinsic dimensionality and almost none at very high dimensionality.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

from pricelens.llm.arrays import RaggedArray
from pricelens.llm.rows import deduplicate_by_id
from pricelens.storage.scratch import materialize, measure

# Below this magnitude, the sum or difference of two values cannot overflow int64.
_SAFE, _LONG = 2.0**62, np.iinfo(np.int64)
# Dtypes, fastest first, each with a conservative limit below which it represents every integer exactly.
_EXACT_DTYPE_LIMITS = {
    np.float32: 2.0**23,
    np.float64: 2.0**52,
    np.int64: _SAFE,
    object: np.inf,
}
# Upper bounds are computed in floating point, so they are padded by far more than the rounding error.
_ROUNDING_MARGIN = 1e-9
_FIRST_ROUND, _ROUND_GROWTH = 32, 4


@dataclass(frozen=True)
class PivotIndex:
    """A materialized table of (block, vec_id, vector, pivot_no, distances) and its block count."""

    table: DataFrame
    blocks: int


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return (vec_id, vector), quantizing each component x of `embedding` to floor(scale * x).

    A vector is dropped if it is null or has a component that is null, non-finite or exceeds 62 bits after scaling.
    Ids are deduplicated with `rows.deduplicate_by_id`.
    """
    deduped = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    valid = deduped.filter(forall(scaled, lambda x: F.abs(x) < _SAFE))
    return valid.select("vec_id", transform(scaled, lambda x: floor(x)).alias("vector"))


def build_index(
    vectors: DataFrame, pivots: int = 16, block_values: int = 1 << 19
) -> PivotIndex:
    """Index integer vectors (vec_id, vector), hash-partitioned into blocks of about `block_values` components."""
    partitioned, num_blocks = _in_blocks(vectors, "block", block_values)
    schema = "block long, vec_id long, vector array<long>, pivot_no long, distances array<double>"
    indexed = partitioned.groupBy("block").applyInArrow(
        lambda block: _build_block_index(block, pivots), schema
    )
    return PivotIndex(materialize(indexed), num_blocks)


def search_top_k(
    index: PivotIndex, queries: DataFrame, k: int, block_values: int = 1 << 19
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to k highest inner products per query (vec_id, vector).

    A query never matches its own id. Ties are broken by the smaller vec_id. When vectors differ in length, the shorter
    one is zero-padded. Scores are clamped to the int64 range.
    """
    partitioned, num_query_blocks = _in_blocks(queries, "query_block", block_values)
    tile_keys = ["block", "query_block"]
    grouped_candidates = index.table.withColumn(
        "query_block", _explode_range(num_query_blocks)
    ).groupBy(tile_keys)
    grouped_queries = partitioned.withColumn(
        "block", _explode_range(index.blocks)
    ).groupBy(tile_keys)
    matches = grouped_candidates.cogroup(grouped_queries).applyInArrow(
        lambda block, query_block: _search_tile(block, query_block, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _in_blocks(
    vectors: DataFrame, name: str, block_values: int
) -> tuple[DataFrame, int]:
    df, metrics = measure(
        vectors.select("vec_id", "vector"), values=zeroifnull(F.sum(size("vector") + 1))
    )
    num_blocks = max(ceil(metrics["values"] / block_values), 1)
    return (
        df.select(
            pmod(xxhash64("vec_id"), lit(num_blocks)).alias(name), "vec_id", "vector"
        ),
        num_blocks,
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1).cast("long")))


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table to a matrix with one vector per row, zero-padded to a common width."""
    vectors = [RaggedArray.from_arrow(table["vector"]) for table in tables]
    width = max(rows.lengths.max(initial=0) for rows in vectors)
    matrices = [np.zeros((len(table), width), np.int64) for table in tables]
    for matrix, rows in zip(matrices, vectors, strict=True):
        matrix[np.arange(width) < rows.lengths[:, None]] = rows.values
    return matrices


def _euclidean_distances(vectors: np.ndarray, point: np.ndarray | int) -> np.ndarray:
    differences = (vectors - point).astype(float)
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _build_block_index(block: pa.Table, pivots: int) -> pa.Table:
    """Select pivots by farthest-first traversal and record every vector's distance to each pivot."""
    block = block.sort_by("vec_id")
    (vectors,) = _to_padded_matrices(block)
    pivot_no, columns = np.full(len(block), -1), []
    min_distances = np.full(len(block), np.inf)
    while len(columns) < pivots and min_distances.max() > 0:
        pivot_no[min_distances.argmax()] = len(columns)
        columns.append(_euclidean_distances(vectors, vectors[min_distances.argmax()]))
        min_distances = np.minimum(min_distances, columns[-1])
    distances = RaggedArray.of_lengths(
        np.column_stack(columns).ravel(), np.full(len(block), len(columns))
    )
    return block.append_column("pivot_no", pa.array(pivot_no)).append_column(
        "distances", distances.to_arrow()
    )


def _search_tile(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if len(block):
        vectors, points = _to_padded_matrices(block, queries)
        ids = block["vec_id"].to_numpy()
        upper_bound_fn = _make_upper_bound_fn(block, vectors)
        max_norm = _euclidean_distances(vectors, 0).max()
        cast_vectors = cache(vectors.astype)
        for query_id, point in zip(queries["vec_id"].to_pylist(), points, strict=True):
            upper_bounds = upper_bound_fn(point)
            order = np.argsort(-upper_bounds)
            # By Cauchy-Schwarz, no partial sum of an inner product exceeds the product of the two norms.
            exact_dtype = _select_exact_dtype(max_norm * np.linalg.norm(point))
            score_fn = partial(
                _inner_products, cast_vectors(exact_dtype), point.astype(exact_dtype)
            )
            top_ids, scores = _top_k_with_pruning(
                score_fn, ids, order[ids[order] != query_id], upper_bounds, k
            )
            matches.append(np.stack([np.full(len(scores), query_id), top_ids, scores]))
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])


def _make_upper_bound_fn(
    block: pa.Table, vectors: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps a query to an upper bound on its score against each vector in the block."""
    pivot_table = np.ascontiguousarray(
        RaggedArray.from_arrow(block["distances"]).values.reshape(len(block), -1).T
    )
    pivots = vectors[np.argsort(block["pivot_no"].to_numpy())[-len(pivot_table) :]]
    norms_sq = _euclidean_distances(vectors, 0) ** 2
    max_sq = norms_sq.max()
    diffs = np.empty_like(pivot_table)

    def compute_upper_bounds(point: np.ndarray) -> np.ndarray:
        query_sq = np.linalg.norm(point) ** 2
        np.subtract(
            pivot_table, _euclidean_distances(pivots, point)[:, None], out=diffs
        )
        min_dist = np.abs(diffs, out=diffs).max(axis=0)
        return np.maximum(
            (query_sq + norms_sq - min_dist**2) / 2
            + _ROUNDING_MARGIN * (query_sq + max_sq),
            _LONG.min,
        )

    return compute_upper_bounds


def _select_exact_dtype(max_magnitude: float) -> type:
    return next(
        dtype for dtype, limit in _EXACT_DTYPE_LIMITS.items() if max_magnitude < limit
    )


def _inner_products(
    vectors: np.ndarray, point: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    products = vectors.take(rows, axis=0) @ point
    return (
        products.clip(_LONG.min, _LONG.max) if products.dtype == object else products
    ).astype(np.int64)


def _top_k_with_pruning(
    score_fn: Callable[[np.ndarray], np.ndarray],
    ids: np.ndarray,
    candidates: np.ndarray,
    bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score candidates, presorted by descending upper bound, in growing batches until none can enter or tie the top k."""
    top_ids = top_scores = np.empty(0, np.int64)
    threshold, batch_size = _LONG.min, _FIRST_ROUND
    while len(candidates) and bounds[candidates[0]] >= threshold:
        rows = candidates[:batch_size]
        candidates = candidates[batch_size:]
        rows = rows[bounds[rows] >= threshold]
        batch_scores = score_fn(rows)
        top_ids = np.append(top_ids, ids[rows[batch_scores >= threshold]])
        top_scores = np.append(top_scores, batch_scores[batch_scores >= threshold])
        top_indices = np.lexsort((top_ids, -top_scores))[:k]
        top_ids = top_ids[top_indices]
        top_scores = top_scores[top_indices]
        if len(top_scores) == k > 0:
            threshold = top_scores[-1]
        batch_size *= _ROUND_GROWTH
    return top_ids, top_scores
