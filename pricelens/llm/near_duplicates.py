"""Near-duplicate detection using bottom-k MinHash sketches (Broder, 1997).

1. Shingles are hashed with a single hash function; a document's sketch is its k smallest hashes.
2. Documents with identical shingle sets are represented by the one with the lowest doc_id.
3. Prefix filtering adds each sketch to the posting lists of its rarest shared values, so that any two sketches with
   enough overlap share a list. This keeps boilerplate common to unrelated documents out of the inverted index.
4. Candidates are grouped into blocks of bounded size. Each task takes two blocks, filters their pairs by the
   union-sketch estimate, verifies the rest on the full shingle sets, and returns a spanning forest instead of pairs.
5. The first pass compares each block with one other, which connects a cluster of duplicates in linear work. The second
   pass compares documents that share a posting list but not yet a component, so blocking loses no matches.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pricelens.llm.arrays import (
    RaggedArray,
    concat_ranges,
    sorted_unique,
    split_text_batches,
)
from pricelens.llm.bulk import in_bulk
from pricelens.llm.components import connected_components
from pricelens.llm.rows import deduplicate_by_id, get_texts_by_id, exclude_ids
from pricelens.llm.words import shingles, split_words
from pricelens.storage.scratch import keeps_only_result, lookup_side, materialize, weigh

# Fixed overhead added to each document's shingle count, so the block weight also bounds the documents per block.
_DOCUMENT_WEIGHT = 1_000
# Branching factor of the tree that connects a family's blocks in the first pass.
_FAN_OUT = 16


class SimilarityConfig:
    """Jaccard similarity threshold for near duplicates, and the sketch overlap a candidate pair must reach.

    At least `least_agreement` values of a full union sketch must be in both sets. This is the binomial quantile
    that a pair at the threshold fails to reach with probability at most `miss_probability`.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        sketch_size: int = 64,
        miss_probability: float = 1e-9,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        self.shingle_words = shingle_words
        self.sketch_size = k = sketch_size
        self.ratio = t = Fraction(threshold).limit_denominator(10**6)
        cdf = accumulate(
            comb(k, matches) * t**matches * (1 - t) ** (k - matches)
            for matches in range(k + 1)
        )
        self.least_agreement = sum(
            probability <= miss_probability for probability in cdf
        )
        if not self.least_agreement:
            raise ValueError(
                "sketches of this size cannot keep the miss chance at this threshold"
            )

    def reached(
        self, overlap: Column | np.ndarray, total: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether overlap / total meets the threshold, using integer arithmetic."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return overlap * denominator >= total * numerator


@in_bulk
@keeps_only_result
def duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = 300_000,
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, n_shingles, component_id, kept) per document.

    `component_id` is the lowest doc_id in the document's connected component. Texts are split on ASCII whitespace, with
    A-Z lowercased. A text shorter than a shingle yields one shingle; a null or blank text yields none and matches
    nothing. IDs are handled as in `rows.deduplicate_by_id`. `block_weight`, roughly the number of shingles per block,
    controls task size and does not affect the result.
    """
    texts = get_texts_by_id(docs)
    schema = "doc_id long, n_shingles long, fingerprint binary, sketch array<long>"
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, similarity), schema)
    )
    non_empty = sketches.filter("n_shingles > 0")
    exact_duplicates = lookup_side(_find_duplicate_shingle_sets(non_empty))
    candidates = materialize(
        _build_index_entries(
            non_empty.join(exact_duplicates, "doc_id", "left_anti"), similarity
        )
    )
    candidate_texts = texts.join(
        lookup_side(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    sets = materialize(
        candidate_texts.mapInArrow(
            partial(_compute_shingle_batches, similarity),
            "doc_id long, shingles array<long>",
        )
    )
    components = _CandidateMatcher(sets, similarity, block_weight).components(
        candidates
    )
    return (
        sketches.join(exact_duplicates, "doc_id", "left")
        .withColumn("node", coalesce("first_id", "doc_id"))
        .join(lookup_side(components), "node", "left")
        .select(
            "doc_id", "n_shingles", coalesce("component", "node").alias("component_id")
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest doc_id in each `duplicate_classes` cluster, with all its columns."""
    return exclude_ids(
        deduplicate_by_id(docs), duplicate_classes(docs, similarity).filter("NOT kept")
    )


def _build_shingle_sets(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> list[np.ndarray]:
    return [
        sorted_unique(row)
        for row in shingles(split_words(batch["text"]), similarity.shingle_words).rows()
    ]


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        sets = _build_shingle_sets(batch, similarity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(values) for values in sets],
                "fingerprint": [
                    hashlib.blake2b(values, digest_size=16).digest() for values in sets
                ],
                "sketch": pa.array(
                    [values[: similarity.sketch_size] for values in sets],
                    pa.list_(pa.int64()),
                ),
            }
        )


def _compute_shingle_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        sets = pa.array(_build_shingle_sets(batch, similarity), pa.list_(pa.int64()))
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": sets})


def _find_duplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return (doc_id, first_id) for documents with the same shingle set as a document with a lower ID."""
    groups = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    duplicates = sketches.join(
        lookup_side(groups.filter("copies > 1").drop("copies")), "fingerprint"
    )
    return duplicates.filter("doc_id != first_id").select("doc_id", "first_id")


def _build_index_entries(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (doc_id, n_shingles, lists, rarest) for documents that share enough sketch values with other documents.

    Prefix filtering: two sketches with n values in common still share one after each drops its n - 1 most frequent
    values. `lists` holds the remaining values, rarest first, and `rarest` counts the sketches containing the first.
    """
    postings = sketches.select("doc_id", "n_shingles", explode("sketch").alias("value"))
    shared_values = materialize(postings.groupBy("value").count().filter("count > 1"))
    numerator, denominator = similarity.ratio.as_integer_ratio()
    min_overlap = least(
        lit(similarity.least_agreement),
        ceil(col("n_shingles") * numerator / denominator),
    )
    prefix = F.slice("shared.value", 1, size("shared") - min_overlap.cast("int") + 1)
    return (
        postings.join(shared_values.hint("merge"), "value")
        .groupBy("doc_id", "n_shingles")
        .agg(sort_array(collect_list(struct("count", "value"))).alias("shared"))
        .filter(size("shared") >= min_overlap)
        .select(
            "doc_id",
            "n_shingles",
            prefix.alias("lists"),
            col("shared.count")[0].alias("rarest"),
        )
    )


def _assign_candidate_families(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the candidates with a `family` blocking key, and the distinct (value, family) postings.

    Similar documents tend to share a family. Documents are first grouped by their longest posting list; each group
    then takes the lowest key among the groups it shares a posting list with.
    """
    grouped = candidates.withColumn("longest", element_at("lists", -1))
    postings = materialize(
        grouped.select(explode("lists").alias("value"), "longest").distinct()
    )
    min_keys = lookup_side(
        postings.groupBy("value").agg(F.min("longest").alias("lowest"))
    )
    families = lookup_side(
        postings.join(min_keys, "value")
        .groupBy("longest")
        .agg(F.min("lowest").alias("family"))
    )
    members = grouped.join(families, "longest").selectExpr(
        "doc_id", "n_shingles", "family", "rarest", "lists[0] value"
    )
    return members, materialize(
        postings.join(families, "longest").select("value", "family").distinct()
    )


def _block(group_col: str, part: Column) -> Column:
    return xxhash64(group_col, part.cast("long"))


@dataclass(frozen=True)
class _CandidateMatcher:
    """Compares candidates from the inverted index, one tile (a pair of blocks) at a time."""

    sets: DataFrame
    similarity: SimilarityConfig
    block_weight: int

    def components(self, candidates: DataFrame) -> DataFrame:
        docs, postings = _assign_candidate_families(candidates)
        members = materialize(self._in_blocks(docs, "family"))
        components = connected_components(
            self._links(members, self._spanning_tiles(members, postings))
        )

        joined = members.join(
            lookup_side(components.toDF("doc_id", "component")), "doc_id", "left"
        )
        labelled = joined.withColumn("component", coalesce("component", "doc_id"))
        unresolved_lists = weigh(self._open_lists(labelled, postings))
        if not unresolved_lists.rows:
            return components
        unresolved_docs = labelled.join(
            lookup_side(unresolved_lists.table.select("family").distinct()), "family"
        )
        members = materialize(
            self._in_sides(self._within_reach(unresolved_docs.drop("parts", "part")))
        )
        edges = self._links(
            members, self._remaining_tiles(members, unresolved_lists.table)
        )
        return connected_components(components.union(edges))

    def _share_of_block(self) -> Column:
        return (col("n_shingles") + _DOCUMENT_WEIGHT) / self.block_weight

    def _in_blocks(self, docs: DataFrame, group_col: str) -> DataFrame:
        """Hash-partition each group into blocks according to its total weight, adding `parts`, `part` and `block`.

        Documents in a short posting list stay in one block, so duplicates of a page are compared even when many
        pages share its template.
        """
        block_counts = docs.groupBy(group_col).agg(
            least(ceil(F.sum(self._share_of_block())), count("*")).alias("parts")
        )
        partition_key = when(
            col("rarest") * self._share_of_block() <= 0.5, col("value")
        ).otherwise(col("doc_id"))
        return (
            docs.join(lookup_side(block_counts.filter("parts > 1")), group_col, "left")
            .fillna({"parts": 1})
            .withColumn("part", pmod(xxhash64(partition_key), "parts"))
            .withColumn("block", _block(group_col, col("part")))
        )

    @staticmethod
    def _spanning_tiles(members: DataFrame, postings: DataFrame) -> DataFrame:
        """Return just enough tiles to connect the blocks of each family and the families of each posting list."""
        family_tiles = members.select(
            _block("family", floor(col("part") / _FAN_OUT)), "block"
        )
        heads = postings.groupBy("value").agg(
            F.min("family").alias("head"), count("*").alias("families")
        )
        family_pairs = postings.join(
            lookup_side(heads.filter("families > 1")), "value"
        ).filter("family != head")
        return family_tiles.union(
            family_pairs.select(_block("head", lit(0)), _block("family", lit(0)))
        )

    @staticmethod
    def _open_lists(members: DataFrame, postings: DataFrame) -> DataFrame:
        """Return (value, family) for posting lists that may span multiple components and did not fit in one tile."""
        family_aggs = [
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.max("parts").alias("parts"),
        ]
        posting_lists = postings.join(
            lookup_side(members.groupBy("family").agg(*family_aggs)), "family"
        ).groupBy("value")
        unresolved = posting_lists.agg(
            expr("min(low) < max(high) AND sum(parts) > 2 AS open")
        ).filter("open")
        return postings.join(lookup_side(unresolved), "value", "left_semi")

    def _within_reach(self, docs: DataFrame) -> DataFrame:
        """Keep documents that share enough shingles with other components for a match to be possible.

        Shingles are pre-aggregated by block, giving one row per (block, shingle) rather than per document.
        """
        assignments = lookup_side(docs.select("doc_id", "block", "component"))
        blocks = self.sets.join(assignments, "doc_id").groupBy("block")
        block_shingles = materialize(
            blocks.applyInArrow(
                _aggregate_block_shingles,
                "block long, shingle long, low long, high long",
            )
        )
        cross_component = (
            block_shingles.groupBy("shingle")
            .agg(expr("min(low) < max(high) AS foreign"))
            .filter("foreign")
        )
        shared = block_shingles.join(
            lookup_side(cross_component.select("shingle")), "shingle", "left_semi"
        ).select("block", "shingle")
        counts = blocks.cogroup(shared.groupBy("block")).applyInArrow(
            _count_matching_shingles, "doc_id long, count long"
        )
        meets_threshold = self.similarity.reached(col("count"), col("n_shingles"))
        return (
            docs.join(lookup_side(counts), "doc_id")
            .filter(meets_threshold)
            .drop("count")
        )

    def _in_sides(self, docs: DataFrame) -> DataFrame:
        """Assign second-pass blocks. A large component is one `side`, whose blocks need no comparison with each other."""
        components = docs.groupBy("component").agg(
            (F.sum(self._share_of_block()) >= 1).alias("connected")
        )
        grouped = (
            docs.join(lookup_side(components.filter("connected")), "component", "left")
            .fillna({"connected": False})
            .withColumn("group", expr("if(connected, xxhash64(component), family)"))
        )
        return self._in_blocks(grouped, "group").withColumn(
            "side", expr("if(connected, group, block)")
        )

    @staticmethod
    def _remaining_tiles(members: DataFrame, unresolved_lists: DataFrame) -> DataFrame:
        """Return the tiles between all sides whose families share an unresolved posting list."""
        sides = lookup_side(members.select("family", "side", "connected").distinct())
        postings = weigh(
            unresolved_lists.join(sides, "family").drop("family").distinct()
        )
        side_pairs = (
            postings.table.join(
                postings.as_join_side().select(
                    "value", col("side").alias("other_side")
                ),
                "value",
            )
            .filter("side < other_side OR (side = other_side AND NOT connected)")
            .select("side", "other_side")
            .distinct()
        )
        blocks = lookup_side(members.select("side", "block").distinct())
        tiles = side_pairs.join(blocks, "side").join(
            blocks.toDF("other_side", "other_block"), "other_side"
        )
        return tiles.select("block", "other_block")

    def _links(self, members: DataFrame, tiles: DataFrame) -> DataFrame:
        both_blocks = explode(array_distinct(array("left", "right"))).alias("block")
        tile_blocks = (
            tiles.toDF("left", "right").distinct().select("left", "right", both_blocks)
        )
        tile_docs = (
            members.select("doc_id", "block")
            .join(lookup_side(tile_blocks), "block")
            .drop("block")
        )
        similarity = self.similarity
        return (
            tile_docs.join(self.sets.hint("merge"), "doc_id")
            .groupBy("left", "right")
            .applyInArrow(
                lambda tile: _build_spanning_forest(tile, similarity),
                "node long, other long",
            )
        )


def _aggregate_block_shingles(block: pa.Table) -> pa.Table:
    """Return each distinct shingle in a block with the minimum and maximum ID of the components containing it."""
    parent_rows = block.select(["block", "component"]).take(
        pc.list_parent_indices(block["shingles"])
    )
    exploded = parent_rows.append_column("shingle", pc.list_flatten(block["shingles"]))
    grouped = exploded.group_by(["block", "shingle"], use_threads=False)
    component_ranges = grouped.aggregate([("component", "min"), ("component", "max")])
    return component_ranges.rename_columns(
        {"component_min": "low", "component_max": "high"}
    )


def _count_matching_shingles(block: pa.Table, chosen: pa.Table) -> pa.Table:
    """Count how many shingles of each document in a block appear in `chosen`."""
    sets = RaggedArray.from_arrow(block["shingles"])
    counts = RaggedArray(
        np.isin(sets.values, chosen["shingle"].to_numpy()), sets.offsets
    ).sums(np.int64)
    return pa.table({"doc_id": block["doc_id"], "count": counts})


def _build_spanning_forest(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Link each document in a tile to the lowest doc_id in its component, skipping pairs that are already connected."""
    tile = tile.sort_by("doc_id")
    hashes = RaggedArray.from_arrow(tile["shingles"])
    unique_hashes, codes = np.unique(hashes.values, return_inverse=True)
    sets = RaggedArray(codes, hashes.offsets)
    sizes = hashes.lengths
    sketch_lengths = np.minimum(sizes, similarity.sketch_size)
    sketches = np.full((len(tile), similarity.sketch_size), len(unique_hashes))
    sketches[np.arange(similarity.sketch_size) < sketch_lengths[:, None]] = codes[
        concat_ranges(sets.offsets[:-1], sketch_lengths)
    ]

    roots = np.arange(len(tile))
    positions = np.full(len(unique_hashes) + 1, -1)
    for row, doc_shingles in enumerate(sets.rows()):
        candidates = row + np.flatnonzero(roots[row:] != roots[row])
        if not len(candidates):
            continue
        positions[doc_shingles] = np.arange(len(doc_shingles))
        candidates = candidates[
            _sketches_agree(
                positions[sketches[candidates]],
                sketch_lengths[row] + sketch_lengths[candidates],
                similarity,
            )
        ]
        candidate_sets = sets.take(candidates)
        overlap = RaggedArray(
            positions[candidate_sets.values] >= 0, candidate_sets.offsets
        ).sums(np.int64)
        matches = candidates[
            similarity.reached(overlap, len(doc_shingles) + sizes[candidates] - overlap)
        ]
        roots_to_merge = np.append(roots[matches], roots[row])
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        positions[doc_shingles] = -1
    ids = tile["doc_id"].to_numpy()
    return pa.table({"node": ids, "other": ids[roots]}).filter(ids != ids[roots])


def _sketches_agree(
    positions: np.ndarray, combined_lengths: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return a mask of the candidates that pass the union-sketch test against one document.

    `positions[i, j]` is the index of the j-th value of sketch i in the document's sorted set, or -1 if absent.
    `combined_lengths[i]` is the sum of both sketch lengths. The fraction of the union's k smallest values that are in
    both sets estimates the Jaccard similarity, and is exact if the union has fewer than k values.
    """
    k = similarity.sketch_size
    in_both = (positions >= 0) & (positions < k)
    union_rank = positions + np.arange(k) + 1 - np.cumsum(in_both, axis=1)
    overlap = (in_both & (union_rank < k)).sum(axis=1)
    union_size = np.minimum(combined_lengths - in_both.sum(axis=1), k)
    return (overlap >= similarity.least_agreement) | similarity.reached(
        overlap, union_size
    )
