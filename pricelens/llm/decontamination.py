"""Detect benchmark contamination with a prefix-filtered set similarity join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is a set of positional shingles. A text that contains m of a window's n shingles must
contain at least one of any n - m + 1 of them, so only the n - m + 1 rarest in the corpus are indexed. When a document
contains an indexed shingle, its position gives a candidate start offset for the window. Candidates that fit within
the document are then verified word by word.

Documents are never shuffled. The benchmark is sent to the tasks in size-bounded shards, and each shard requires two
corpus scans: one to count shingle frequencies and one to run the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from pricelens.llm.arrays import (
    RaggedArray,
    hash_columns,
    chunk_by_weight,
    concat_ranges,
    sorted_unique,
    split_text_batches,
)
from pricelens.llm.bulk import in_bulk
from pricelens.llm.rows import deduplicate_by_id, get_texts_by_id, exclude_ids
from pricelens.llm.words import ASCII_NON_ALPHANUMERIC, sliding_hashes, split_words
from pricelens.storage.scratch import materialize, weigh

_CANDIDATE_BATCH_SIZE = 200_000
_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark windows against documents.

    A window matches a span of equal length if at least a `containment` fraction of its shingles match by position.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if (
            not 0 < self.containment <= 1
            or min(self.window_words, self.shingle_words) < 1
        ):
            raise ValueError(
                "containment must be above 0 and at most 1, and windows and shingles need a word"
            )


@in_bulk
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the benchmark matches for each document as (doc_id, n_words, spans, n_hit, item_ids).

    `spans` holds the end-exclusive word ranges covered by matching windows, and `n_hit` counts the words in them.

    Text is split on non-alphanumeric ASCII characters, and A-Z is lowercased. An item shorter than a window is treated
    as a single window. Null texts have no words, and items with no words or no ID never match. Rows that share an
    item_id are texts of the same item. Document IDs are handled as in `rows.deduplicate_by_id`. `shard_bytes` limits
    how much of the benchmark is held in memory at once and does not affect the result.
    """
    texts_df = get_texts_by_id(docs)
    sized_items = weigh(
        benchmark.select("item_id", col("text").cast("string")).dropna().distinct()
    )
    num_shards = max(ceil(sized_items.size_bytes / shard_bytes), 1)
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    shard_results = [
        _join_shard(texts_df, sized_items.table.where(shard_id == i), matching)
        for i in range(num_shards)
    ]
    matches_df = reduce(
        DataFrame.union,
        [shard_results[0], *(df.where(size("spans") > 0) for df in shard_results[1:])],
    )
    hit_count = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        matches_df.groupBy("doc_id", "n_words")
        .agg(
            _merge_spans(flatten(collect_list("spans"))).alias("spans"),
            sort_array(array_distinct(flatten(collect_list("item_ids")))).alias(
                "item_ids"
            ),
        )
        .select("doc_id", "n_words", "spans", hit_count.alias("n_hit"), "item_ids")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents with no `find_contamination` matches, preserving all columns."""
    return exclude_ids(
        deduplicate_by_id(docs),
        find_contamination(docs, benchmark, matching).where("n_hit > 0"),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into disjoint spans.

    With starts and ends sorted independently, there is a gap wherever the n-th end precedes the next start.
    """
    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    null_pad = array(lit(None).cast("long"))
    candidate_gaps = arrays_zip(
        concat(null_pad, ends).alias("end"), concat(starts, null_pad).alias("start")
    )
    gaps = F.filter(
        candidate_gaps, lambda gap: coalesce(gap["end"] < gap["start"], lit(True))
    )
    return arrays_zip(
        array_compact(gaps["start"]).alias("start"),
        array_compact(gaps["end"]).alias("end"),
    )


class _BenchmarkWindows:
    """Distinct benchmark windows of a given length, stored as word offsets along with the items containing each."""

    def __init__(self, item_words: RaggedArray, length: int, matching: MatchConfig):
        self.words = item_words.values
        self.length = length
        self.width = min(matching.shingle_words, length)
        self.size = length - self.width + 1
        self.needed = ceil(round(matching.containment * self.size, 9))
        eligible_items = np.flatnonzero(
            np.minimum(item_words.lengths, matching.window_words) == length
        )
        starts = concat_ranges(
            item_words.offsets[eligible_items],
            item_words.lengths[eligible_items] - length + 1,
        )
        window_hashes = hash_columns(
            self.words[starts + offset] for offset in range(length)
        )
        _, first_indices, counts = np.unique(
            window_hashes, return_index=True, return_counts=True
        )
        self.starts = starts[first_indices]
        self.items = RaggedArray.of_lengths(
            item_words.row_of(starts[np.argsort(window_hashes)]), counts
        )

    def shingles(self, window_slice: slice) -> np.ndarray:
        """Return the shingle hashes of the selected windows, one row per window."""
        positions = self.starts[window_slice, None] + np.arange(self.size)
        return hash_columns(
            self.words[positions + offset] for offset in range(self.width)
        )

    def contained(
        self, window_ids: np.ndarray, words: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the windows that match `words` at their candidate start offsets."""
        offsets = np.arange(self.length)
        word_matches = (
            self.words[self.starts[window_ids, None] + offsets]
            == words[starts[:, None] + offsets]
        )
        return (
            sliding_window_view(word_matches, self.width, axis=1)
            .all(axis=2)
            .sum(axis=1)
            >= self.needed
        )


class _PrefixIndex:
    """Inverted index from each shingle to the windows whose prefix (rarest shingles) contains it.

    Entries are encoded as window * size + position.
    """

    def __init__(
        self, windows: _BenchmarkWindows, vocabulary: pd.Index, frequencies: np.ndarray
    ):
        self.windows = windows
        tokens, entries = [], []
        for chunk in chunk_by_weight(
            np.ones(len(windows.starts), np.int64), _CANDIDATE_BATCH_SIZE
        ):
            codes = np.searchsorted(vocabulary.to_numpy(), windows.shingles(chunk))
            prefix = np.argsort(frequencies[codes], axis=1, kind="stable")[
                :, : windows.size - windows.needed + 1
            ]
            tokens.append(np.take_along_axis(codes, prefix, axis=1).ravel())
            entries.append(
                (
                    np.arange(chunk.start, chunk.stop)[:, None] * windows.size + prefix
                ).ravel()
            )
        order = np.argsort(np.concatenate(tokens))
        self.tokens = np.concatenate(tokens)[order]
        self.entries = np.concatenate(entries)[order]

    def occurrences(
        self, docs: RaggedArray, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of verified matches as (document index, start offset, window ID) arrays.

        `codes` holds the vocabulary code of the shingle starting at each word of `docs`.
        """
        positions = np.flatnonzero(codes >= 0)
        entry_starts = np.searchsorted(self.tokens, codes[positions])
        entry_counts = (
            np.searchsorted(self.tokens, codes[positions], side="right") - entry_starts
        )
        for chunk in chunk_by_weight(entry_counts, _CANDIDATE_BATCH_SIZE):
            candidate_positions = np.repeat(positions[chunk], entry_counts[chunk])
            window_ids, offsets = np.divmod(
                self.entries[concat_ranges(entry_starts[chunk], entry_counts[chunk])],
                self.windows.size,
            )
            doc_idx = docs.row_of(candidate_positions)
            starts = candidate_positions - offsets
            in_bounds = np.flatnonzero(
                (starts >= docs.offsets[doc_idx])
                & (starts + self.windows.length <= docs.offsets[doc_idx + 1])
            )
            verified = in_bounds[
                self.windows.contained(
                    window_ids[in_bounds], docs.values, starts[in_bounds]
                )
            ]
            yield doc_idx[verified], starts[verified], window_ids[verified]


def _join_shard(
    texts_df: DataFrame, shard_df: DataFrame, matching: MatchConfig
) -> DataFrame:
    items = shard_df.toArrow()
    words = split_words(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
    lengths = sorted_unique(np.minimum(words.lengths, matching.window_words)).tolist()
    windows_by_length = [
        _BenchmarkWindows(words, length, matching) for length in lengths if length
    ]
    widths = {windows.width for windows in windows_by_length}
    all_shingles = [
        np.empty(0, np.int64),
        *(sliding_hashes(words.values, width) for width in widths),
    ]
    vocabulary = pd.Index(sorted_unique(np.concatenate(all_shingles)))

    partial_counts_df = texts_df.select("text").mapInArrow(
        partial(_count_shingles, vocabulary, widths), "code long, count long"
    )
    counts = (
        partial_counts_df.groupBy("code").agg(F.sum("count").alias("count")).toArrow()
    )
    frequencies = np.zeros(len(vocabulary), np.int64)
    frequencies[counts["code"].to_numpy()] = counts["count"].to_numpy()

    indexes = [
        _PrefixIndex(windows, vocabulary, frequencies) for windows in windows_by_length
    ]
    id_type = shard_df.schema["item_id"].dataType.simpleString()
    schema = (
        f"doc_id long, n_words long, spans {_SPANS_TYPE}, item_ids array<{id_type}>"
    )
    probe = partial(
        _probe_indexes, vocabulary, indexes, items["item_id"].combine_chunks()
    )
    return materialize(texts_df.mapInArrow(probe, schema))


def _count_shingles(
    vocabulary: pd.Index, widths: set[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary), np.int64)
    for batch in split_text_batches(batches):
        words = split_words(batch["text"], ASCII_NON_ALPHANUMERIC)
        for width in widths:
            codes = vocabulary.get_indexer(sliding_hashes(words.values, width))
            np.add.at(counts, codes[codes >= 0], 1)
    seen_codes = np.flatnonzero(counts)
    yield pa.record_batch({"code": seen_codes, "count": counts[seen_codes]})


def _probe_indexes(
    vocabulary: pd.Index,
    indexes: list[_PrefixIndex],
    item_ids: pa.Array,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    widths = {index.windows.width for index in indexes}
    for batch in split_text_batches(batches):
        docs = split_words(batch["text"], ASCII_NON_ALPHANUMERIC)
        codes_by_width = {
            width: vocabulary.get_indexer(sliding_hashes(docs.values, width))
            for width in widths
        }
        hit_mask = np.zeros(len(docs.values), bool)
        doc_item_pairs = np.empty(0, np.int64)
        for index in indexes:
            for doc_idx, starts, window_ids in index.occurrences(
                docs, codes_by_width[index.windows.width]
            ):
                hit_mask[starts[:, None] + np.arange(index.windows.length)] = True
                doc_idx, window_ids = _unpack_pair(
                    sorted_unique(_pack_pair(doc_idx, window_ids))
                )
                items = index.windows.items.take(window_ids)
                doc_item_pairs = sorted_unique(
                    np.append(
                        doc_item_pairs,
                        _pack_pair(np.repeat(doc_idx, items.lengths), items.values),
                    )
                )
        doc_idx, item_idx = _unpack_pair(doc_item_pairs)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": docs.lengths,
                "spans": _flags_to_spans(RaggedArray(hit_mask, docs.offsets)),
                "item_ids": _group_by_row(item_ids.take(item_idx), doc_idx, len(batch)),
            }
        )


def _pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high << 32 | low


def _unpack_pair(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(pairs, 1 << 32)


def _flags_to_spans(flags: RaggedArray) -> pa.ListArray:
    """Return the spans of consecutive true values in each row."""
    positions = np.flatnonzero(flags.values)
    row_idx = flags.row_of(positions)
    run_starts = np.flatnonzero(np.diff(positions + row_idx, prepend=-2) > 1)
    starts = positions[run_starts] - flags.offsets[row_idx[run_starts]]
    spans = pa.StructArray.from_arrays(
        [starts, starts + np.diff(run_starts, append=len(positions))], ["start", "end"]
    )
    return _group_by_row(spans, row_idx[run_starts], len(flags.lengths))


def _group_by_row(values: pa.Array, row_idx: np.ndarray, num_rows: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(num_rows + 1)).astype(np.int32), values
    )
