"""Pack documents into training sequences, splitting only those that exceed the sequence length (Ding et al., 2024)."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from pricelens.llm.arrays import RaggedArray, concat_ranges, split_text_batches
from pricelens.llm.bin_completion import pack_lengths
from pricelens.llm.bulk import in_bulk
from pricelens.llm.rows import column, get_texts_by_id
from pricelens.llm.tokenizing import Encoder, Vocabulary
from pricelens.storage.scratch import measure

_SEQUENCE_IDS_PER_POOL = 1 << 32
_MIN_SEARCH_STEPS = 200_000


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return its chunks as (doc_id, piece, start, length, ids).

    `ids` holds token IDs as little-endian 32-bit integers. Only documents longer than `capacity` are split, and every
    chunk after the first is full. A null or empty text yields one chunk containing `end_id`. Document IDs are handled
    as in `rows.deduplicate_by_id`.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return get_texts_by_id(docs).mapInArrow(
        partial(_tokenize_and_chunk, vocabulary, capacity, end_id), schema
    )


@in_bulk
def pack(
    pieces: DataFrame,
    capacity: int,
    pool_pieces: int = 50_000,
    steps_per_piece: int = 50,
) -> DataFrame:
    """Add `sequence_id` and `offset` to chunks (doc_id, piece, length), replacing existing columns with those names.

    Chunks are hash-partitioned into pools of about `pool_pieces`, so each pool reflects the overall length distribution.
    Each pool is packed in one task by `bin_completion`, with a search budget of `steps_per_piece` steps per chunk. Ties
    in length are broken by doc_id and piece for determinism. Raises ValueError unless all lengths are 1 to `capacity`.
    """
    is_valid_length = coalesce(col("row.length").between(1, capacity), lit(False))
    row_struct = struct(*map(column, pieces.drop("sequence_id", "offset").columns))
    indexed = pieces.select(
        monotonically_increasing_id().alias("number"), row_struct.alias("row")
    )
    materialized, totals = measure(
        indexed, rows=count("*"), misfits=count_if(~is_valid_length)
    )
    if totals["misfits"]:
        raise ValueError(
            f"{totals['misfits']} pieces have no length from 1 to {capacity}"
        )
    pool_id = pmod(
        xxhash64("row.doc_id", "row.piece"),
        lit(max(ceil(totals["rows"] / pool_pieces), 1)),
    )
    pools = materialized.select(
        pool_id.alias("pool"), "number", "row.doc_id", "row.piece", "row.length"
    ).groupBy("pool")
    assignments = pools.applyInArrow(
        lambda pool: _pack_pool(pool, capacity, steps_per_piece),
        "number long, sequence_id long, offset long",
    )
    return materialized.join(assignments.hint("merge"), "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into (sequence_id, ids, doc_ids, offsets) rows. Requires the `ids` column."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
    )


def _tokenize_and_chunk(
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_text_batches(batches):
        encoder = encoder or Encoder(vocabulary)
        encoded = encoder.encode(batch["text"])
        chunk_counts = encoded.lengths // capacity + 1
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = concat_ranges(0, chunk_counts)
        end = (encoded.lengths % capacity + 1)[doc_indices] + chunk_indices * capacity
        start = np.maximum(end - capacity, 0)
        token_ids = RaggedArray.of_lengths(
            np.insert(encoded.values, encoded.offsets[1:], end_id), end - start
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": start,
                "length": token_ids.lengths,
                "ids": [row.tobytes() for row in token_ids.rows()],
            }
        )


def _pack_pool(pool: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    chunks = pool.sort_by([("doc_id", "descending"), ("piece", "descending")])
    lengths = chunks["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bins = pack_lengths(
        lengths, capacity, max(steps_per_piece * len(lengths), _MIN_SEARCH_STEPS)
    )
    for sequence_id, bin_lengths in enumerate(
        bins, pool["pool"][0].as_py() * _SEQUENCE_IDS_PER_POOL
    ):
        offset = 0
        for length in bin_lengths:
            row = rows_by_length[length].pop()
            sequence_ids[row], offsets[row] = sequence_id, offset
            offset += length
    return pa.table(
        {"number": chunks["number"], "sequence_id": sequence_ids, "offset": offsets}
    )
