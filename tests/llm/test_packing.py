from collections import defaultdict
from functools import cache
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricelens.llm.bin_completion import best_fit_decreasing, lower_bound, pack_lengths
from pricelens.llm.packing import assemble_sequences, chunk_documents, pack
from pricelens.llm.tokenizing import Encoder, Vocabulary
from pricelens.storage.tables import literal_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_dirty_table,
    with_conflicting_columns,
)

PIECE_SCHEMA = "doc_id long, piece int, length long"
FRAGMENTS = [
    *"aZ9 .,'\n\r\t\x1c\x85\u00a0\u2003\u3000é😀",
    "'s",
    "the",
    "  ",
    "<|endoftext|>",
]


@cache
def tokenizer(file: str = "byte_bpe_50k.json") -> tuple[Tokenizer, Encoder]:
    return Tokenizer.from_str(Vocabulary.load(file).definition), Encoder(
        Vocabulary.load(file)
    )


def reference_token_ids(text: str | None, file: str = "byte_bpe_50k.json") -> list[int]:
    return tokenizer(file)[0].encode(text or "", add_special_tokens=False).ids


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum bin count using bitmask DP over the best (bin count, last bin fill) per subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        transitions = (
            (best[subset ^ 1 << n], length)
            for n, length in enumerate(lengths)
            if subset >> n & 1
        )
        best.append(
            min(
                (n, fill + size) if fill + size <= capacity else (n + 1, size)
                for (n, fill), size in transitions
            )
        )
    return best[-1][0]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(file, texts):
    encoded = tokenizer(file)[1].encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded.rows()] == [
        reference_token_ids(text, file) for text in texts
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(1, 30) | st.integers(6, 15), max_size=10))
def test_pack_lengths_finds_optimal_bin_count(lengths):
    bins = pack_lengths(lengths, 30, steps=10**6)
    assert sorted(sum(bins, ())) == sorted(lengths) and all(
        sum(bin_lengths) <= 30 for bin_lengths in bins
    )
    assert lower_bound(lengths, 30) <= len(bins) == optimal_bin_count(lengths, 30)


@pytest.mark.parametrize("steps", [0, 300, 10**6])
def test_pack_lengths_beats_best_fit_and_is_no_worse_when_stopped_early(steps):
    rng = Random(1)
    pairs = [(rng.randrange(380, 490), rng.randrange(256, 270)) for _ in range(300)]
    lengths = [length for a, b in pairs for length in (a, b, 1024 - a - b)] + [
        1
    ] * 2_048
    bins = pack_lengths(lengths, 1024, steps)
    assert sorted(sum(bins, ())) == sorted(lengths) and max(map(sum, bins)) <= 1024
    assert len(bins) <= len(best_fit_decreasing(lengths, 1024)) - (
        20 if steps == 10**6 else 0
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (63, 64, 127)),
        *(prose(rng, rng.randrange(60)) for _ in range(200)),
    ]
    packed_df = pack(
        chunk_documents(
            make_dirty_table(documents(spark, texts)), Vocabulary.load(), 64, end_id=2
        ),
        64,
        pool_pieces=300,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    pieces_by_sequence = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert (
            row.start == len(restored[row.doc_id])
            and (row.piece == 0 or row.length == 64)
            and row.length > 0
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
        pieces_by_sequence[row.sequence_id].append((row.offset, row.length))
    assert restored == {
        doc_id: [*reference_token_ids(text), 2] for doc_id, text in enumerate(texts)
    }
    for offsets, lengths in (
        zip(*sorted(pieces)) for pieces in pieces_by_sequence.values()
    ):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 64


def test_pooled_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = Random(3)
    lengths = [rng.randrange(1, 700) for _ in range(6_000)]
    pieces_df = with_conflicting_columns(
        literal_table(
            spark, [(n, 0, length) for n, length in enumerate(lengths)], PIECE_SCHEMA
        )
    )
    packed_df = pack(pieces_df, 1024, pool_pieces=2_000)
    assert packed_df.select("sequence_id").distinct().count() <= 1.003 * lower_bound(
        lengths, 1024
    )
    assert sorted(packed_df.collect()) == sorted(
        pack(packed_df.repartition(5), 1024, pool_pieces=2_000).collect()
    )


def test_pack_accepts_empty_table_and_rejects_invalid_lengths(spark):
    assert (
        pack(
            chunk_documents(documents(spark, []), Vocabulary.load(), 64, end_id=2), 64
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(
            literal_table(
                spark, [(0, 0, 65), (1, 0, None), (2, 0, 0), (3, 0, 64)], PIECE_SCHEMA
            ),
            64,
        )
