"""Compute 64-bit hashes of the words and word shingles in a batch of texts.

Operators treat two words or shingles as equal when their hashes match.
"""

import string

import numpy as np
import pyarrow as pa

from pricelens.llm.arrays import (
    RaggedArray,
    hash_columns,
    concat_utf8,
    mix64,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower_case: bool = True
) -> RaggedArray:
    """Return each text's word hashes. `separators` must be ASCII and include a space; only A-Z are lowercased."""
    data, text_offsets = concat_utf8(texts, " ")
    in_word = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    hashes = hash_spans(
        data.translate(_LOWERCASE_TABLE) if lower_case else data, starts, ends - starts
    )
    return RaggedArray(hashes, np.searchsorted(starts, text_offsets))


def sliding_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of `width` words."""
    num_windows = max(len(words) - width + 1, 0)
    return hash_columns(words[shift : shift + num_windows] for shift in range(width))


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each text's `width`-word shingles in order. A shorter text yields one shingle, or none if it has no words."""
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    starts = words.offsets[:-1] + np.cumsum(padding) - padding
    counts = np.maximum(words.lengths + padding - width + 1, 0)
    return RaggedArray.of_lengths(
        sliding_hashes(padded, width)[concat_ranges(starts, counts)], counts
    )


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks, vectorized over both spans and chunks."""
    chunks = np.ndarray(len(data), "<i8", data + bytes(8), strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return hash_columns(
            [chunks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)], remaining]
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, tail_counts)
    span_idx = np.repeat(long_spans, tail_counts)
    tails = RaggedArray.of_lengths(
        hash_chunks(starts[span_idx] + offsets, lengths[span_idx] - offsets),
        tail_counts,
    )
    hashes[long_spans] = mix64(hashes[long_spans] + tails.sums())
    return hashes
