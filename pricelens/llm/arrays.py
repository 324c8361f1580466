"""Numpy and Arrow helpers for work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

# The multipliers of the SplitMix64 finaliser, and its increment.
_MIX_FIRST, _MIX_SECOND, _GOLDEN = map(
    np.uint64, (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15)
)


class RaggedArray(NamedTuple):
    """Rows of unequal length laid end to end; row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        return cls.of_lengths(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.offsets))

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row in which each position of `values` lies."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def take(self, rows: np.ndarray) -> Self:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return self.of_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """The sum of each row; 0 for an empty one."""
        filled = np.flatnonzero(self.lengths)
        partial = np.add.reduceat(self.values, self.offsets[filled], dtype=dtype)
        totals = np.zeros(len(self.offsets) - 1, partial.dtype)
        totals[filled] = partial
        return totals

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`arange(start, start + length)` for each pair, laid end to end."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * _MIX_FIRST
    bits = (bits ^ (bits >> 27)) * _MIX_SECOND
    return (bits ^ (bits >> 31)).view(np.int64)


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One 64-bit hash for each row of some equally long integer columns; their order and number matter."""
    state = np.int64(0)
    for column in columns:
        state = mix64(state + _GOLDEN.view(np.int64) + column)
    return state


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs that weigh at most `limit` plus their last element."""
    portion = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    cuts = [*np.flatnonzero(np.diff(portion, prepend=-1)).tolist(), len(weights)]
    return (slice(start, end) for start, end in pairwise(cuts))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes of `text`, which bounds the arrays derived from them."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in chunk_by_weight(sizes, limit))


def concat_utf8(texts: pa.Array, ending: str = "") -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts (null as empty), each followed by `ending`, and the offsets of the texts."""
    ending = pa.scalar(ending, pa.large_string())
    nothing = pa.scalar("", pa.large_string())
    ended = pc.binary_join_element_wise(
        texts.cast(pa.large_string()).fill_null(""), ending, nothing
    )
    _, offsets, data = ended.buffers()
    bounds = (
        np.frombuffer(offsets, np.int64, len(ended) + 1)
        if len(ended)
        else np.zeros(1, np.int64)
    )
    return data[: bounds[-1]].to_pybytes() if bounds[-1] else b"", bounds
