"""Tokenize full texts into token ids using a `tokenizers` vocabulary file."""

import codecs
import hashlib
import json
import os
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pricelens.llm.arrays import RaggedArray, concat_utf8, concat_ranges
from pricelens.llm.words import hash_spans

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MEMO_SLOTS, _MEMO_IDS = 1 << 21, 1 << 22
_CACHE_ENTRY_DTYPE = np.dtype(
    [("key", np.int64), ("start", np.int32), ("length", np.int32)]
)
# Words the byte-level pre-tokenizer never splits, and its byte-to-Unicode mapping (unprintable bytes map to 256 and up).
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. Serialized with each task, so only the driver needs the file."""

    name: str
    definition: str

    @classmethod
    def load(cls, file: str = DEFAULT_TOKENIZER, folder: str | None = None) -> Self:
        """Load a tokenizer file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file)
        return cls(path.stem, path.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The name plus a content hash, so editing the file changes the version."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )


class Encoder:
    """Encodes batches of texts within a task, without adding special tokens, truncating or padding.

    A byte-level tokenizer never merges a visible character with following whitespace, or a letter with a period or
    comma. For these tokenizers, texts are split at those boundaries and each distinct word is encoded once, which
    produces the same ids several times faster.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._by_word = _splits_at_spaces(json.loads(vocabulary.definition))
        self._memo = np.zeros(_MEMO_SLOTS, _CACHE_ENTRY_DTYPE)
        self._ids = np.empty(_MEMO_IDS, "<u4")
        self._used = 0

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids as little-endian uint32 values. A null text produces no ids."""
        if self._by_word:
            return self._encode_by_word(texts)
        ids = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return RaggedArray.from_arrow(pa.array(ids, pa.list_(pa.uint32())))

    def _encode_by_word(self, texts: pa.Array) -> RaggedArray:
        """Encode words through a fixed-size, direct-mapped cache keyed by hash. A collision evicts the old entry."""
        if self._used > _MEMO_IDS:
            self._memo["key"], self._used = 0, 0
        data, text_offsets = concat_utf8(texts)
        offsets = _find_word_boundaries(np.frombuffer(data, np.uint8), text_offsets)
        keys = hash_spans(data, offsets[:-1], np.diff(offsets))
        entries = self._memo.take(keys & (_MEMO_SLOTS - 1))
        misses = np.flatnonzero(entries["key"] != keys)
        new_keys, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        spans = zip(
            offsets[misses[first_idx]].tolist(),
            offsets[misses[first_idx] + 1].tolist(),
            strict=True,
        )
        entries[misses] = self._remember(
            new_keys, [self._word_ids(data[start:end]) for start, end in spans]
        )[inverse]
        lengths = entries["length"].astype(np.int64)
        ids = RaggedArray.of_lengths(
            self._ids.take(concat_ranges(entries["start"], lengths)), lengths
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(offsets, text_offsets)]
        )

    def _word_ids(self, word: bytes) -> list[int]:
        if _PLAIN_WORD.fullmatch(word):
            return [
                token.id
                for token in self._merge(
                    codecs.charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0]
                )
            ]
        return self._tokenizer.encode(word.decode(), add_special_tokens=False).ids

    def _remember(self, keys: np.ndarray, ids: list[list[int]]) -> np.ndarray:
        new_ids = RaggedArray.of_lengths(
            np.fromiter(chain.from_iterable(ids), "<u4"), list(map(len, ids))
        )
        start, self._used = self._used, self._used + len(new_ids.values)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = new_ids.values
        entries = np.rec.fromarrays(
            [keys, start + new_ids.offsets[:-1], new_ids.lengths],
            dtype=_CACHE_ENTRY_DTYPE,
        )
        self._memo[keys & (_MEMO_SLOTS - 1)] = entries
        return entries


def _splits_at_spaces(definition: dict) -> bool:
    config = definition.get("pre_tokenizer") or {}
    is_supported = (
        config.get("type") == "ByteLevel"
        and config.get("use_regex", True)
        and not config["add_prefix_space"]
    )
    # Added tokens must not span a word boundary or occur inside a plain word.
    tokens = definition["added_tokens"]
    tokens_are_safe = all(
        re.fullmatch(r"<[^\s.,]*>", token["content"]) and not token["rstrip"]
        for token in tokens
    )
    return is_supported and tokens_are_safe and not definition.get("normalizer")


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the text boundaries and of guaranteed token boundaries within each text."""
    curr, prev = data[2:], data[1:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (
        ((curr == ord(".")) | (curr == ord(",")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    spaces = np.flatnonzero(
        ((curr == ord(" ")) | (curr == ord("\n"))) & (prev > ord(" "))
    )
    is_boundary[spaces + 2] = (prev[spaces] < 0x80) | ~np.isin(
        data[spaces], _UNICODE_SPACE_BYTES
    )
    is_boundary[3:-1] |= (
        is_boundary[2:-2]
        & (curr[:-1] == ord("\n"))
        & (curr[1:] > ord(" "))
        & (curr[1:] < 0x80)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
