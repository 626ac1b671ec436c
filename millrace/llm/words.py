"""Vectorised word tokenisation and hashing for batches of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import (
    combine_hashes,
    split_into_chunks,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    parent_indices,
)
from millrace.llm.frames import get_bytes_and_offsets

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


WHITESPACE_TABLE = _build_translation_table(rb"[\x20\x09-\x0D]")
ASCII_PUNCTUATION_TABLE = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span, computed over all of its bytes."""
    blocks = sliding_uint64(data)
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)])
    long_spans = np.flatnonzero(lengths > 8)
    span, offset, size = split_into_chunks(lengths[long_spans] - 8, 8)
    span = long_spans[span]
    np.add.at(
        hashes,
        span,
        combine_hashes(
            mix64(blocks[starts[span] + 8 + offset] & _LOW_BYTE_MASKS[size]), offset
        ),
    )
    return combine_hashes(hashes, lengths)


@dataclass(frozen=True)
class Words:
    """Tokenised texts. Words are spans of ``data``, which holds the normalised texts, each followed by one space."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Tokenise using a byte translation table. Byte offsets within each text are preserved."""
        raw_bytes, offsets = get_bytes_and_offsets(texts)
        data = np.frombuffer(
            np.insert(raw_bytes, offsets[1:], SPACE)
            .tobytes()
            .translate(translation_table),
            np.uint8,
        )
        boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        return cls(
            data,
            offsets + np.arange(len(offsets)),
            boundaries[0::2].copy(),
            boundaries[1::2].copy(),
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Tokenise into lowercase runs of Unicode letters, marks and digits."""
        cleaned_texts = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        return cls.split(cleaned_texts, ASCII_PUNCTUATION_TABLE)

    @cached_property
    def offsets(self) -> np.ndarray:
        """Word offsets per text: text ``i`` contains the words ``offsets[i]:offsets[i + 1]``."""
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.stops - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a buffer of all words, each followed by a single space, and their byte offsets in it."""
        keep_mask = self.data != SPACE
        keep_mask[self.stops] = True
        return self.data[keep_mask], lengths_to_offsets(self.lengths + 1)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every n-gram that lies within a single text."""
        num_windows = max(len(self.starts) - n + 1, 0)
        hashes = self.hashes[:num_windows]
        for offset in range(1, n):
            hashes = combine_hashes(hashes, self.hashes[offset:][:num_windows])
        start_indices = np.flatnonzero(self.owner[:num_windows] == self.owner[n - 1 :])
        return start_indices, hashes[start_indices]

    def characters(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the word ranges ``start_indices:stop_indices`` to code point ranges within their texts."""
        if not len(start_indices):
            return start_indices, stop_indices
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [
                self.text_starts[self.owner[start_indices]],
                self.starts[start_indices],
                self.stops[stop_indices - 1],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, end - text_start
