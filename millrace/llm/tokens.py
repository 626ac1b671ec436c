"""Tokenize documents and group them into bounded pools for sequence packing."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from millrace.llm.arrays import lengths_to_offsets, concat_ranges
from millrace.llm.frames import (
    Columns,
    to_binary_array,
    get_bytes_and_offsets,
    map_batches,
    split_batches,
    slice_by_size,
    text,
)
from millrace.llm.words import hash_spans

SEQUENCE_LENGTH = 2048
POOL_TOKENS = 1 << 22
ENCODE_BATCH_BYTES = 1 << 21
# Limit the input per tokenizer call, since it allocates several objects for every chunk and token.
TOKENIZE_BATCH_BYTES = 1 << 15
# Python workers are reused across jobs, so the encoder cache must leave memory for later jobs.
REMEMBERED_BYTES = 32 << 20
MAX_CACHED_CHUNK_BYTES = 32
MAX_CACHED_IDS_PER_CHUNK = 16


@dataclass(frozen=True)
class Vocabulary:
    """The JSON definition of a ``tokenizers`` tokenizer and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Read a tokenizer file from ``folder`` (default ``$TOKENIZER_DIR``). The file is not needed on executors."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    @property
    def largest_id(self) -> int:
        """The largest token id that can appear in an encoded document."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )


class CachingEncoder:
    """Tokenizer wrapper that produces identical ids but caches text chunks to avoid re-encoding them.

    Byte-level BPE never merges across word boundaries, so texts are split there into chunks, most
    of which repeat. Short chunks go in a fixed-size, direct-mapped cache: a hash selects the slot
    and a byte comparison confirms a hit. Other tokenizer types encode whole texts without caching.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _supports_word_splitting(json.loads(definition))
        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        id_type = np.min_scalar_type(len(self._token_bytes) - 1)
        fields = [
            ("bytes", np.uint8, MAX_CACHED_CHUNK_BYTES),
            ("ids", id_type, MAX_CACHED_IDS_PER_CHUNK),
        ]
        entry_type = np.dtype([*fields, ("n_bytes", np.uint8), ("n_ids", np.uint8)])
        self._remembered = np.zeros(REMEMBERED_BYTES // entry_type.itemsize, entry_type)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset. No special tokens are added."""
        if not self._by_words:
            id_lists = [
                self._tokenizer.encode(content, add_special_tokens=False).ids
                for content in texts.to_pylist()
            ]
            return np.fromiter(
                chain.from_iterable(id_lists), np.uint32
            ), lengths_to_offsets(list(map(len, id_lists)))
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = (
            to_binary_array(data, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        ids, starts, n_ids = self._recall(chunks.dictionary)
        chunk_idx = chunks.indices.to_numpy()
        ids = ids[concat_ranges(starts[chunk_idx], n_ids[chunk_idx])]
        return (
            ids,
            lengths_to_offsets(n_ids[chunk_idx])[
                np.searchsorted(boundaries, text_offsets)
            ],
        )

    def _recall(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct, non-empty chunks via the cache; return an id array and each chunk's start and size in it."""
        data, offsets = get_bytes_and_offsets(chunks)
        lengths = np.diff(offsets)
        chunk_bytes = _to_padded_matrix(data, offsets, MAX_CACHED_CHUNK_BYTES)
        slots = (hash_spans(data, offsets[:-1], lengths) % len(self._remembered)).view(
            np.int64
        )
        cached = self._remembered.take(slots)
        misses = np.flatnonzero(
            (cached["n_bytes"] != lengths)
            | (cached["bytes"] != chunk_bytes).any(axis=1)
        )
        ids, id_offsets = self._encode_together(chunks.take(misses))
        self._remember(
            slots[misses], chunk_bytes[misses], lengths[misses], ids, id_offsets
        )
        starts = len(ids) + MAX_CACHED_IDS_PER_CHUNK * np.arange(len(cached))
        n_ids = cached["n_ids"].astype(np.int64)
        starts[misses], n_ids[misses] = id_offsets[:-1], np.diff(id_offsets)
        return np.concatenate([ids, cached["ids"].ravel()]), starts, n_ids

    def _remember(
        self,
        slots: np.ndarray,
        chunk_bytes: np.ndarray,
        lengths: np.ndarray,
        ids: np.ndarray,
        id_offsets: np.ndarray,
    ) -> None:
        """Cache the first chunk for each slot that is within the size limits, evicting the previous entry."""
        entries = np.empty(len(slots), self._remembered.dtype)
        n_ids = np.diff(id_offsets)
        entries["bytes"], entries["n_bytes"] = chunk_bytes, lengths
        entries["ids"], entries["n_ids"] = (
            _to_padded_matrix(ids, id_offsets, MAX_CACHED_IDS_PER_CHUNK),
            n_ids,
        )
        cacheable = np.flatnonzero(
            (lengths <= MAX_CACHED_CHUNK_BYTES) & (n_ids <= MAX_CACHED_IDS_PER_CHUNK)
        )
        unique_slots, first_idx = np.unique(slots[cacheable], return_index=True)
        self._remembered.put(unique_slots, entries.take(cacheable[first_idx]))

    def _encode_together(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Batch-encode chunks into ids and offsets. Tokens cover every byte, so their lengths give the chunk ends."""
        chunk_offsets = get_bytes_and_offsets(chunks)[1]
        parts = [np.empty(0, np.uint32)]
        for rows in slice_by_size(np.diff(chunk_offsets), TOKENIZE_BATCH_BYTES):
            strings = chunks[rows].to_numpy(zero_copy_only=False).tolist()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [strings], is_pretokenized=True, add_special_tokens=False
            )
            parts.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(parts)
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), chunk_offsets
        )


def _to_padded_matrix(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Build a matrix whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, truncated or zero-padded to ``width``."""
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    return rows * (np.arange(width) < np.diff(offsets)[:, None])


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether the tokenizer preserves every byte and is unaffected by splits at :func:`_find_word_boundaries`."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and definition["model"].get("type") == "BPE"
        and definition["model"]["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[^!-~]|[.,]", token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces and newlines after a visible character, and commas and periods after a letter a-z."""
    previous, current = data[:-1], data[1:]
    after_visible = (previous > 0x20) & (previous < 0x7F)
    # Two-byte characters from U+00C0 onwards are never whitespace.
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary[1:-1] |= after_letter & ((current == ord(",")) | (current == ord(".")))
    return is_boundary


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    """Return this Python worker's shared encoder, so that its cache is reused across tasks."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


@dataclass(frozen=True)
class Pool:
    """A group of documents packed together: their ids, token counts and concatenated tokens."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray


def _iter_pools(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, pool_tokens: int
) -> Iterator[Pool]:
    encoder = _get_worker_encoder(vocabulary.definition)

    def encode_batches() -> Iterator[tuple]:
        total_tokens = 0
        for batch in split_batches(batches, min(ENCODE_BATCH_BYTES, pool_tokens)):
            ids, offsets = encoder.encode(batch["text"])
            tokens = np.insert(ids, offsets[1:], vocabulary.end_id)
            # Copy the document ids, since a slice would keep the whole batch of texts in memory.
            yield total_tokens // pool_tokens, pa.concat_arrays(
                [batch["doc_id"]]
            ), np.diff(offsets) + 1, tokens
            total_tokens += len(tokens)

    def build_pool(parts: Iterator[tuple]) -> Pool:
        _, doc_ids, lengths, tokens = zip(*parts)
        # Arrow's allocator would otherwise retain the memory freed during encoding.
        pa.default_memory_pool().release_unused()
        return Pool(
            pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(tokens)
        )

    return (
        build_pool(parts)
        for _, parts in groupby(encode_batches(), key=lambda part: part[0])
    )


def pack_pools(
    documents: DataFrame,
    vocabulary: Vocabulary,
    pack_fn: Callable[[Pool], tuple[np.ndarray, Columns]],
    ddl: str,
    pool_tokens: int,
) -> DataFrame:
    """Tokenize and pack the documents within each partition, in pools of about ``pool_tokens`` tokens.

    ``pack_fn`` returns each output row's zero-based sequence index within its pool, and the columns
    declared in ``ddl``. The indices become a unique ``sequence_id``: the partition id times 2**32 plus
    a counter. There is no shuffle or grouping key, so key skew cannot occur. A retried task
    produces the same sequences given the same rows in the same order.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def pack_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        non_empty = (batch for batch in batches if len(batch))
        for partition_id, partition_batches in groupby(
            non_empty, key=lambda batch: batch["partition"][0].as_py()
        ):
            next_id = partition_id << 32
            for pool in _iter_pools(
                partition_batches, broadcast_vocabulary.value, pool_tokens
            ):
                sequence_idx, columns = pack_fn(pool)
                yield next_id + sequence_idx, *columns
                next_id += int(sequence_idx.max()) + 1

    texts = documents.select(
        "doc_id", text().alias("text"), spark_partition_id().alias("partition")
    )
    return map_batches(texts, pack_partitions, f"sequence_id long, {ddl}")
