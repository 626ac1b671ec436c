"""Training-ready token matrices, built with best-fit decreasing bin packing (Ding et al., 2024).

Only documents longer than a row are split, at multiples of the row length, and no tokens are dropped.
Segments are placed longest first, each into the row with the least free space that still fits it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.arrays import split_into_chunks, lengths_to_offsets, concat_ranges
from millrace.llm.frames import (
    Columns,
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    get_column_type,
)
from millrace.llm.tokens import (
    POOL_TOKENS,
    SEQUENCE_LENGTH,
    Pool,
    Vocabulary,
    pack_pools,
)


class CapacitySegmentTree:
    """Segment tree that indexes rows by free space. Each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(self._leaves)]

    def put(self, row: int, free_space: int) -> None:
        """Insert a row with the given free space."""
        self._rows[free_space].append(row)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the row with the least free space that fits ``length``; return ``(row, free_space)`` or ``None``."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        self._refresh(free_space)
        return row, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._rows[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the row assigned to each segment of 1 to ``capacity`` tokens. Equal lengths are placed in input order."""
    tree = CapacitySegmentTree(capacity)
    rows = np.empty(len(lengths), np.int64)
    n_rows = 0
    order = np.argsort(-lengths, kind="stable")
    for segment_idx, length in zip(order.tolist(), lengths[order].tolist()):
        row, free_space = tree.take_tightest(length) or (n_rows, capacity)
        n_rows = max(n_rows, row + 1)
        tree.put(row, free_space - length)
        rows[segment_idx] = row
    return rows


def _pack_pool_best_fit(
    pool: Pool, capacity: int, pad_id: int, id_type: np.dtype
) -> tuple[np.ndarray, Columns]:
    doc_idx, start, length = split_into_chunks(pool.lengths, capacity)
    row = best_fit_decreasing(length, capacity)
    order = np.lexsort((-length, row))
    source_offsets = lengths_to_offsets(length)[order]
    doc_idx = doc_idx[order]
    start = start[order]
    length = length[order]
    row = row[order]

    segment_offsets = lengths_to_offsets(np.bincount(row))
    token_offsets = lengths_to_offsets(length)
    tokens_per_row = np.diff(token_offsets[segment_offsets])
    row_bounds = np.arange(len(tokens_per_row) + 1)
    is_token = np.arange(capacity) < tokens_per_row[:, None]
    input_ids = np.full(is_token.shape, pad_id, id_type)
    position_ids = np.zeros(is_token.shape, id_type)
    input_ids[is_token] = pool.tokens[concat_ranges(source_offsets, length)]
    position_ids[is_token] = concat_ranges(0, length)

    segment_ends = token_offsets[1:] - token_offsets[segment_offsets[row]]
    return row_bounds[:-1], [
        tokens_per_row,
        np.full(len(tokens_per_row), id_type.itemsize),
        to_binary_array(input_ids.ravel(), row_bounds * capacity),
        to_binary_array(position_ids.ravel(), row_bounds * capacity),
        to_list_array(
            np.insert(segment_ends, segment_offsets[:-1], 0),
            segment_offsets + row_bounds,
        ),
        to_list_array(pool.doc_ids.take(doc_idx), segment_offsets),
        to_list_array(start, segment_offsets),
    ]


def pack_best_fit(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    pad_id: int = 0,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack documents into sequences of ``capacity`` token ids and return one row per sequence.

    ``input_ids`` holds ``n_tokens`` ids followed by padding. ``position_ids`` restarts at 0 for every
    segment and is 0 on padding. Both are little-endian unsigned integers of ``id_bytes`` bytes:
    2 if all values fit, otherwise 4. ``cu_seqlens`` holds the cumulative segment lengths from 0, as
    expected by variable-length attention kernels. Segment ``i`` begins at token ``doc_starts[i]``
    of document ``doc_ids[i]``.

    A null or empty text yields only the end-of-document token. Duplicate rows are packed once per occurrence.
    """
    id_type = np.dtype(
        "<u2" if max(vocabulary.largest_id, pad_id, capacity - 1) < 1 << 16 else "<u4"
    )
    ddl = f"""n_tokens int, id_bytes int, input_ids binary, position_ids binary, cu_seqlens array<int>,
        doc_ids array<{get_column_type(documents, "doc_id")}>, doc_starts array<long>"""
    pack_fn = partial(
        _pack_pool_best_fit, capacity=capacity, pad_id=pad_id, id_type=id_type
    )
    return pack_pools(documents, vocabulary, pack_fn, ddl, pool_tokens)


def write_matrices(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory, in row groups sized for a trainer, and read them back."""
    options = {"parquet.block.size": 32 << 20, "parquet.enable.dictionary": False}
    sequences.write.options(**options).parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrix(sequences: pa.RecordBatch, column: str) -> np.ndarray:
    """Return a zero-copy matrix view of ``input_ids`` or ``position_ids`` for one or more packed rows."""
    data, _ = get_bytes_and_offsets(sequences[column])
    return data.view(f"<u{sequences['id_bytes'][0].as_py()}").reshape(
        len(sequences), -1
    )
