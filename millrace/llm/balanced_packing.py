"""Pack documents into full sequences with roughly equal training cost.

Attention does not cross document boundaries, so a sequence with one long document costs more than
one with many short documents. The most expensive sequence in a step stalls all other devices.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from millrace.llm.arrays import split_into_chunks, lengths_to_offsets
from millrace.llm.frames import Columns, to_binary_array, get_column_type
from millrace.llm.tokens import (
    POOL_TOKENS,
    SEQUENCE_LENGTH,
    Pool,
    Vocabulary,
    pack_pools,
)

MIN_GAP = 16


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for ``n`` tokens that attend to each other: ``linear * n + quadratic * n ** 2``.

    A transformer layer with hidden size ``h`` takes about ``24 * h ** 2 * n + 4 * h * n ** 2`` FLOPs.
    The defaults match that ratio for a hidden size of 1024.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def __call__(self, tokens: int | np.ndarray) -> float | np.ndarray:
        return self.linear * tokens + self.quadratic * tokens * tokens


class Piece(NamedTuple):
    """Tokens ``start:start + length`` of a document, placed at ``offset`` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def assign_by_cost(
    lengths: np.ndarray, capacity: int, cost: AttentionCost, shortest_gap: int
) -> list[Piece]:
    """Greedily assign documents, longest first, to the lowest-cost sequence with enough free space.

    Start with the minimum number of sequences that can hold all tokens. A piece that fits in no
    sequence is split to fill the largest gap, or starts a new sequence if that gap is smaller than
    ``shortest_gap``. Ties are broken by lowest document index and lowest sequence index.
    """
    pending = [
        (-length, doc_index, start)
        for doc_index, start, length in np.stack(
            split_into_chunks(lengths, capacity), 1
        ).tolist()
    ]
    heapify(pending)
    num_sequences = -(-int(lengths.sum()) // capacity)
    # Piece lengths never increase, so a sequence stays in `cost_heap` until it is assigned a piece.
    cost_heap: list[tuple[float, int, int]] = []
    free_space_heap = [(0, 0.0, sequence_id) for sequence_id in range(num_sequences)]
    pieces = []
    while pending:
        negated_length, doc_index, start = heappop(pending)
        length = -negated_length
        while free_space_heap and free_space_heap[0][0] + length <= capacity:
            used_tokens, sequence_cost, sequence_id = heappop(free_space_heap)
            heappush(cost_heap, (sequence_cost, sequence_id, used_tokens))
        if cost_heap:
            sequence_cost, sequence_id, used_tokens = heappop(cost_heap)
        elif (gap := capacity - free_space_heap[0][0]) >= max(shortest_gap, 1):
            used_tokens, sequence_cost, sequence_id = heappop(free_space_heap)
            heappush(pending, (gap - length, doc_index, start + gap))
            length = gap
        else:
            sequence_cost, sequence_id, used_tokens = 0.0, num_sequences, 0
            num_sequences += 1
        pieces.append(Piece(doc_index, start, length, sequence_id, used_tokens))
        heappush(
            free_space_heap,
            (used_tokens + length, sequence_cost + cost(length), sequence_id),
        )
    return pieces


def _pack_pool_by_cost(
    pool: Pool, capacity: int, cost: AttentionCost, shortest_gap: int
) -> tuple[np.ndarray, Columns]:
    pieces_in_token_order = sorted(
        assign_by_cost(pool.lengths, capacity, cost, shortest_gap)
    )
    doc_indices, starts, lengths, sequence_ids, offsets = np.array(
        pieces_in_token_order
    ).T
    return sequence_ids, [
        offsets,
        pool.doc_ids.take(doc_indices),
        starts,
        lengths,
        pool.lengths[doc_indices],
        np.bincount(sequence_ids, cost(lengths))[sequence_ids],
        to_binary_array(
            pool.tokens.astype("<u4", copy=False), lengths_to_offsets(lengths)
        ),
    ]


def pack_by_cost(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    cost: AttentionCost = AttentionCost(),
    shortest_gap: int = MIN_GAP,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack documents into cost-balanced sequences, returning one row per document piece.

    Every token belongs to exactly one piece. A piece covers ``length`` tokens from position ``start``
    of a document with ``doc_tokens`` tokens, stored in ``token_ids`` as little-endian uint32 values.
    It is placed at ``offset`` in sequence ``sequence_id``, which is filled contiguously from 0 and
    has total cost ``sequence_cost``. Set ``shortest_gap`` to ``capacity`` to split only documents
    that are longer than a sequence.

    Null or empty text produces only the end-of-document token. Duplicate rows are each packed.
    """
    schema = f"""offset long, doc_id {get_column_type(documents, "doc_id")}, start long, length long, doc_tokens long,
        sequence_cost double, token_ids binary"""
    pack_pool = partial(
        _pack_pool_by_cost, capacity=capacity, cost=cost, shortest_gap=shortest_gap
    )
    return pack_pools(documents, vocabulary, pack_pool, schema, pool_tokens)
