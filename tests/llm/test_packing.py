"""Tokenisation and both sequence packers: exact round trips, and assignments checked against reference loops."""

import tracemalloc
from collections import defaultdict
from itertools import accumulate, pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm.balanced_packing import AttentionCost, assign_by_cost, pack_by_cost
from millrace.llm.queries import load_production_vocabulary
from millrace.llm.token_matrices import (
    as_matrix,
    best_fit_decreasing,
    pack_best_fit,
    write_matrices,
)
from millrace.llm.tokens import CachingEncoder, Vocabulary
from tests.llm.corpus import make_documents, prose
from tests.support import collect_records

VOCABULARY = load_production_vocabulary()
TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)
ENCODER = CachingEncoder(VOCABULARY.definition)
FRAGMENTS = [
    *"ab Z1.,!\n\t\r\0é防😀\u00a0\u0085 \u3000",
    " ",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    " the",
]
TEXTS = [
    None,
    "",
    "same",
    "same",
    *(prose(number, number * 7 % 90) for number in range(60)),
    prose("long", 3000),
]
LENGTHS = st.lists(st.integers(1, 20), min_size=1, max_size=40)


def _reference_token_ids(text, end_id=1):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, end_id]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_caching_encoder_matches_tokenizer(texts):
    ids, offsets = ENCODER.encode(pa.array(texts))
    assert [[*ids[start:stop], 1] for start, stop in pairwise(offsets)] == list(
        map(_reference_token_ids, texts)
    )


def _encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [[*ids[start:stop], 1] for start, stop in pairwise(offsets)]


def test_encoder_memory_does_not_grow_with_new_words():
    encoder = CachingEncoder(VOCABULARY.definition)
    texts = pa.array([prose(seed, 1000) for seed in range(100)])
    encoder.encode(texts[:1])
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 1 << 20


@pytest.mark.parametrize("remembered_bytes", [100, 1000, 1 << 20])
def test_encoder_handles_cache_collisions_and_oversized_chunks(remembered_bytes):
    # Synthetic chunks on both sides of the byte and token ID limits, plus chunks that look like padding.
    texts = [
        f"a{suffix * count}"
        for suffix in ("a", "\0", "1!", "防")
        for count in (*range(35), 256, 257, 287)
    ]
    texts += ["", prose("slots", 300)]
    with mock.patch("millrace.llm.tokens.REMEMBERED_BYTES", remembered_bytes):
        encoder = CachingEncoder(VOCABULARY.definition)
    for batch in [
        texts,
        texts,
        *([text] for text in texts + texts[::-1] for _ in range(2)),
    ]:
        assert _encode_texts(encoder, batch) == list(map(_reference_token_ids, batch))


def test_cache_does_not_truncate_ids_above_16_bits():
    tokenizer = Tokenizer.from_str(VOCABULARY.definition)
    tokenizer.add_tokens([f"<extra{number}>" for number in range(20_000)])
    encoder = CachingEncoder(tokenizer.to_str())
    text = "one <extra19999> two"
    expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert max(expected) >= 1 << 16
    assert (
        _encode_texts(encoder, [text]) == _encode_texts(encoder, [text]) == [expected]
    )


def test_other_tokenizer_types_fall_back_to_encoding_whole_texts():
    definition = Vocabulary.load("word_bpe_49k.json", 49407).definition
    text = "Two  Words, and more.\n"
    ids, _ = CachingEncoder(definition).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None)
@given(LENGTHS)
def test_best_fit_selects_row_with_smallest_sufficient_capacity(lengths):
    rows = best_fit_decreasing(np.array(lengths), 20)
    remaining_capacities = []
    for segment in sorted(range(len(lengths)), key=lambda segment: -lengths[segment]):
        candidates = [
            capacity
            for capacity in remaining_capacities
            if capacity >= lengths[segment]
        ]
        if not candidates:
            remaining_capacities.append(20)
        assert remaining_capacities[rows[segment]] == min(candidates, default=20)
        remaining_capacities[rows[segment]] -= lengths[segment]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 50), min_size=1, max_size=40), st.sampled_from([1, 4, 20])
)
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths, min_gap):
    cost = AttentionCost(1, 0.25)
    pieces = assign_by_cost(np.array(lengths), 20, cost, min_gap)
    sequences = defaultdict(
        list, {sequence_id: [] for sequence_id in range(-(-sum(lengths) // 20))}
    )
    for piece in pieces:
        candidate_costs = [
            sum(map(cost, sizes))
            for sizes in sequences.values()
            if sum(sizes) + piece.length <= 20
        ]
        sizes = sequences[piece.sequence]
        assert sum(map(cost, sizes)) == min(candidate_costs, default=0)
        assert sum(sizes) == piece.offset <= 20 - piece.length
        sizes.append(piece.length)
    assert sum(piece.length for piece in pieces) == sum(lengths)


def test_balanced_packing_has_less_cost_skew_than_best_fit():
    lengths = np.random.default_rng(1).integers(10, 1000, 3000)
    cost = AttentionCost()
    pieces = np.array(assign_by_cost(lengths, 2048, cost, 16))
    balanced_costs = np.bincount(pieces[:, 3], cost(pieces[:, 2]))
    best_fit_costs = np.bincount(best_fit_decreasing(lengths, 2048), cost(lengths))
    assert (
        balanced_costs.max() - np.median(balanced_costs)
        < (best_fit_costs.max() - np.median(best_fit_costs)) / 2
    )
    assert lengths.sum() / (2048 * len(balanced_costs)) > 0.99


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_written_matrices_round_trip_all_documents(spark, tmp_path, end_id):
    vocabulary = Vocabulary(VOCABULARY.definition, end_id)
    write_matrices(
        pack_best_fit(
            make_documents(spark, TEXTS), vocabulary, 128, 9, pool_tokens=4000
        ),
        f"{tmp_path}/out",
    )
    segments, sequence_ids = defaultdict(dict), []
    for batch in filter(len, ds.dataset(tmp_path / "out").to_batches()):
        matrices = as_matrix(batch, "input_ids"), as_matrix(batch, "position_ids")
        for row, ids, positions in zip(batch.to_pylist(), *matrices):
            sequence_ids.append(row["sequence_id"])
            assert len(ids) == 128 and row["cu_seqlens"][-1] == row["n_tokens"]
            assert (
                set(ids[row["n_tokens"] :]) <= {9}
                and not positions[row["n_tokens"] :].any()
            )
            for doc_id, doc_start, (start, stop) in zip(
                row["doc_ids"], row["doc_starts"], pairwise(row["cu_seqlens"])
            ):
                assert (
                    positions[start:stop].tolist() == list(range(stop - start))
                    and doc_start % 128 == 0
                )
                segments[doc_id][doc_start] = ids[start:stop].tolist()
    assert len(set(sequence_ids)) == len(sequence_ids)
    restored = [
        sum((ids for _, ids in sorted(segments[doc_id].items())), [])
        for doc_id in range(len(TEXTS))
    ]
    assert restored == [_reference_token_ids(text, end_id) for text in TEXTS]


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(spark):
    pieces = collect_records(
        pack_by_cost(
            make_documents(spark, TEXTS), VOCABULARY, 128, pool_tokens=4000
        ).coalesce(1)
    )
    restored = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(restored[piece["doc_id"]])
        assert piece["doc_tokens"] == len(_reference_token_ids(TEXTS[piece["doc_id"]]))
        restored[piece["doc_id"]] += np.frombuffer(piece["token_ids"], "<u4").tolist()
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    assert restored == dict(enumerate(map(_reference_token_ids, TEXTS)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= 128
