"""Repeated substring detection and removal, compared with brute-force counts of every sliding window."""

import hashlib
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import anchors, queries
from millrace.llm.frames import get_bytes_and_offsets
from millrace.llm.repeats import (
    add_unrepeated_bytes,
    remove_repeats,
    find_repeat_groups,
)
from millrace.llm.suffix_array import find_maximal_repeats
from tests.llm.corpus import collect_by_doc_id, make_documents, replace_words, prose
from tests.support import get_data_dir, collect_sorted_tuples

PASSAGE = prose("shared", 30)
TEXTS = [
    *(
        f"{prose(number, number % 9)} {PASSAGE} {prose(-number, number % 7)}"
        for number in range(30)
    ),
    *(replace_words(prose("family", 60), number, 2) for number in range(12)),
    *(None, "", "short", "short", "ab" * 200, "\0" * 41, "x" * 40, "y" * 39, "y" * 39),
    f"{prose('twice', 20)} and {prose('twice', 20)}",
    prose("clean", 300),
]


def _reference_repeat_removal(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[i : i + length]
        for content in contents
        for i in range(len(content) - length + 1)
    )
    for content in contents:
        removed_mask = np.zeros(len(content), bool)
        spans = []
        start = 0
        for i in range(len(content) - length + 1):
            if window_counts[content[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        for is_removed, run in groupby(removed_mask):
            stop = start + len(list(run))
            spans += [{"start": start, "stop": stop}] * bool(is_removed)
            start = stop
        yield spans, np.frombuffer(content, np.uint8)[~removed_mask].tobytes()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab\0", min_size=3, max_size=14), min_size=1, max_size=5),
    st.integers(1, 3),
)
def test_maximal_repeats_match_brute_force(strings, min_length):
    occurrences = defaultdict(set)
    contexts = defaultdict(list)
    for sentinel, string in enumerate(strings):
        padded = [sentinel, *string, sentinel]
        for start in range(len(string)):
            for stop in range(start + min_length, len(string) + 1):
                occurrences[string[start:stop]].add((string, start))
                contexts[string[start:stop]].append((padded[start], padded[stop + 1]))
    maximal = [
        repeat
        for repeat, sides in contexts.items()
        if all(len(set(side)) > 1 for side in zip(*sides))
    ]

    distinct, counts = zip(*Counter(strings).items())
    data, offsets = get_bytes_and_offsets(pa.array(distinct))
    repeats = find_maximal_repeats(data, offsets, np.array(counts), min_length)
    actual = defaultdict(set)
    for repeat, start in zip(*repeats.occurrences()):
        string = np.searchsorted(offsets, start, "right") - 1
        content = data[start : start + repeats.depth[repeat]].tobytes().decode()
        actual[content].add((distinct[string], start - offsets[string]))
    assert actual == {repeat: occurrences[repeat] for repeat in maximal}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=60), min_size=1, max_size=4),
    st.integers(1, 12),
    st.integers(0, 8),
)
def test_identical_windows_have_same_anchor(texts, anchor_length, extra_length):
    (data, offsets), window_size = (
        get_bytes_and_offsets(pa.array(texts)),
        anchor_length + extra_length,
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "BLOCK_WINDOWS", 16)
        segments = anchors.find_segments(data, offsets, window_size, anchor_length)
    anchor_by_window, covered = {}, []
    for _, start, length, anchor, periodic in zip(*segments):
        starts = range(start, start + length - window_size + 1)
        windows = [data[i : i + window_size].tobytes() for i in starts]
        assert all(
            anchor_by_window.setdefault(content, anchor) == anchor
            for content in windows
        )
        assert periodic or len(set(windows)) == len(windows)
        covered += starts
    assert covered == [
        i
        for start, stop in pairwise(offsets)
        for i in range(start, stop - window_size + 1)
    ]


@pytest.mark.parametrize("stretches_per_anchor", [512, 3])
def test_removal_matches_brute_force_with_and_without_hot_anchors(
    spark, stretches_per_anchor
):
    result = add_unrepeated_bytes(
        make_documents(spark, TEXTS), 40, stretches_per_anchor
    )
    assert collect_by_doc_id(result, "removed_spans", "kept_bytes") == list(
        _reference_repeat_removal(TEXTS, 40)
    )


@pytest.mark.parametrize("stretches_per_anchor", [512, 1])
def test_long_passage_forms_one_maximal_group_with_all_occurrences(
    spark, stretches_per_anchor
):
    passage = prose("long passage", 400)
    size = len(passage.encode())
    texts = [f"A{passage}B", f"CC{passage}D{passage}", passage, prose("other", 400)]
    groups = find_repeat_groups(
        make_documents(spark, texts), stretches_per_anchor=stretches_per_anchor
    )
    actual = collect_sorted_tuples(
        groups, "doc_id", "start", "length", "n_occurrences", "repeat_id"
    )
    assert [row[:4] for row in actual] == [
        (0, 1, size, 4),
        (1, 2, size, 4),
        (1, size + 3, size, 4),
        (2, 0, size, 4),
    ]
    assert len({row[4] for row in actual}) == 1


def test_groups_cover_repeated_bytes_and_list_all_occurrences(spark):
    contents = [(text or "").encode() for text in TEXTS]
    groups = defaultdict(set)
    covered = set()
    for _, _, doc_id, start, length in collect_sorted_tuples(
        find_repeat_groups(make_documents(spark, TEXTS), 40, 8)
    ):
        groups[contents[doc_id][start : start + length]].add((doc_id, start))
        covered.update((doc_id, i) for i in range(start, start + length))
    removed = [
        (doc_id, span)
        for doc_id, (spans, _) in enumerate(_reference_repeat_removal(TEXTS, 40))
        for span in spans
    ]
    assert covered == {
        (doc_id, i) for doc_id, span in removed for i in range(*span.values())
    }
    starts = [
        (doc_id, i)
        for doc_id, content in enumerate(contents)
        for i in range(len(content))
    ]
    for repeat, occurrences in groups.items():
        expected = {
            (doc_id, i)
            for doc_id, i in starts
            if contents[doc_id].startswith(repeat, i)
        }
        assert len(occurrences) > 1 and occurrences == expected


def test_removal_keeps_utf8_valid_and_drops_fully_repeated_documents(spark):
    texts = [
        f"first {PASSAGE}é one",
        f"second-{PASSAGE}è two",
        PASSAGE,
        None,
        "",
        "clean",
    ]
    deduplicated_df = remove_repeats(make_documents(spark, texts), 40)
    assert collect_sorted_tuples(deduplicated_df) == [
        (0, "first  one"),
        (1, "second- two"),
        (3, None),
        (4, ""),
        (5, "clean"),
    ]


def test_query_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, _reference_repeat_removal(texts, 200)
        )
    ]
    assert (
        collect_by_doc_id(
            queries.repeat_removal(spark, data_dir),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
