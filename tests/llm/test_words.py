"""Word splitting and hashing, compared with a regex reference implementation."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.frames import slice_by_size
from millrace.llm.words import WHITESPACE_TABLE, Words

TEXTS = st.lists(st.text(st.sampled_from("aAb \n\t\0é防.😀"), max_size=40), max_size=6)


def _decode_words(words: Words) -> list[str]:
    return [
        words.data[start:stop].tobytes().decode()
        for start, stop in zip(words.starts, words.stops)
    ]


@settings(deadline=None)
@given(TEXTS)
def test_split_matches_regex_and_hashes_uniquely_identify_words(texts):
    expected = [re.findall(r"[^ \t\n]+", text.replace("A", "a")) for text in texts]
    words = Words.split(
        pa.array(["cut off", *texts], pa.string())[1:], WHITESPACE_TABLE
    )
    assert words.counts.tolist() == list(map(len, expected))
    assert _decode_words(words) == sum(expected, [])
    assert (
        len(set(zip(_decode_words(words), words.hashes)))
        == len(set(_decode_words(words)))
        == len(set(words.hashes))
    )


def test_long_words_are_hashed_without_truncation():
    texts = [
        "x" * 1000 + "a" + "x" * 9,
        "x" * 1000 + "b" + "x" * 9,
        "x" * 1008 + "a" + "x",
    ]
    assert len(set(Words.split(pa.array(texts), WHITESPACE_TABLE).hashes)) == 3


def test_normalisation_ignores_unicode_case_and_punctuation():
    assert _decode_words(Words.normalised(pa.array(["«ÉTÉ»—Größe, 防水。x2"]))) == [
        "été",
        "größe",
        "防水",
        "x2",
    ]


def test_slice_by_size_includes_each_row_once_even_if_oversized():
    assert list(slice_by_size(np.array([4, 4, 4, 50, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert list(slice_by_size(np.array([], int), 10)) == []
