"""Test licence matching against brute-force scoring of every passage."""

from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.license_texts import TEMPLATES, TEXTS
from millrace.llm.licenses import THRESHOLD, TemplateIndex, add_licenses
from tests.llm.corpus import collect_by_doc_id, make_documents, prose

WORD_LISTS = st.lists(st.sampled_from("abc"), max_size=16)


def _dice_coefficient(left, right):
    left = Counter(pairwise(left))
    right = Counter(pairwise(right))
    return 2 * (left & right).total() / max(left.total() + right.total(), 1)


@settings(deadline=None, max_examples=400)
@given(WORD_LISTS, WORD_LISTS, st.sampled_from([0.3, 0.5, 0.8, 1.0]))
def test_length_filtering_does_not_miss_best_match(words, template, threshold):
    passages = (
        words[start:stop] for start, stop in combinations(range(len(words) + 1), 2)
    )
    best_score = max(
        (_dice_coefficient(passage, template) for passage in passages), default=0
    )
    _, (dice,), (matches,) = TemplateIndex(
        [("only", " ".join(template))], threshold
    ).scan(pa.array([" ".join(words)]))
    assert dice == (best_score if best_score >= threshold else 0)
    assert all(
        _dice_coefficient(words[match.first_word :][: match.n_words], template)
        == best_score
        for match in matches
    )


def test_distinguishes_each_template_from_similar_licenses():
    texts = [
        f"{prose(name, 20)}\n{text}\n{prose(text, 20)}" for name, text in TEMPLATES
    ]
    detected_licenses, dice, _ = TemplateIndex(TEMPLATES, THRESHOLD).scan(
        pa.array(texts)
    )
    assert detected_licenses == [name for name, _ in TEMPLATES] and set(dice) == {1.0}


def test_detects_reworded_commented_and_multiple_licenses(spark):
    reworded = (
        TEXTS["MIT"]
        .replace("THE AUTHORS", "EXAMPLE LTD")
        .upper()
        .replace("\n", "\n * ")
    )
    multi_license = f"{prose(1, 50_000)} All rights reserved. {prose(2, 9)} Licensed under the Apache License, Version 2.0"
    texts = [
        reworded,
        multi_license,
        "The software is provided to any person under the sea.",
        None,
        "",
    ]
    actual = collect_by_doc_id(
        add_licenses(make_documents(spark, texts)), "license", "dice", "license_matches"
    )
    assert actual[0][:2] == ("MIT", pytest.approx(0.98, abs=0.01))
    assert [(match["license"], match["first_word"]) for match in actual[1][2]] == [
        ("Apache-2.0", 50_012),
        ("LicenseRef-All-Rights-Reserved", 50_000),
    ]
    assert actual[2:] == [(None, 0.0, [])] * 3
