"""Test fingerprint similarity estimates against exact weighted Jaccard similarity."""

from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, collect_list, floor

from millrace.llm import fingerprints
from millrace.llm.fingerprints import add_fingerprint, fingerprint_similarity
from tests.llm.corpus import collect_by_doc_id, make_documents, replace_words, prose
from tests.support import get_final_plan


def _weighted_jaccard(left, right):
    left = Counter(left.split())
    right = Counter(right.split())
    return (left & right).total() / (left | right).total()


def _make_reweighted_pair(seed):
    words = prose(seed, 3).split()
    return " ".join(words + words[:1] * 9), " ".join(words * 2 + words[1:2] * 4)


@pytest.mark.parametrize(
    "pair",
    [
        _make_reweighted_pair,
        lambda seed: (prose(seed, 200), replace_words(prose(seed, 200), seed, 40)),
    ],
)
def test_sample_collision_rate_approximates_weighted_jaccard(spark, pair):
    text_pairs = [pair(seed) for seed in range(100)]
    fingerprints_df = add_fingerprint(
        make_documents(spark, [text for text_pair in text_pairs for text in text_pair])
    )
    pairs_df = fingerprints_df.groupBy(floor(col("doc_id") / 2)).agg(
        collect_list("fingerprint").alias("both")
    )
    actual = pairs_df.agg(
        avg(fingerprint_similarity(col("both")[0], col("both")[1]))
    ).first()[0]
    assert actual == pytest.approx(
        sum(_weighted_jaccard(*text_pair) for text_pair in text_pairs)
        / len(text_pairs),
        abs=0.02,
    )


def test_same_bag_of_words_gives_same_fingerprint_without_python_udfs(spark):
    fingerprints_df = add_fingerprint(
        make_documents(
            spark, ["Été chaud, été!", "chaud été été", None, "", "?!", "other"]
        )
    )
    actual = collect_by_doc_id(fingerprints_df, "fingerprint")
    assert actual[0] == actual[1] and actual[2] == actual[3] and len(set(actual)) == 4
    assert {len(fingerprint) for fingerprint in actual} == {4 * fingerprints.SAMPLES}
    assert not any(
        keyword in get_final_plan(fingerprints_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_word_pruning_does_not_change_fingerprints(spark, monkeypatch):
    documents_df = make_documents(spark, [prose(size, size) for size in (5, 300, 5000)])
    pruned = collect_by_doc_id(add_fingerprint(documents_df), "fingerprint")
    monkeypatch.setattr(fingerprints, "_REACH", float("inf"))
    assert collect_by_doc_id(add_fingerprint(documents_df), "fingerprint") == pruned
