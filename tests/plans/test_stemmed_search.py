"""Test stemmed search against a pure Python reference implementation."""

import math
import re
import unicodedata
from collections import Counter
from pydoc_data.topics import topics

from pyspark.ml.feature import StopWordsRemover

from millrace.operators.stemming import (
    COMPOUND_SUFFIXES,
    DERIVATIONAL_SUFFIXES,
    RESIDUAL_SUFFIXES,
    with_stems,
)
from millrace.plans.search.queries import english_stemmed
from millrace.sources.datasets import from_records
from tests.plain_stemmer import stem
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


def test_stems_match_reference_for_real_and_synthetic_words(spark):
    words = set(re.findall("[a-z]+", " ".join(topics.values()).lower()))
    for root in ("", "y", "a", "b", "hop", "sayy", "gener", "control", "fe"):
        for suffix in (
            "",
            "e",
            "y",
            *COMPOUND_SUFFIXES,
            *DERIVATIONAL_SUFFIXES,
            *RESIDUAL_SUFFIXES,
        ):
            words.update(
                root + suffix + ending
                for ending in ("", "s", "es", "ies", "ed", "edly", "ing")
            )
    stems = with_stems(
        from_records(spark, zip(words), "word string").repartition(4), "word", "stem"
    )
    assert dict(collect_sorted_tuples(stems)) == {word: stem(word) for word in words}


def test_top_hits_match_brute_force_bm25(spark, data_dir):
    stop_words = set(StopWordsRemover.loadDefaultStopWords("english"))

    def count_terms(text: str | None) -> Counter:
        normalized = re.sub(
            "[\u0300-\u036f]", "", unicodedata.normalize("NFD", (text or "").lower())
        )
        words = "".join(
            char if char.isalpha() or char.isdecimal() else " " for char in normalized
        ).split()
        return Counter(stem(word) for word in words if word not in stop_words)

    _, texts = run_sql(
        "SELECT sku, concat_ws(' ', name, description, array_to_string(tags, ' ')) FROM shop_products",
        data_dir,
    )
    terms_by_sku = {sku: count_terms(text) for sku, text in texts}
    doc_freqs = Counter(
        term for term_freqs in terms_by_sku.values() for term in term_freqs
    )
    avg_doc_length = sum(
        term_freqs.total() for term_freqs in terms_by_sku.values()
    ) / len(terms_by_sku)

    def score_term(term: str, term_freqs: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / avg_doc_length)
        return (
            math.log((len(terms_by_sku) + 1) / (doc_freqs[term] + 0.5))
            * 2.2
            * term_freqs[term]
            / (term_freqs[term] + length_norm)
        )

    expected = []
    for search_id, text in run_sql(
        "SELECT search_id, search_text FROM shop_searches", data_dir
    )[1]:
        query_terms = count_terms(text)
        scores = {
            sku: sum(score_term(term, term_freqs) for term in query_terms)
            for sku, term_freqs in terms_by_sku.items()
        }
        ranked_skus = sorted(
            (sku for sku in scores if scores[sku]),
            key=lambda sku: (-round(scores[sku], 6), sku),
        )
        expected += [
            (search_id, position, sku, scores[sku])
            for position, sku in enumerate(ranked_skus[:10], 1)
        ]
    assert_same_rows(
        collect_sorted_tuples(english_stemmed(spark, data_dir).drop("name")), expected
    )
