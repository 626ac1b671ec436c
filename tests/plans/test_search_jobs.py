"""Tests for stemming, the term index and ranking using a small set of products."""

import math

import pytest

from millrace.operators.stemming import with_stems
from millrace.plans.search.analysis import english_terms
from millrace.plans.search.index import TermIndex
from millrace.plans.search.ranking import search_phrase, top_hits
from millrace.sources.datasets import from_records
from tests.support import assert_same_rows, collect_sorted_tuples

PRODUCT_SCHEMA = "sku string, name string, description string, tags array<string>"
EXPECTED_STEMS = """
    caresses:caress ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi bus:bus feed:feed agreed:agre hoping:hope hopping:hop
    sing:sing luxuriated:luxuri troubled:troubl sized:size falling:fall filing:file crying:cri by:by say:say sayings:say
    relational:relat conditional:condit rational:ration digitizer:digit operator:oper hopefulness:hope fluently:fluentli
    analogies:analog formalize:formal electrical:electr goodness:good formative:format demonstrative:demonstr
    adjustment:adjust agreement:agreement adoption:adopt opinion:opinion generously:generous communication:communic
    consistency:consist consolingly:consol conspiracy:conspiraci knitted:knit knives:knive rate:rate cease:ceas
    controlling:control roll:roll skies:sky dying:die news:news herrings:herring succeeded:succeed yearly:year
    batteries:batteri lenses:lens wireless:wireless 12v:12v 防水:防水"""


def test_english_stems(spark):
    expected = dict(pair.split(":") for pair in EXPECTED_STEMS.split())
    assert (
        dict(
            collect_sorted_tuples(
                with_stems(
                    from_records(spark, zip(expected), "word string"), "word", "stem"
                )
            )
        )
        == expected
    )


def test_stemmed_search_matches_reference_bm25_scores(spark, tmp_path):
    rows = [
        ("A", "Folding Café Table", "It folds, and it has been folded.", None),
        ("B", "CAFE\u0301S", None, ["tables", None]),
        ("C", "The very same", None, []),
    ]
    terms_by_sku = {
        "A": ["fold", "cafe", "tabl", "fold", "fold"],
        "B": ["cafe", "tabl"],
        "C": [],
    }
    searches = {
        "folded cafés": ["fold", "cafe"],
        "which of those": [],
        None: [],
        "tables, a table": ["tabl"],
    }

    def compute_bm25(query_terms, doc_terms):
        idf = {
            term: math.log(
                4 / (sum(term in terms for terms in terms_by_sku.values()) + 0.5)
            )
            for term in query_terms
        }
        length_norm = 1.2 * (0.25 + 0.75 * len(doc_terms) / (7 / 3))
        return sum(
            idf[term]
            * 2.2
            * doc_terms.count(term)
            / (doc_terms.count(term) + length_norm)
            for term in query_terms
        )

    products = from_records(spark, rows, PRODUCT_SCHEMA)
    index = TermIndex(spark, str(tmp_path), english_terms)
    index.build(products)
    requests = from_records(
        spark, enumerate(searches), "search_id bigint, search_text string"
    )
    hits = top_hits(index, products, requests, 10)
    scores = [
        (n, sku, compute_bm25(query_terms, terms_by_sku[sku]))
        for n, query_terms in enumerate(searches.values())
        for sku in terms_by_sku
    ]
    assert_same_rows(
        collect_sorted_tuples(hits, "search_id", "sku", "score"),
        [row for row in scores if row[2]],
    )


@pytest.fixture
def products(spark):
    names = {
        "C": "wireless camera",
        "B": "Cameras, WIRELESS",
        "A": "camera bag",
        "D": "featured bag",
    }
    return from_records(
        spark, [(sku, name, None, None) for sku, name in names.items()], PRODUCT_SCHEMA
    )


def test_score_ties_are_broken_by_sku(spark, tmp_path, products):
    index = TermIndex(spark, str(tmp_path))
    index.build(products)
    hits = collect_sorted_tuples(
        search_phrase(index, products, "wireless camera"), "position", "sku", "score"
    )
    assert [sku for _, sku, _ in hits] == ["B", "C", "A"]
    assert hits[0][2] == hits[1][2] > hits[2][2] > 0
    assert (
        collect_sorted_tuples(
            search_phrase(index, products, "the CAMERAS: wireless camera"),
            "position",
            "sku",
            "score",
        )
        == hits
    )
    assert search_phrase(index, products, "the").count() == 0


def test_long_text_is_indexed_without_truncation(spark, tmp_path):
    description = " ".join(f"w{n % 100_000}" for n in range(300_001))
    index = TermIndex(spark, str(tmp_path))
    index.build(from_records(spark, [("A", None, description, None)], PRODUCT_SCHEMA))
    assert collect_sorted_tuples(
        index.read().groupBy("term_count", "length").count()
    ) == [(3, 300_001, 99_999), (4, 300_001, 1)]


def test_index_files_are_sorted_by_term(spark, tmp_path, products):
    index = TermIndex(spark, str(tmp_path))
    index.build(products.coalesce(1))
    for path in index.read().inputFiles():
        terms = [row.term for row in spark.read.parquet(path).collect()]
        assert terms == sorted(terms)


def test_common_terms_do_not_cause_join_explosion(spark, tmp_path):
    products = spark.range(20_000).selectExpr(
        "format_string('P%05d', id) AS sku",
        "concat('black item w', id) AS name",
        "'' AS description",
        "'' AS tags",
    )
    requests = spark.range(10, 20_000).selectExpr(
        "id AS search_id", "concat('item black w', id) AS search_text"
    )
    index = TermIndex(spark, str(tmp_path))
    index.build(products)
    # A cross join of searches and products would produce 400 million rows.
    hits = collect_sorted_tuples(
        top_hits(index, products, requests, 3), "search_id", "position", "sku"
    )
    assert hits == [
        (n, *hit)
        for n in range(10, 20_000)
        for hit in [(1, f"P{n:05}"), (2, "P00000"), (3, "P00001")]
    ]


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path, products):
    rows = [("D", "featured", None, ["Featured", "new"]), ("A", "the", None, None)]
    changed_df = from_records(spark, rows, PRODUCT_SCHEMA)
    refreshed_index = TermIndex(spark, str(tmp_path / "refreshed"))
    rebuilt_index = TermIndex(spark, str(tmp_path / "fresh"))
    refreshed_index.build(products)
    assert collect_sorted_tuples(refreshed_index.refresh(changed_df)) == [
        ("bag", "A", 1, 0),
        ("bag", "D", 1, 0),
        ("camera", "A", 1, 0),
        ("featured", "D", 1, 2),
        ("new", "D", 0, 1),
    ]
    rebuilt_index.build(products.filter("sku IN ('B', 'C')").union(changed_df))
    assert collect_sorted_tuples(refreshed_index.read()) == collect_sorted_tuples(
        rebuilt_index.read()
    )
