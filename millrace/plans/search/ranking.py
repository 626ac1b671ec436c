"""BM25 product ranking (Robertson and Zaragoza, 2009). A product matches if it contains any query term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    lit,
    log1p,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millrace.functions.numbers import total
from millrace.operators.ordering import number_rows, top_per_group
from millrace.plans.search.index import TermIndex
from millrace.session import materialise
from millrace.sources.datasets import from_records

# Term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
B = 0.75
# When ranking top hits, scores are tied if they are equal after rounding to this many decimals.
TIE_DECIMALS = 6


def _compute_term_weights(
    index: TermIndex, products: DataFrame, query_vocabulary: DataFrame
) -> DataFrame:
    """Compute the BM25 ``weight`` that each ``term`` in ``query_vocabulary`` adds to the score of a ``sku``."""
    product_count = products.count()
    avg_doc_length = index.occurrences() / max(product_count, 1)
    doc_freq = col("holders")
    tf = col("term_count")
    idf = log1p((product_count - doc_freq + 0.5) / (doc_freq + 0.5))
    tf_norm = (
        (BM25_K1 + 1)
        * tf
        / (tf + BM25_K1 * (1 - B + B * col("length") / avg_doc_length))
    )
    return (
        index.read()
        .join(query_vocabulary, "term")
        .select("term", "sku", (idf * tf_norm).alias("weight"))
    )


def _sum_term_weights() -> Column:
    """Sum the query term weights in sorted order so that identical products get identical floating-point scores."""
    weights = sort_array(collect_list("weight"))
    return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight).alias("score")


def search_phrase(index: TermIndex, products: DataFrame, phrase: str) -> DataFrame:
    """Return all hits for a phrase with ``name``, ``score`` and ``position``, ordered by relevance."""
    query_df = from_records(
        products.sparkSession, [(0, phrase)], "search_id bigint, text string"
    )
    # Collect the few query terms as literals so the filter is pushed down to the index scan.
    terms = [
        term
        for (term,) in index.analyzer(query_df, "search_id").select("term").collect()
    ]
    weights = _compute_term_weights(
        index, products, index.vocabulary().filter(col("term").isin(terms))
    )
    hits = (
        weights.groupBy("sku")
        .agg(_sum_term_weights())
        .join(products, "sku")
        .select("sku", "name", "score")
    )
    return number_rows(hits, [desc("score"), "sku"], "position")


def _order_by_relevance(score_col: str) -> list[Column]:
    return [F.round(score_col, TIE_DECIMALS).desc(), asc("sku")]


def _build_term_suffixes(
    weights: DataFrame, query_terms: DataFrame, limit: int
) -> DataFrame:
    """Compute each query term's suffix hash (``tail``), suffix length (``place``) and pruning threshold (``needed``).

    A suffix is a term plus all query terms ranked below it by maximum weight. As in MaxScore pruning (Turtle and
    Flood, 1995), any term's top products give a lower bound on the score of a top hit. A product needs at least the
    ``needed`` weight for its highest-ranked term, or it misses that bound even with maximum weights for the rest.
    """
    top_by_term = top_per_group(weights, ["term"], [desc("weight")], limit).groupBy(
        "term"
    )
    bounds = top_by_term.agg(
        F.max("weight").alias("best"),
        total(when(col("position") == limit, col("weight"))).alias("assured"),
    )
    query_window = Window.partitionBy("search_id")
    suffix_window = query_window.orderBy("best", "term").rowsBetween(
        Window.unboundedPreceding, 0
    )
    max_remaining_score = F.sum("best").over(suffix_window) - col("best")
    return query_terms.join(bounds, "term").select(
        "search_id",
        "term",
        "best",
        count("*").over(suffix_window).alias("place"),
        struct(
            *(
                bit_xor(xxhash64(lit(seed), "term")).over(suffix_window)
                for seed in range(2)
            )
        ).alias("tail"),
        (
            F.max("assured").over(query_window)
            - max_remaining_score
            - 2 / 10**TIE_DECIMALS
        ).alias("needed"),
    )


def _top_products_per_suffix(
    weights: DataFrame, suffixes: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` products and scores per distinct suffix, among those with its highest-ranked term.

    Common terms have low weights, so they form suffixes shared by many queries. Each suffix is ranked once,
    using one representative query. A single-term suffix needs only that term's top products.
    """
    by_suffix = suffixes.filter("needed <= best").groupBy("tail", "term", "place")
    unique_suffixes = materialise(
        by_suffix.agg(
            F.min("needed").alias("needed"), F.min("search_id").alias("search_id")
        )
    )
    single_term = unique_suffixes.filter("place = 1")
    multi_term = unique_suffixes.filter("place > 1")
    single_term_hits = top_per_group(
        weights, ["term"], _order_by_relevance("weight"), limit
    ).join(single_term, "term")

    eligible = weights.join(
        multi_term.groupBy("term").agg(F.min("needed").alias("least")), "term"
    ).filter("weight >= least")
    candidates = (
        eligible.join(multi_term, "term")
        .filter("weight >= needed")
        .select("search_id", "sku")
        .distinct()
    )
    matches = candidates.join(weights, "sku").join(
        suffixes.select("search_id", "term", "place"), ["search_id", "term"]
    )
    suffix_window = (
        Window.partitionBy("search_id", "sku")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    scores = matches.select(
        "search_id", "place", "sku", F.sum("weight").over(suffix_window).alias("score")
    )
    multi_term_hits = top_per_group(
        scores.join(multi_term, ["search_id", "place"]),
        ["tail"],
        _order_by_relevance("score"),
        limit,
    )
    return multi_term_hits.select("tail", "sku", "score").union(
        single_term_hits.select("tail", "sku", "weight")
    )


def top_hits(
    index: TermIndex, products: DataFrame, searches: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` hits for each ``search_id`` and ``search_text``, breaking ties by sku.

    A product's score equals its score in the suffix of its highest-ranked term. Any product that outranks it there
    also outranks it for the full query, so the per-suffix top products contain the query's exact top hits.
    """
    queries = searches.groupBy(col("search_text").alias("text")).agg(
        F.min("search_id").alias("search_id")
    )
    query_terms = materialise(index.analyzer(queries, "search_id"))
    query_vocabulary = materialise(
        index.vocabulary().join(query_terms.select("term").distinct(), "term")
    )
    weights = materialise(_compute_term_weights(index, products, query_vocabulary))

    suffixes = materialise(_build_term_suffixes(weights, query_terms, limit))
    candidates = suffixes.join(
        _top_products_per_suffix(weights, suffixes, limit), "tail"
    )
    scores = candidates.groupBy("search_id", "sku").agg(F.max("score").alias("score"))
    hits = top_per_group(scores, ["search_id"], _order_by_relevance("score"), limit)
    results = hits.join(queries, "search_id").select(
        col("text").alias("search_text"), "position", "sku", "score"
    )
    return searches.join(results, "search_text").select(
        "search_id", "position", "sku", "score"
    )
