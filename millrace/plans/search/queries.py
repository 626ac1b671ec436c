"""Search jobs that run on the products and search requests in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from millrace.plans.search import ranking
from millrace.plans.search.analysis import Analyzer, english_terms, simple_terms
from millrace.plans.search.index import TermIndex
from millrace.plans.shop.collections import PRODUCTS
from millrace.plans.shop.store import Shop
from millrace.plans.shop.updates import PRODUCT_UPDATER
from millrace.plans.shop.workday import SEARCH_PHRASE
from millrace.session import scratch_folder
from millrace.sources.datasets import load_table


def _build_index(
    spark: SparkSession, data_dir: str, analyzer: Analyzer = simple_terms
) -> tuple[TermIndex, DataFrame]:
    products = Shop(spark, scratch_folder(spark, "shop"), export=data_dir).read(
        PRODUCTS
    )
    index = TermIndex(spark, scratch_folder(spark, "terms"), analyzer)
    index.build(products)
    return index, products


def term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the inverted index, and return the term frequencies per product."""
    index, _ = _build_index(spark, data_dir)
    return index.read().drop("length")


def products_ranked(
    spark: SparkSession, data_dir: str, phrase: str = SEARCH_PHRASE
) -> DataFrame:
    """Return all products matching any term in the phrase, ordered by relevance."""
    return ranking.search_phrase(*_build_index(spark, data_dir), phrase)


def batch_top_hits(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` products for each search request."""
    return ranking.top_hits(
        *_build_index(spark, data_dir),
        load_table(spark, data_dir, "shop_searches"),
        limit,
    )


def english_stemmed(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top products per request, ignoring accents and stemming so that "folding" matches "folds"."""
    index, products = _build_index(spark, data_dir, english_terms)
    hits = ranking.top_hits(
        index, products, load_table(spark, data_dir, "shop_searches"), limit
    )
    return hits.join(products, "sku").select(
        "search_id", "position", "sku", "name", "score"
    )


def index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the index with the tags added by product updates and return the changed term counts."""
    index, products = _build_index(spark, data_dir)
    assessed_updates = PRODUCT_UPDATER.assess(
        load_table(spark, data_dir, "shop_updates"), products
    )
    tag_changes = PRODUCT_UPDATER.changes(assessed_updates.filter(isnotnull("add_tag")))
    return index.refresh(
        PRODUCT_UPDATER.apply(
            products.join(tag_changes, "sku", "left_semi"), tag_changes
        )
    )
