"""Persistent inverted index over product names, descriptions and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count

from millrace.functions.numbers import total
from millrace.plans.search.analysis import Analyzer, simple_terms
from millrace.session import materialise
from millrace.sources.keyed import KeyedTable, refresh_summary

INDEX_SCHEMA = "term string not null, sku string not null, term_count bigint not null, length bigint not null"
VOCABULARY_SCHEMA = (
    "bucket int not null, term string not null, holders bigint, occurrences bigint"
)


class TermIndex:
    """Inverted index with one entry per term and product. Document ``length`` is denormalized to avoid a join.

    Entries are bucketed by product, so an update rewrites only the affected buckets.
    Files are sorted by term, so a search can skip pages that contain only other terms.
    """

    def __init__(
        self, spark: SparkSession, path: str, analyzer: Analyzer = simple_terms
    ):
        self.table = KeyedTable(
            spark,
            f"{path}/entries",
            INDEX_SCHEMA,
            ["term", "sku"],
            split_by="sku",
            sorted_by="term",
        )
        self.term_totals = KeyedTable(
            spark,
            f"{path}/vocabulary",
            VOCABULARY_SCHEMA,
            ["bucket", "term"],
            split_by="bucket",
            sorted_by="term",
        )
        self.analyzer = analyzer

    def read(self) -> DataFrame:
        """Return all index entries."""
        return self.table.read()

    def vocabulary(self) -> DataFrame:
        """Return each term's document frequency and total occurrences, recomputing only changed buckets."""
        refresh_summary(self.table, self.term_totals, self._totals_by_bucket)
        by_term = self.term_totals.read().groupBy("term")
        return by_term.agg(
            F.sum("holders").alias("holders"), F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self) -> int:
        """Return the total number of term occurrences in the corpus."""
        refresh_summary(self.table, self.term_totals, self._totals_by_bucket)
        return self.term_totals.read().agg(total("occurrences")).first()[0]

    def build(self, products: DataFrame) -> None:
        """Rebuild the full index from ``products``."""
        self.table.replace(self._entries(products))

    def follow(self, products: KeyedTable) -> None:
        """Reindex the buckets that changed since the last call. ``products`` must be bucketed by ``sku``."""
        refresh_summary(products, self.table, self._entries)

    def refresh(self, changed_products: DataFrame) -> DataFrame:
        """Reindex only ``changed_products``, replacing their existing entries.

        Returns each (term, sku) pair whose count changed, with ``old_count`` and ``new_count``.
        """
        changed_products = materialise(
            changed_products.select("sku", "name", "description", "tags")
        )
        buckets = self.table.periods_of(changed_products)
        skus = changed_products.select("sku")
        existing = self.table.read(buckets)
        new_entries = materialise(self._entries(changed_products))
        self.table.replace(
            existing.join(skus, "sku", "left_anti").unionByName(new_entries), buckets
        )

        old_df = existing.join(skus, "sku", "left_semi").select(
            "term", "sku", col("term_count").alias("old_count")
        )
        new_df = new_entries.select("term", "sku", col("term_count").alias("new_count"))
        return (
            old_df.join(new_df, ["term", "sku"], "full")
            .fillna(0)
            .filter(col("old_count") != col("new_count"))
        )

    def _totals_by_bucket(self, entries: DataFrame) -> DataFrame:
        by_term = entries.groupBy(self.table.period_of_row().alias("bucket"), "term")
        return by_term.agg(
            count("*").alias("holders"), F.sum("term_count").alias("occurrences")
        )

    def _entries(self, products: DataFrame) -> DataFrame:
        text = concat_ws(" ", "name", "description", "tags")
        return self.analyzer(products.select("sku", text.alias("text")), "sku")
