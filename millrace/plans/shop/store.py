"""Storage for the shop collections, with reload, insert, update and cart expiry jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.operators.projection import select_with_missing_as_null
from millrace.plans.shop import reports
from millrace.plans.shop.collections import CARTS, COLLECTIONS, Collection
from millrace.plans.shop.inserts import (
    INSERTED,
    LOADED,
    classify_inserts,
    classify_reload,
    extract_unique_keys,
)
from millrace.plans.shop.updates import COUNTS_SCHEMA, REJECTED_UPDATE_SCHEMA, Updater
from millrace.plans.shop.validation import (
    INBOX_SCHEMA,
    filter_by_collection,
    compute_batch_fingerprint,
    validate,
)
from millrace.session import (
    allow_duplicate_json_keys,
    cached,
    materialise,
    run_concurrently,
    staged,
)
from millrace.sources.datasets import load_table
from millrace.sources.keyed import KeyedTable
from millrace.sources.tables import BatchTable, ParquetTable

log = logging.getLogger(__name__)

REJECTED_LINE_SCHEMA = f"{INBOX_SCHEMA}, outcome string, bad_fields array<string>"


class Shop:
    """Store for the four collections and their rejected records under ``location``.

    ``export`` is a directory of Parquet tables used to seed the collections. It is never written to.
    """

    def __init__(self, spark: SparkSession, location: str, export: str | None = None):
        allow_duplicate_json_keys(spark)
        self.spark = spark
        self.location = location
        self.export = export
        self.refused_lines = BatchTable(
            spark, f"{location}/refused_lines", REJECTED_LINE_SCHEMA
        )
        self.expired_carts = BatchTable(
            spark,
            f"{location}/expired_carts",
            "session_id string, expires_at timestamp",
        )
        self._tables: dict[Collection, KeyedTable] = {}

    def table(self, collection: Collection) -> KeyedTable:
        """Return the table backing a collection."""
        if collection not in self._tables:
            seed_df = (
                load_table(self.spark, self.export, collection.table)
                if self.export
                else None
            )
            self._tables[collection] = KeyedTable(
                self.spark,
                f"{self.location}/{collection.name}",
                collection.schema,
                [collection.key],
                split_by=collection.dated_by or collection.key,
                period="week",
                initial=(
                    None
                    if seed_df is None
                    else select_with_missing_as_null(seed_df, collection.schema)
                ),
            )
        return self._tables[collection]

    def read(self, collection: Collection, fields: str | None = None) -> DataFrame:
        """Read a collection's current documents, including at least the schema subset given by ``fields``."""
        return self.table(collection).read(fields=fields)

    def read_all(self) -> dict[Collection, DataFrame]:
        """Read the current documents of every collection."""
        return {collection: self.read(collection) for collection in COLLECTIONS}

    def refused_updates(self, batch_id: str, collection: Collection) -> ParquetTable:
        """Return the table of rejected updates for a batch and collection, each with its ``reason``."""
        return ParquetTable(
            self.spark,
            f"{self.location}/updates/{batch_id}/{collection.name}/refused",
            REJECTED_UPDATE_SCHEMA,
        )

    def update_counts(self, batch_id: str, collection: Collection) -> ParquetTable:
        """Return the single-row table of update outcome counts for a batch and collection."""
        return ParquetTable(
            self.spark,
            f"{self.location}/updates/{batch_id}/{collection.name}/counts",
            COUNTS_SCHEMA,
        )

    def reload(self, inbox: DataFrame) -> DataFrame:
        """Overwrite all four collections with the documents in ``inbox`` and return each record's outcome."""

        def reload_collection(collection: Collection) -> DataFrame:
            with cached(validate(inbox, collection)) as validated_df:
                classified_df = materialise(classify_reload(validated_df, collection))
            self.table(collection).replace(
                classified_df.filter(col("outcome") == LOADED).select("document.*")
            )
            return classified_df.withColumn(
                "doc_key", col("document")[collection.key]
            ).drop("document", "valid")

        is_known_collection = col("collection_name").isin(
            [collection.name for collection in COLLECTIONS]
        )
        with cached(inbox):
            outcome_dfs = run_concurrently(
                partial(reload_collection, collection) for collection in COLLECTIONS
            )
            outcome_dfs.append(
                inbox.filter(~is_known_collection).withColumn(
                    "outcome", lit("unknown_collection")
                )
            )
            combined_df = reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), outcome_dfs
            )
            self.refused_lines.overwrite(combined_df.filter(col("outcome") != LOADED))
        log.info(
            "documents stored: %s",
            dict(reports.collection_counts(self.read_all()).collect()),
        )
        return combined_df.select("line_id", "collection_name", "outcome", "doc_key")

    @contextmanager
    def assess(self, inbox: DataFrame, collection: Collection) -> Iterator[DataFrame]:
        """Yield the collection's inbox records with their insert ``outcome``, without inserting them.

        The incoming unique keys are staged so that Spark has size statistics for them. A small
        batch then uses a broadcast join, so the existing keys are scanned but not shuffled.
        """
        with cached(validate(inbox, collection)) as validated_df, staged(
            extract_unique_keys(validated_df, collection)
        ) as incoming_keys_df:
            yield classify_inserts(
                validated_df, incoming_keys_df, self.read(collection), collection
            )

    def insert(
        self, inbox: DataFrame, collection: Collection, batch_id: str | None = None
    ) -> DataFrame | None:
        """Insert the collection's valid, new documents, save rejected records and return all classified records.

        If the batch was already applied to the collection, skip it and return ``None``.
        ``batch_id`` defaults to a fingerprint of the batch's content.
        """
        table = self.table(collection)
        batch_id = batch_id or compute_batch_fingerprint(
            filter_by_collection(inbox, collection)
        )
        if table.version().has(label := f"inserts of {batch_id}"):
            return None
        with self.assess(inbox, collection) as records_df:
            classified_df = materialise(records_df)
        is_inserted = col("outcome") == INSERTED
        self.refused_lines.add_once(
            classified_df.filter(~is_inserted), f"{batch_id}-{collection.name}"
        )
        table.insert(
            classified_df.filter(is_inserted).select("document.*"), label=label
        )
        return classified_df

    def refused_inserts(self, batch_id: str, collection: Collection) -> DataFrame:
        """Read the rejected inserts for a batch and collection."""
        return self.refused_lines.read(f"{batch_id}-{collection.name}")

    def update(
        self, updates: DataFrame, updater: Updater, batch_id: str
    ) -> DataFrame | None:
        """Apply a batch's updates for one collection and return them with a ``refused`` flag.

        Counts and rejected updates are written before the collection. Stock deltas are not idempotent,
        so if the batch was already applied to the collection, skip it and return ``None``.
        """
        collection = updater.collection
        table = self.table(updater.collection)
        if table.version().has(label := f"updates of {batch_id}"):
            return None
        existing_df = table.read()
        validated_df = materialise(updater.assess(updates, existing_df))
        run_concurrently(
            [
                partial(
                    self.update_counts(batch_id, collection).overwrite,
                    updater.counts(validated_df, existing_df),
                ),
                partial(
                    self.refused_updates(batch_id, collection).overwrite,
                    updater.refusals(validated_df, existing_df),
                ),
            ]
        )
        table.merge(updater.changes(validated_df), updater.apply, label=label)
        log.info(
            "batch %s: %s",
            batch_id,
            self.update_counts(batch_id, collection).read().first().asDict(),
        )
        return validated_df

    def expire_carts(self, as_of: datetime, batch_id: str | None = None) -> int:
        """Delete carts that expire at or before ``as_of`` and return the number deleted.

        If ``batch_id`` is given, their IDs are first recorded in ``expired_carts``, once per batch.
        """
        table = self.table(CARTS)
        is_unexpired = reports.is_unexpired(as_of)
        expired_df = table.read().filter(~is_unexpired)
        if batch_id:
            self.expired_carts.add_once(expired_df, batch_id)
        counts_by_period = dict(
            expired_df.groupBy(table.period_of_row()).count().collect()
        )
        table.replace(
            table.read(counts_by_period).filter(is_unexpired), counts_by_period
        )
        log.info("%d carts expired", expired_count := sum(counts_by_period.values()))
        return expired_count
