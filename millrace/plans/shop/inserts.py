"""Check validated inbox lines against a collection's unique key constraints.

Each ``classify_`` function takes the result of ``validation.validate`` and adds an ``outcome``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from millrace.operators.documents import decode_json
from millrace.operators.unique import (
    enforce_unique_keys,
    is_first_on_all_keys,
    with_first_occurrence_flags,
)
from millrace.plans.shop.collections import COLLECTIONS, Collection

INVALID = "invalid"
INSERTED = "inserted"
LOADED = "loaded"


def extract_unique_keys(lines: DataFrame, collection: Collection) -> DataFrame:
    """Select ``line_id`` and the unique key columns of the valid lines."""
    return lines.filter("valid").select(
        "line_id", *(f"document.{key}" for key in collection.unique_keys)
    )


def classify_reload(lines: DataFrame, collection: Collection) -> DataFrame:
    """Classify lines for a full reload. A line sharing a key with any earlier valid line is a duplicate."""
    flags = with_first_occurrence_flags(
        extract_unique_keys(lines, collection), collection.unique_keys, "line_id"
    ).select("line_id", "first")
    outcome = (
        when(~col("valid"), INVALID)
        .when(is_first_on_all_keys(), LOADED)
        .otherwise("duplicate")
    )
    return lines.join(flags, "line_id", "left").select(
        *lines.columns, outcome.alias("outcome")
    )


def classify_inserts(
    lines: DataFrame,
    incoming_keys: DataFrame,
    existing: DataFrame,
    collection: Collection,
) -> DataFrame:
    """Classify lines as if inserted sequentially into ``existing``. Rejected lines do not reserve their keys.

    ``incoming_keys`` is the output of :func:`extract_unique_keys`. Only existing keys that match it are shuffled.
    A valid line that is rejected gets ``duplicate_<key>`` for its first conflicting key.
    """
    keys = collection.unique_keys
    existing_keys = {
        key: existing.select(key).join(
            incoming_keys.select(key).distinct(), key, "left_semi"
        )
        for key in keys
    }
    candidates = incoming_keys.groupBy(*keys).agg(F.min("line_id").alias("line_id"))
    for key in keys:
        candidates = candidates.join(existing_keys[key], key, "left_anti")
    accepted = (
        enforce_unique_keys(candidates, keys, "line_id")
        if len(keys) > 1
        else candidates
    )

    flagged = lines.join(
        accepted.select("line_id", lit(True).alias("_accepted")), "line_id", "left"
    )
    outcome = when(~col("valid"), INVALID).when(col("_accepted"), INSERTED)
    for key in keys[:-1]:
        used_keys = accepted.select(key, col("line_id").alias("since")).unionByName(
            existing_keys[key], allowMissingColumns=True
        )
        is_conflict = isnull("since") | (col("since") < col("line_id"))
        conflicts = (
            incoming_keys.join(used_keys, key)
            .filter(is_conflict)
            .select("line_id", lit(True).alias(f"_held_{key}"))
        )
        flagged = flagged.join(conflicts, "line_id", "left")
        outcome = outcome.when(col(f"_held_{key}"), f"duplicate_{key}")
    return flagged.select(
        *lines.columns, outcome.otherwise(f"duplicate_{keys[-1]}").alias("outcome")
    )


def find_duplicate_keys(
    inbox: DataFrame, existing: Mapping[Collection, DataFrame]
) -> DataFrame:
    """Find duplicate unique-key values across existing rows and inbox lines, including invalid lines."""

    def build_key_structs(collection: Collection, document: Column) -> list[Column]:
        return [
            struct(
                lit(collection.name).alias("collection_name"),
                lit(key).alias("key_name"),
                document[key].alias("key_value"),
            )
            for key in collection.unique_keys
        ]

    key_schema = ", ".join(
        f"{key} string" for collection in COLLECTIONS for key in collection.unique_keys
    )
    incoming_keys = [
        key_struct
        for collection in COLLECTIONS
        for key_struct in build_key_structs(
            collection, when(col("collection_name") == collection.name, col("document"))
        )
    ]
    key_dfs = [
        decode_json(inbox, "doc", key_schema, "document").select(
            "line_id", inline(array(*incoming_keys))
        )
    ]
    for collection, df in existing.items():
        document = struct(*collection.unique_keys)
        key_dfs.append(
            df.select(
                lit(None).cast("bigint"),
                inline(array(*build_key_structs(collection, document))),
            )
        )
    all_keys = reduce(DataFrame.union, key_dfs).filter(isnotnull("key_value"))
    key_counts = all_keys.groupBy("collection_name", "key_name", "key_value").agg(
        count_if(isnull("line_id")).alias("stored_count"),
        count("line_id").alias("incoming_count"),
        F.min("line_id").alias("first_line_id"),
    )
    return key_counts.filter(col("stored_count") + col("incoming_count") > 1)
