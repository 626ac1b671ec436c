"""Deduplication of row versions, and merging of changes into stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key, plus aggregates over all of the key's rows.

    Uses an aggregation rather than a window, so every task reduces a hot key to one row before the
    shuffle. An aggregate replaces the column of the same name.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest_row = max_by(struct(*value_cols), order).alias("_last")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(latest_row, *agg_exprs)
        .select(*keys, "_last.*", *aggregates)
    )


def last_non_null(value: Column, order: Column) -> Column:
    """Return an aggregate expression for the non-null ``value`` with the greatest ``order``."""
    return max_by(value, when(value.isNotNull(), order))


def upsert(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert the incoming rows, replacing stored rows with the same key and keeping the rest."""
    return stored.join(incoming.select(*keys), list(keys), "left_anti").unionByName(
        incoming
    )


def upsert_newest(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version: str,
    **aggregates: Column,
) -> DataFrame:
    """Keep the stored or incoming row with the greatest ``version`` per key, preferring the incoming row on a tie."""
    combined_df = stored.withColumn("_incoming", lit(False)).unionByName(
        incoming.withColumn("_incoming", lit(True))
    )
    return keep_latest_per_key(
        combined_df, keys, struct(version, "_incoming"), **aggregates
    ).drop("_incoming")


def add_up(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per key across the stored and incoming rows."""
    sum_exprs = [F.sum(name).alias(name) for name in stored.columns if name not in keys]
    return stored.unionByName(incoming).groupBy(*keys).agg(*sum_exprs)


def upsert_non_null_fields(
    stored: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Apply the non-null fields of ``changes`` and insert new keys. ``changes`` must have one row per key."""
    update_cols = [name for name in changes.columns if name != key]
    updates_df = changes.select(key, struct(*update_cols).alias("_given"))
    merge_exprs = {
        name: coalesce(col("_given")[name], col(name)) for name in update_cols
    }
    return (
        stored.join(updates_df, key, "full")
        .withColumns(merge_exprs)
        .select(*stored.columns)
    )
