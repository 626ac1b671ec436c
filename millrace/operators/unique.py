"""Enforce unique constraints in insertion order. ``order`` is a unique integer column."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, isnotnull, lit

from millrace.session import IterationMaterialiser, materialise

# Approximate number of rows that one task processes sequentially.
CHUNK_ROWS = 500_000


def with_first_occurrence_flags(
    df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Add ``first``, an array with one flag per key that marks the first occurrence of its value.

    First occurrences are joined back on ``order`` rather than on the key, so a hot key cannot skew the join.
    """
    flagged_df = df
    flag_columns = [f"_first_{key}" for key in keys]
    for key, flag_column in zip(keys, flag_columns):
        first_occurrences_df = (
            df.groupBy(key)
            .agg(F.min(order).alias(order))
            .select(order, lit(True).alias(flag_column))
        )
        flagged_df = flagged_df.join(first_occurrences_df, order, "left")
    return flagged_df.select(
        *df.columns, array(*map(isnotnull, flag_columns)).alias("first")
    )


def is_first_on_all_keys() -> Column:
    """Check whether a row from :func:`with_first_occurrence_flags` is the first occurrence of all its keys."""
    return array_min("first")


def enforce_unique_keys(
    df: DataFrame, keys: Sequence[str], order: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return ``order`` and ``keys`` for the rows accepted under a unique constraint on each key.

    Keys must be non-null. The result matches row-by-row insertion: a rejected row reserves no
    values, so its rejection can admit a later row, forming dependency chains of any length.
    Joins resolve most rows: a row that is first on all its keys is accepted, and conflicting rows
    are rejected. The rest are range-partitioned into chunks and processed in parallel. Each chunk
    resolves every row that does not depend on an earlier chunk, so the first chunk is fully
    resolved and a dependency chain costs one iteration per chunk rather than per row.
    """
    keys, materialiser = list(keys), IterationMaterialiser(df.sparkSession)

    def get_pending_rows(candidates_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
        for key in keys:
            candidates_df = candidates_df.join(
                accepted_df.select(key), key, "left_anti"
            )
        # Materialise to a table between iterations. A checkpoint would inherit Spark's size estimate,
        # which each iteration's joins multiply until query planning alone takes minutes.
        return materialiser.hand_over(candidates_df.select(order, *keys))

    flagged_df = materialise(
        with_first_occurrence_flags(df.select(order, *keys), keys, order)
    )
    accepted_dfs = [flagged_df.filter(is_first_on_all_keys()).select(order, *keys)]
    pending_df = get_pending_rows(flagged_df, accepted_dfs[0])
    while num_chunks := math.ceil(pending_df.count() / chunk_rows):
        status_df = materialise(_resolve_chunks(pending_df, keys, order, num_chunks))
        accepted_dfs.append(status_df.filter("accepted").drop("accepted"))
        if num_chunks == 1:
            break
        pending_df = get_pending_rows(
            status_df.filter("NOT accepted"), accepted_dfs[-1]
        )
    return reduce(DataFrame.union, accepted_dfs)


def _resolve_chunks(
    pending_df: DataFrame, keys: list[str], order: str, num_chunks: int
) -> DataFrame:
    """Set ``accepted`` to true for accepted rows and false for pending rows, and drop rejected rows."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A value is only marked available or reserved if this chunk has seen every row that determines its state.
        available_values, reserved_values = set(), set()
        for batch in batches:
            statuses = []
            for row in batch.to_pylist():
                key_values = [(key, row[key]) for key in keys]
                available_values.update(compress(key_values, row["first"]))
                if not reserved_values.isdisjoint(key_values):
                    statuses.append(None)
                    continue
                statuses.append(available_values.issuperset(key_values))
                if statuses[-1]:
                    reserved_values.update(key_values)
                available_values.difference_update(key_values)
            result_batch = batch.select([order, *keys]).append_column(
                "accepted", pa.array(statuses, pa.bool_())
            )
            yield result_batch.filter(result_batch["accepted"].is_valid())

    flagged_df = with_first_occurrence_flags(pending_df, keys, order)
    schema = pending_df.withColumn("accepted", lit(True)).schema.toNullable()
    return (
        flagged_df.repartitionByRange(num_chunks, order)
        .sortWithinPartitions(order)
        .mapInArrow(resolve_partition, schema)
    )
