"""Order-dependent operations that avoid shuffling a whole table or a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    last,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from millrace.operators.merge import last_non_null
from millrace.session import checkpoint_dataframe

# Maximum number of rows per key that a task processes sequentially.
BLOCK_ROWS = 50_000
# Maximum number of hot keys listed in an IN filter.
LISTED_KEYS = 1_000


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add ``output_col``, a gapless global row number by ``order``, beginning at ``start``.

    Each range partition is sorted and numbered independently, then offset by the row counts of the
    preceding partitions. Range boundaries are sampled, so the partitions are checkpointed: a retried
    task must see the same rows that were counted.
    """
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = start - first_row_id
        start += row_count
    offset = get(lit(np.array(offsets, dtype=np.int64)), col("_range"))
    return partitioned_df.withColumn(output_col, col("_serial") + offset).drop(
        "_range", "_serial"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so few rows are shuffled even for a hot key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= limit)


def split_hot_keys(
    df: DataFrame, key: str, order: Sequence[Column | str], block_rows: int = BLOCK_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key and hot-key rows. A key is hot if it has more than ``block_rows`` rows.

    The second result is ``None`` if there are no hot keys. Otherwise its rows get a ``block`` number
    that increases with ``order``, with at most ``block_rows`` rows per block. Keys must be non-null.

    The split uses a filter, since a join would shuffle each hot key to a single task. If there are too
    many hot keys to list, all rows are assigned to blocks, which is more expensive but still exact.
    """
    key_hash = xxhash64(key)
    hot_key_counts = (
        df.groupBy(key_hash)
        .count()
        .filter(col("count") > block_rows)
        .limit(LISTED_KEYS + 1)
        .collect()
    )
    if not hot_key_counts:
        return df, None
    is_hot = (
        key_hash.isin([hot_hash for hot_hash, _ in hot_key_counts])
        if len(hot_key_counts) <= LISTED_KEYS
        else lit(True)
    )
    hot_df = number_rows(df.filter(is_hot), [key, *order], "block", start=0)
    return df.filter(~is_hot), hot_df.withColumn(
        "block", floor(col("block") / block_rows)
    )


def number_within_key(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    output_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each key. Hot keys are processed in blocks."""

    def row_number_over(*partition_cols: str) -> Column:
        return (
            row_number()
            .over(Window.partitionBy(*partition_cols).orderBy(*order))
            .cast("bigint")
        )

    regular_df, hot_df = split_hot_keys(df, key, order, block_rows)
    numbered_df = regular_df.withColumn(output_col, row_number_over(key))
    if hot_df is None:
        return numbered_df
    rows_before = F.sum("count").over(Window.partitionBy(key).orderBy("block")) - col(
        "count"
    )
    block_offsets = (
        hot_df.groupBy(key, "block")
        .count()
        .select(key, "block", rows_before.alias(output_col))
    )
    hot_df = hot_df.join(block_offsets, [key, "block"]).withColumn(
        output_col, col(output_col) + row_number_over(key, "block")
    )
    return numbered_df.unionByName(hot_df.drop("block"))


def with_previous_non_null(
    df: DataFrame,
    key: str,
    order: str,
    value_col: str,
    output_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``output_col``, the last non-null ``value_col`` among the preceding rows with the same key.

    Hot keys are forward-filled in blocks; only each block's last non-null value is passed to later blocks.
    """

    def previous_non_null_over(partition_cols: Sequence[str], order_col: str) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(value_col, ignorenulls=True).over(preceding_window)

    regular_df, hot_df = split_hot_keys(df, key, [order], block_rows)
    filled_df = regular_df.withColumn(output_col, previous_non_null_over([key], order))
    if hot_df is None:
        return filled_df
    block_end_values = hot_df.groupBy(key, "block").agg(
        last_non_null(col(value_col), col(order)).alias(value_col)
    )
    block_start_values = block_end_values.select(
        key, "block", previous_non_null_over([key], "block").alias(output_col)
    )
    hot_df = hot_df.join(block_start_values, [key, "block"]).withColumn(
        output_col,
        coalesce(previous_non_null_over([key, "block"], order), col(output_col)),
    )
    return filled_df.unionByName(hot_df.drop("block"))
