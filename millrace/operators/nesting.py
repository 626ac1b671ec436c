"""Collecting each key's rows into an ordered array to build nested documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, flatten

from millrace.functions.arrays import collect_in_order
from millrace.operators.ordering import BLOCK_ROWS, number_within_key


def nest_in_pages(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    entry: Column,
    output_col: str,
    page_rows: int = BLOCK_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Collect each key's entries, sorted by ``order``, into ``output_col`` arrays of at most ``page_rows`` entries.

    Returns one row per key and 1-based ``page``. No entries are dropped, and row size stays bounded for hot keys.
    """
    numbered_df = number_within_key(df, key, order, "_rank", block_rows)
    page = ceil(col("_rank") / page_rows).alias("page")
    return numbered_df.groupBy(key, page).agg(
        collect_in_order(entry, col("_rank")).alias(output_col)
    )


def join_concatenated_pages(
    parents: DataFrame, pages: DataFrame, key: str, array_col: str
) -> DataFrame:
    """Add ``array_col`` to each parent: its pages concatenated into one array, or null if it has none.

    Only pre-aggregated pages are shuffled to a single task, and pages without a parent are dropped first.
    The array must still fit in a row (2 GB); if it might not, keep the data paginated.
    """
    matched_pages = pages.join(parents.select(key), key, "left_semi")
    concatenated_df = matched_pages.groupBy(key).agg(
        flatten(collect_in_order(col(array_col), col("page"))).alias(array_col)
    )
    return parents.join(concatenated_df, key, "left")
