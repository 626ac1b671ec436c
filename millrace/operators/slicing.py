"""Select rows and cells by label or position.

Spark DataFrames have no index, so ``label`` names a unique column that identifies and orders the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, lit, row_number, struct, when

from millrace.operators.ordering import BLOCK_ROWS, number_rows
from millrace.operators.statistics import replace_nan_with_null


def filter_by_labels(df: DataFrame, label: str, labels: Sequence) -> DataFrame:
    """Return the rows with the given labels. Labels that are not found are ignored."""
    return df.filter(col(label).isin(list(labels)))


def filter_by_label_range(
    df: DataFrame, label: str, start: object = None, end: object = None
) -> DataFrame:
    """Return the rows with labels from ``start`` to ``end`` inclusive; ``None`` means unbounded."""
    if start is not None:
        df = df.filter(col(label) >= start)
    return df if end is None else df.filter(col(label) <= end)


def slice_by_label(
    df: DataFrame,
    label: str,
    label_range: tuple,
    column_range: tuple[str | None, str | None],
) -> DataFrame:
    """Slice by inclusive ranges of row labels and column names, always keeping the label column."""
    data_columns = df.drop(label).columns
    start, end = column_range
    selected_columns = data_columns[
        data_columns.index(start) if start else 0 : (
            data_columns.index(end) + 1 if end else None
        )
    ]
    return filter_by_label_range(df, label, *label_range).select(
        label, *selected_columns
    )


def slice_by_position(
    df: DataFrame, label: str, positions: slice, columns: slice = slice(None)
) -> DataFrame:
    """Slice rows and data columns with Python slice semantics and add a zero-based ``position``.

    A slice near the start only needs the top rows of each partition. Other slices are numbered in
    parallel, because ``offset`` would send all preceding rows through a single task.
    """
    if positions.step not in (None, 1):
        raise ValueError("row slices take no step")
    df = df.select(label, *df.drop(label).columns[columns])
    start, stop = positions.start or 0, positions.stop
    if start < 0 or stop is None or stop < 0:
        start, stop, _ = positions.indices(df.count())
    if stop <= BLOCK_ROWS:
        numbered_df = number_rows(
            df.orderBy(label).limit(stop), [label], "position", start=0
        )
    else:
        numbered_df = number_rows(df.select(label), [label], "position", start=0).join(
            df, label
        )
    return numbered_df.filter(col("position").between(start, stop - 1)).select(
        "position", *df.columns
    )


def head_and_tail(df: DataFrame, label: str, head: int, tail: int) -> DataFrame:
    """Return the first and last rows, tagged with their ``side`` and one-based ``position`` within it."""
    head_df = df.orderBy(asc(label)).limit(head).withColumn("side", lit("head"))
    tail_df = df.orderBy(desc(label)).limit(tail).withColumn("side", lit("tail"))
    position = row_number().over(Window.partitionBy("side").orderBy(label))
    return head_df.union(tail_df).select(
        "side", position.alias("position"), *df.columns
    )


def join_aligned_columns(
    df: DataFrame, other_df: DataFrame, label: str, columns: Sequence[str]
) -> DataFrame:
    """Add or replace ``columns`` by left-joining ``other_df`` on ``label``; unmatched rows get null."""
    return df.drop(*columns).join(other_df.select(label, *columns), label, "left")


def filter_by_aligned_rows(
    df: DataFrame, other_df: DataFrame, label: str, condition: Column
) -> DataFrame:
    """Return the rows whose label matches a row of ``other_df`` that satisfies ``condition``."""
    return df.join(other_df.filter(condition).select(label), label, "left_semi")


def filter_by_sql(df: DataFrame, condition: str) -> DataFrame:
    """Filter by a Spark SQL ``condition``, treating NaN as null. Matching rows are returned unchanged."""
    return (
        replace_nan_with_null(df.withColumn("_row", struct("*")))
        .filter(condition)
        .select("_row.*")
    )


def update_cells(
    df: DataFrame, label: str, updates: Mapping[tuple[object, str], object]
) -> DataFrame:
    """Update individual cells, keyed by row label and column name. No rows are inserted."""
    for (row_label, column), value in updates.items():
        new_value = lit(value).cast(df.schema[column].dataType)
        df = df.withColumn(
            column, when(col(label) == row_label, new_value).otherwise(col(column))
        )
    return df
