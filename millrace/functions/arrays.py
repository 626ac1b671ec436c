"""Helpers for querying and extending array columns in nested documents. Null arrays are treated as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)


def length(array: Column) -> Column:
    """Return the number of elements, including duplicates and nulls."""
    return coalesce(array_size(array), lit(0))


def array_contains_null_safe(array: Column, value: Column | str) -> Column:
    """Check whether ``array`` contains ``value``. Unlike ``array_contains``, this never returns null."""
    return coalesce(array_contains(array, value), lit(False))


def concat_arrays(left: Column, right: Column) -> Column:
    """Concatenate two arrays, returning null only if both are null."""
    return coalesce(concat(left, right), left, right)


def append_missing_elements(array: Column, elements: Column) -> Column:
    """Append the elements not already in ``array``. Unlike ``array_union``, this preserves existing duplicates."""
    return concat_arrays(
        array, coalesce(array_except(elements, array), array_distinct(elements))
    )


def collect_in_order(value: Column, order: Column) -> Column:
    """Aggregate a group's values into an array sorted by ``order`` ascending."""
    entries = collect_list(struct(order.alias("order"), value.alias("value")))
    return sort_array(entries).getField("value")
