"""Column expressions for numeric parsing and exact arithmetic."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnan,
    lit,
    nullif,
    try_divide,
    try_sum,
    when,
)

DECIMAL_NUMBER = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
WHOLE_NUMBER = r"^[+-]?\d++\z"


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null if invalid.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and hexadecimal notation.
    """
    parsed = when(text.rlike(DECIMAL_NUMBER), text).try_cast("double")
    return nullif(nullif(parsed, lit(math.inf)), lit(-math.inf))


def parse_int(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer, returning null if invalid or out of range."""
    return when(text.rlike(WHOLE_NUMBER), text).try_cast("int")


def parse_decimal(text: Column, parsed_double: Column, decimal_type: str) -> Column:
    """Parse ``text`` as ``decimal_type``, rounding half away from zero and returning null on overflow.

    ``parsed_double`` must be ``parse_double(text)``. It is used to detect effectively zero values such
    as ``0e99`` and ``1e-999999999``, which the decimal parser rejects or expands digit by digit.
    """
    normalised = when(F.abs(parsed_double) < 1e-40, lit("0")).when(
        parsed_double.isNotNull(), text
    )
    return normalised.try_cast(decimal_type)


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite, returning false for null, NaN and infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark otherwise sorts NaN above every number and propagates it through sums."""
    return when(~isnan(value), value)


def to_long_or_zero(value: Column) -> Column:
    """Widen an integer to 64 bits for arithmetic, replacing null with 0."""
    return coalesce(value.cast("bigint"), lit(0))


def total(value: Column | str) -> Column:
    """Sum a group's values, returning 0 instead of null if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def decimal_mean(value: Column) -> Column:
    """Compute the mean of a group's decimal values to at least 18 decimal places.

    ``avg`` adds only four digits to the input scale, so rounding its result would cause double rounding.
    """
    return try_divide(try_sum(value), count(value))


def bin_values(
    value: Column, boundaries: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the bin containing ``value``. A value on a boundary falls in the upper bin.

    ``boundaries`` are the ascending cut points between ``labels``. Null and NaN map to null.
    """
    if len(labels) != len(boundaries) + 1 or list(boundaries) != sorted(boundaries):
        raise ValueError("limits must ascend and number one fewer than labels")
    bin_expr = when(value.isNull() | isnan(value), lit(None))
    for boundary, label in zip(boundaries, labels):
        bin_expr = bin_expr.when(value < boundary, label)
    return bin_expr.otherwise(labels[-1])
