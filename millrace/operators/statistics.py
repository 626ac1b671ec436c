"""Descriptive statistics that treat NaN as null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_samp,
    struct,
)

from millrace.functions.numbers import nan_to_null

STATISTICS = {"mean": avg, "std": stddev_samp, "min": F.min, "max": F.max}


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns({name: nan_to_null(col(name)) for name in float_columns})


def grouped_statistics(
    df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Group by ``keys`` and compute each requested aggregation as ``<measure>_<statistic>``.

    Rows with a null or NaN grouping key are dropped. Missing values are ignored per measure.
    """
    agg_exprs = [
        STATISTICS[statistic](measure).alias(f"{measure}_{statistic}")
        for measure, statistics in aggregations.items()
        for statistic in statistics
    ]
    return (
        replace_nan_with_null(df)
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and non-null count, using a single scan."""
    column_profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(data_type).alias("data_type"),
            count(name).alias("non_null_count"),
            count("*").alias("row_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes)
    ]
    return (
        replace_nan_with_null(df)
        .agg(array(*column_profiles).alias("columns"))
        .select(inline("columns"))
    )
