"""Projections that conform DataFrames to a schema or evaluate expensive columns only once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, raise_error, struct
from pyspark.sql.types import StructField, StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types. A null in a NOT NULL column fails the job."""

    def conform_field(field: StructField) -> Column:
        value = col(field.name).cast(field.dataType)
        if not field.nullable:
            value = coalesce(value, raise_error(f"column {field.name} may not be null"))
        return value.alias(field.name)

    return df.select(*map(conform_field, schema.fields))


def select_with_missing_as_null(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of the DDL ``schema``, filling any that are missing from ``df`` with nulls."""
    target_schema = StructType.fromDDL(schema)
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in target_schema
        if field.name not in df.columns
    }
    return df.withColumns(missing_cols).select(*target_schema.names)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace columns whose expressions are too expensive to re-evaluate, such as parsers.

    Predicate pushdown inlines a regular projection into every downstream filter that references it.
    Spark cannot push such a filter through a generator, so a single-row generator ensures one evaluation.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed_struct = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(*passthrough_cols, inline(array(computed_struct)))
