"""Create DataFrames from inputs that need no parsing: named Parquet tables and in-memory records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def load_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the file or directory ``<folder>/<name>.parquet``, pruned to the fields in ``schema`` if given."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        f"{folder}/{name}.parquet"
    )


def from_dicts(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    """Create a small DataFrame from dicts and a DDL ``schema``. Missing fields are null.

    Passing the rows as an Arrow table creates a local relation, so Spark knows its size and needs no
    Python worker to read it.
    """
    nullable_schema = StructType.fromDDL(schema).toNullable()
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(nullable_schema)),
        nullable_schema,
    )


def from_records(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame like :func:`from_dicts`, from sequences of values in schema order."""
    column_names = StructType.fromDDL(schema).names
    return from_dicts(
        spark,
        (dict(zip(column_names, record, strict=True)) for record in records),
        schema,
    )
