"""Helpers for running vectorised Arrow and NumPy code on document DataFrames, one slice of texts at a time."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.arrays import lengths_to_offsets, run_starts
from millrace.operators.projection import with_columns_evaluated_once
from millrace.session import materialise, settings, ship_library

# Vectorised code uses tens of bytes of memory per byte of text, so limit the text in each slice.
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, so that slices of very short texts are also bounded.
ROW_BYTES = 1 << 10
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Applied while materialising a step: clean up shuffle files afterwards, split skewed joins, use small Arrow batches.
CHECKPOINT_SPARK_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    BATCH_BYTES_CONFIG_KEY: "8m",
}

Columns = Sequence[pa.Array | np.ndarray | list]


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate IDs. It sorts by ``doc_id``, nulls last."""
    # All fields are nullable to match the materialised schema, so joins need no cast and can reuse partitioning.
    is_id_null = when(isnull("doc_id"), True)
    content_hash = when(col("text") != "", xxhash64("text"))
    return struct(
        is_id_null.alias("unnamed"), col("doc_id"), content_hash.alias("content")
    )


def get_column_type(df: DataFrame, name: str) -> str:
    """Return a column's data type as a DDL string."""
    return df.schema[name].dataType.simpleString()


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"working_{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, where it survives executor loss, and read it back."""
    with settings(df.sparkSession, CHECKPOINT_SPARK_CONFIG):
        return materialise(df)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to the one used for checkpoints, unless it is already configured.

    Call this at the start of a job whose last step is evaluated lazily by the caller. Each task holds
    several copies of a batch outside the JVM heap, where Spark does not account for them.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(
            BATCH_BYTES_CONFIG_KEY, CHECKPOINT_SPARK_CONFIG[BATCH_BYTES_CONFIG_KEY]
        )


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``join_key``, allowing Spark to split skewed keys across tasks.

    AQE only splits a skewed join if both sides come directly from a shuffle. Passing the aggregate's
    key through a generator hides its existing partitioning, which forces another shuffle.
    """
    return df.join(
        with_columns_evaluated_once(agg_df, {join_key: col(join_key)}), join_key, how
    )


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Group consecutive rows into slices by size. Only a slice's last row can take it over ``target_size``."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_by_text_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Apply :func:`slice_by_size` to the byte lengths of the texts plus the per-row overhead."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES, target_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices holding about ``target_bytes`` of the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_text_bytes(batch["text"], target_bytes)
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose element ``i`` is the raw bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that Spark expects."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with ``schema`` from columns given in schema order."""
    return pa.record_batch(list(columns), schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns instead of record batches."""
    ship_library(df.sparkSession)
    schema = arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: (to_record_batch(columns, schema) for columns in func(batches)),
        ddl,
    )


def add_text_columns(
    documents: DataFrame, func: Callable[..., Columns], ddl: str, *extra_cols: Column
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``func`` to slices of the texts and ``extra_cols``.

    No shuffle is required, and only these input columns are sent to the Python worker.
    """
    ship_library(documents.sparkSession)
    schema = arrow_schema(ddl)
    result_col = temp_column_name()

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in slice_by_text_bytes(columns[0])
        )
        return pa.concat_arrays(
            [to_record_batch(result, schema).to_struct_array() for result in results]
        )

    result_df = documents.withColumn(
        result_col, arrow_udf(apply_in_slices, ddl)(text(), *extra_cols)
    )
    return result_df.drop(*schema.names).select("*", f"{result_col}.*").drop(result_col)


def join_on_row_key(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``documents``. Its ``key`` column must hold unique :func:`row_key` values."""
    join_key = temp_column_name()
    results = results.withColumnRenamed("key", join_key)
    keyed_df = documents.drop(*results.columns).withColumn(join_key, row_key())
    return keyed_df.join(results, join_key, "left").drop(join_key)
