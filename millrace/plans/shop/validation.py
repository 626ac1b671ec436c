"""Read the inbox of documents to insert and validate each against its collection's rules.

An inbox record has a ``line_id`` giving its arrival order, a ``collection_name`` and the raw JSON payload ``doc``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    size,
    struct,
    substring_index,
    when,
    xxhash64,
)

from millrace.operators.documents import find_invalid_fields, decode_json
from millrace.operators.ordering import number_rows
from millrace.plans.shop.collections import Collection

INBOX_SCHEMA = "line_id bigint, collection_name string, doc string"


class InvalidDocumentError(ValueError):
    """Raised when a document fails validation in strict mode."""


def read_inbox(spark: SparkSession, path: str) -> DataFrame:
    """Read inbox records from JSON Lines files, or from Parquet if ``path`` ends in ``.parquet``.

    The ``doc`` payload may be malformed, but the enclosing record must be well-formed.
    """
    reader = spark.read.schema(INBOX_SCHEMA)
    return (
        reader.parquet(path)
        if path.rstrip("/").endswith(".parquet")
        else reader.json(path, mode="FAILFAST")
    )


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build inbox records from raw JSON Lines files named after their collection, such as ``orders.jsonl``.

    ``line_id`` is assigned in order of file name, then position within the file.
    """
    sort_key = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines_df = (
        spark.read.text(input_dir)
        .select(sort_key.alias("place"), col("value").alias("doc"))
        .filter("doc != ''")
    )
    collection_name = substring_index("place.file_name", ".", 1).alias(
        "collection_name"
    )
    return number_rows(lines_df, ["place"], "line_id").select(
        "line_id", collection_name, "doc"
    )


def filter_by_collection(df: DataFrame, collection: Collection) -> DataFrame:
    """Return the inbox records or updates whose ``collection_name`` exactly matches the collection."""
    return df.filter(col("collection_name") == collection.name)


def compute_batch_fingerprint(inbox: DataFrame) -> str:
    """Compute a content-based batch ID from the row count and an order-independent checksum."""
    checksum_expr = F.sum(
        xxhash64("line_id", "collection_name", "doc").cast("decimal(38,0)")
    )
    row_count, checksum = inbox.agg(count("*"), checksum_expr).first()
    return f"{row_count}-lines-{int(checksum or 0) % 2**64:016x}"


def validate(inbox: DataFrame, collection: Collection) -> DataFrame:
    """Validate the collection's records, adding ``valid``, ``bad_fields`` and the parsed ``document`` (null if invalid)."""
    parsed_df = decode_json(
        filter_by_collection(inbox, collection), "doc", collection.schema, "document"
    )
    validated_df = parsed_df.withColumn(
        "bad_fields", find_invalid_fields(col("document"), collection.rules)
    )
    is_valid = size("bad_fields") == 0
    return validated_df.withColumns(
        {"valid": is_valid, "document": when(is_valid, col("document"))}
    )


def store_validated(
    inbox: DataFrame, collection: Collection, path: str, *, strict: bool = False
) -> DataFrame:
    """Write the records to the new directory ``path``, partitioned by ``valid``, and read them back.

    Every record retains its raw JSON, including any fields outside the schema. With ``strict``, an invalid
    document raises :class:`InvalidDocumentError` and nothing is written.
    """
    validated_df = validate(inbox, collection)
    if strict and (
        invalid_row := validated_df.filter("NOT valid")
        .select("line_id", "bad_fields")
        .first()
    ):
        raise InvalidDocumentError(
            f"{collection.name}, line {invalid_row.line_id}: bad {', '.join(invalid_row.bad_fields)}"
        )
    validated_df.write.partitionBy("valid").parquet(path)
    return inbox.sparkSession.read.schema(validated_df.schema).parquet(path)
