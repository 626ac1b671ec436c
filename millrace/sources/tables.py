"""Plain Parquet tables with an explicit schema, directly readable by other tools."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from millrace.operators.projection import conform_to_schema
from millrace.session import run_concurrently
from millrace.sources import files
from millrace.sources.datasets import from_records
from millrace.sources.keyed import CommitLabel


class ParquetTable:
    """A table that supports append and overwrite. The first write creates it, even with no rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.ddl = schema
        self.schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        if not files.exists(self.spark, self.path):
            return self._no_rows()
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._writer(rows).mode("append").parquet(self.path)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must not be read from this table."""
        self._writer(rows).mode("overwrite").parquet(self.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return conform_to_schema(rows, self.schema).write

    def _no_rows(self) -> DataFrame:
        return from_records(self.spark, [], self.ddl)


class DailyTable(ParquetTable):
    """A table partitioned by a date column, so each day can be read and overwritten independently."""

    def __init__(self, spark: SparkSession, path: str, schema: str, day_column: str):
        super().__init__(spark, path, schema)
        self.day_column = day_column

    def days(self) -> list[date]:
        """List the partition dates using only the directory names."""
        return [
            date.fromisoformat(name.partition("=")[2])
            for name in files.list_names(self.spark, self.path)
        ]

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the given partitions, which must exist, without listing or opening any others."""
        paths = [self._folder(day) for day in sorted(set(days))]
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def replace_days_present(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def replace_days(self, rows: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any other partitions in ``days``."""
        files_before = {
            path: files.list_names(self.spark, path) for path in map(self._folder, days)
        }
        self.replace_days_present(rows)
        # Every write generates new file names, so an unchanged listing means the day received no rows.
        for path, file_names in files_before.items():
            if files.list_names(self.spark, path) == file_names:
                self._no_rows().drop(self.day_column).write.mode("overwrite").parquet(
                    path
                )

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.day_column}={day}"

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Rebalance to write a small partition as one file and split a skewed one across tasks.
        return (
            conform_to_schema(rows, self.schema)
            .hint("rebalance", self.day_column)
            .write.partitionBy(self.day_column)
        )


class BatchTable(ParquetTable):
    """A table that writes each batch idempotently to its own directory."""

    def read(self, label: CommitLabel | None = None) -> DataFrame:
        """Read all batches, or only the one with the given label."""
        path = self.path if label is None else self._folder(label)
        if not files.exists(self.spark, path):
            return self._no_rows()
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )

    def add_once(self, rows: DataFrame, label: CommitLabel) -> None:
        """Write a batch unless an earlier attempt already succeeded."""
        if not files.exists(self.spark, f"{self._folder(label)}/_SUCCESS"):
            self._writer(rows).mode("overwrite").parquet(self._folder(label))

    def _folder(self, label: CommitLabel) -> str:
        return f"{self.path}/batch-{quote(str(label), safe='')}"


def save_snapshot(rows: DataFrame, location: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` under ``location`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(f"{location}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{location}/{name}")


def save_reports(reports: Mapping[str, DataFrame], location: str) -> None:
    """Save a snapshot of each named report concurrently."""
    run_concurrently(
        partial(save_snapshot, df, location, name) for name, df in reports.items()
    )


def append_audit(results: DataFrame, path: str, run_time: datetime) -> DataFrame:
    """Append check results to an audit table with a ``check_ts`` timestamp and return this run's rows."""
    timestamped = results.select(lit(run_time).alias("check_ts"), "*")
    timestamped.write.mode("append").parquet(path)
    audit_df = results.sparkSession.read.schema(timestamped.schema).parquet(path)
    return audit_df.filter(col("check_ts") == lit(run_time)).drop("check_ts")
