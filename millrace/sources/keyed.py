"""Keyed Parquet tables with atomic commits.

Spark can neither update Parquet rows nor safely overwrite its own input. Each commit therefore
writes to a new directory, then creates a small version file listing the table's data directories.
A job that fails before that leaves the table unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, trunc, xxhash64
from pyspark.sql.types import DateType, IntegralType, StringType, StructType

from millrace.functions.times import utc_date
from millrace.operators.merge import upsert
from millrace.operators.projection import conform_to_schema
from millrace.session import cached
from millrace.sources import files
from millrace.sources.datasets import from_records

PERIOD = "period"
UNDATED = "undated"
# Compact a partition into one directory once it spans this many.
MOST_FOLDERS = 64
# Bucket count for new hash-partitioned tables. Aim for a few gigabytes per bucket.
BUCKETS_SETTING = "spark.millrace.buckets"
DEFAULT_BUCKETS = 8


class SequencedCommit(NamedTuple):
    """A commit in a monotonically numbered series, such as a stream's micro-batches."""

    series: str
    number: int

    def __str__(self) -> str:
        return f"{self.series}-{self.number}"


# Idempotency key for a commit: a name, or a sequence number within a series.
CommitLabel = str | SequencedCommit


@dataclass(frozen=True)
class TableVersion:
    """Snapshot metadata: each partition's directories and last-modified version, plus committed labels.

    ``names`` holds string labels, which never expire. ``marks`` holds each series' high-water mark.
    """

    number: int = 0
    schema: str = ""
    buckets: int = 0
    names: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    changed_in: dict[str, int] = field(default_factory=dict)

    def has(self, label: CommitLabel | None) -> bool:
        """Return whether the commit with this label has been applied."""
        return (
            label.number <= self.marks.get(label.series, -1)
            if isinstance(label, SequencedCommit)
            else label in self.names
        )

    def changed_since(self, version_number: int) -> set[str]:
        """Return the partitions written or emptied after ``version_number``."""
        return {
            period
            for period, last_modified in self.changed_in.items()
            if last_modified > version_number
        }


class KeyedTable:
    """A versioned Parquet table that supports merges and upserts by key.

    With ``split_by``, rows are stored in partitions (``periods``), and a merge rewrites only the
    affected ones. A date or timestamp column partitions by UTC ``period`` (day, week or month), a
    string column by hash bucket, and an integer column is used directly as the bucket ID.
    ``initial`` supplies the table's rows until its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        *,
        split_by: str | None = None,
        period: str = "day",
        sorted_by: str | None = None,
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.ddl = schema
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.split_by = split_by
        self.period = period
        self.sorted_by = sorted_by
        self.initial = initial
        self._seen = TableVersion()

    @classmethod
    def for_reading(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open the existing table at ``path`` using its stored schema."""
        version = cls(spark, path, "unknown int", []).version()
        if not version.number:
            raise FileNotFoundError(f"no keyed table at {path}")
        return cls(spark, path, version.schema, [])

    def version(self) -> TableVersion:
        """Return the current version, numbered 0 before the first write."""
        # Version numbers are contiguous, so an exponential search finds the latest in a few probes.
        latest, step = self._seen.number, 1
        while step:
            if files.exists(self.spark, self._version_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        if latest > self._seen.number:
            self._seen = TableVersion(
                **json.loads(files.read_file(self.spark, self._version_file(latest)))
            )
        return self._seen

    def read(
        self, periods: Collection[str] | None = None, fields: str | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or of the given partitions, unaffected by later writes.

        ``fields`` narrows the read schema. Before the first write, ``initial`` is returned unpruned.
        """
        version = self.version()
        if version.number == 0 and self.initial is not None:
            return self.initial
        paths = [
            f"{self.path}/{data_dir}/{PERIOD}={period}"
            for period, data_dirs in version.folders.items()
            if periods is None or period in periods
            for data_dir in data_dirs
        ]
        schema = fields or self.ddl
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else from_records(self.spark, [], schema)
        )

    def replace(
        self,
        df: DataFrame,
        periods: Collection[str] | None = None,
        label: CommitLabel | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``.

        ``label`` is committed atomically with the data, so a restarted job can detect a replay.
        A full overwrite clears the string labels, allowing those commits to be applied again.
        """
        previous = self.version()
        version_number = previous.number + 1
        data_dir = f"v{version_number}-{uuid.uuid4().hex[:8]}"
        df = conform_to_schema(df, self.schema).withColumn(PERIOD, self.period_of_row())
        if self.split_by:
            # Rebalance to write a small partition as one file and split a skewed one across tasks.
            df = df.hint("rebalance", PERIOD)
        if self.sorted_by:
            df = df.sortWithinPartitions(PERIOD, self.sorted_by)
        df.write.partitionBy(PERIOD).parquet(f"{self.path}/{data_dir}")

        replaced = set(previous.folders if periods is None else periods)
        written = {
            name.partition("=")[2]
            for name in files.list_names(self.spark, f"{self.path}/{data_dir}")
        }
        partition_dirs = {
            period: dirs
            for period, dirs in previous.folders.items()
            if period not in replaced
        }
        partition_dirs |= {
            period: [*partition_dirs.get(period, []), data_dir] for period in written
        }
        last_modified = previous.changed_in | dict.fromkeys(
            replaced | written, version_number
        )
        labels = ([] if periods is None else previous.names) + (
            [label] if isinstance(label, str) else []
        )
        high_water_marks = previous.marks | dict(
            [label] if isinstance(label, SequencedCommit) else []
        )
        new_version = TableVersion(
            version_number,
            self.schema.toDDL(),
            self.buckets(),
            labels,
            high_water_marks,
            partition_dirs,
            last_modified,
        )
        files.create_file(
            self.spark,
            self._version_file(version_number),
            json.dumps(asdict(new_version)).encode(),
        )

    def insert(self, df: DataFrame, *, label: CommitLabel | None = None) -> None:
        """Append rows whose keys are known to be new, without checking for existing keys."""
        self.merge(
            df.select(*self.schema.names),
            DataFrame.unionByName,
            label=label,
            cache=False,
            periods=set(),
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        label: CommitLabel | None = None,
        cache: bool = True,
        periods: set[str] | None = None,
    ) -> None:
        """Overwrite the partitions containing changed keys with ``merge_fn(existing, changes)``.

        This is a no-op if ``label`` is already committed, so replaying a batch is idempotent.
        ``changes`` is read more than once; disable ``cache`` if it is cheap to recompute.
        Pass ``periods`` to skip the key scan when the affected partitions are already known.
        """
        if self.version().has(label):
            return
        with cached(changes) if cache else nullcontext():
            periods = (
                self.periods_holding(changes) if periods is None else periods
            ) | self._crowded_periods()
            self.replace(merge_fn(self.read(periods), changes), periods, label)

    def upsert(self, df: DataFrame, *, label: CommitLabel | None = None) -> None:
        """Upsert ``df``, replacing rows with matching keys and inserting the rest."""
        self.merge(
            df.select(*self.schema.names), partial(upsert, keys=self.keys), label=label
        )

    def buckets(self) -> int:
        """Return the number of hash buckets, which is fixed on the first write."""
        return self.version().buckets or int(
            self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )

    def period_of_row(self) -> Column:
        """Return an expression for each row's partition value."""
        if not self.split_by:
            return lit(UNDATED)
        value = col(self.split_by)
        data_type = self.schema[self.split_by].dataType
        if isinstance(data_type, StringType):
            value = pmod(xxhash64(value), lit(self.buckets()))
        elif not isinstance(data_type, IntegralType):
            day = value if isinstance(data_type, DateType) else utc_date(value)
            value = day if self.period == "day" else trunc(day, self.period)
        return coalesce(value.cast("string"), lit(UNDATED))

    def periods_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``."""
        return {
            period for (period,) in df.select(self.period_of_row()).distinct().collect()
        }

    def periods_holding(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that may contain keys from ``df``."""
        existing = set(self.version().folders)
        if not existing or not self.split_by:
            return existing
        if self.split_by in self.keys:
            return existing & self.periods_of(df)
        # When keys increase over time, a range filter lets the scan skip older files.
        min_key, max_key = df.agg(F.min(self.keys[0]), F.max(self.keys[0])).first()
        in_range = self.read().filter(col(self.keys[0]).between(min_key, max_key))
        return self.periods_of(
            in_range.join(df.select(*self.keys).distinct(), self.keys, "left_semi")
        )

    def unused_folders(self) -> list[str]:
        """List directories left by older versions or failed writes, for a retention job to delete."""
        partition_dirs = self.version().folders
        return [
            f"{self.path}/{data_dir}/{name}"
            for data_dir in files.list_names(self.spark, self.path)
            for name in files.list_names(self.spark, f"{self.path}/{data_dir}")
            if data_dir not in partition_dirs.get(name.partition("=")[2], [])
        ]

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number}.json"

    def _crowded_periods(self) -> set[str]:
        return {
            period
            for period, data_dirs in self.version().folders.items()
            if len(data_dirs) >= MOST_FOLDERS
        }


def refresh_summary(
    source: KeyedTable,
    summary: KeyedTable,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    *,
    keep_vanished: bool = False,
) -> None:
    """Re-aggregate the partitions of ``source`` that changed since ``summary`` was last refreshed.

    Both tables must use the same partitioning. The summary records the last source version it
    processed, so the next refresh catches up after a missed or failed one. Summary rows with no
    remaining source rows are dropped unless ``keep_vanished`` is set.
    """
    source_version = source.version()
    commit = SequencedCommit("source", source.version().number)
    if summary.version().has(commit):
        return
    last_processed = summary.version().marks.get(commit.series)
    periods = (
        source_version.changed_since(last_processed)
        if last_processed and source.buckets() == summary.buckets()
        else None
    )
    summary_df = aggregate_fn(source.read(periods))
    if keep_vanished:
        summary_df = upsert(summary.read(periods), summary_df, summary.keys)
    summary.replace(summary_df, periods, commit)
