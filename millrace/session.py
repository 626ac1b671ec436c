"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from pathlib import Path
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from millrace.sources import files

ALLOW_DUPLICATE_JSON_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the INT96 default, this type has statistics that enable data skipping for timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    ALLOW_DUPLICATE_JSON_KEYS_CONF: "true",
    # Capturing the Python call site of every column operation makes building a wide parser several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Multi-step jobs reuse the same generated code. These settings let the codegen cache avoid recompiling it.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
LIBRARY_ARCHIVE = "millrace-modules.zip"


def build_session(
    name: str = "millrace", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any classic (non-Connect) session."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Jobs that parse documents call this first."""
    spark.conf.set(ALLOW_DUPLICATE_JSON_KEYS_CONF, True)


def is_local(spark: SparkSession) -> bool:
    """Return whether the application runs in local mode (a single JVM)."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out. It then gets a temporary folder, which is removed
    when the process ends.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = context.getCheckpointDir()
    if configured_dir and (
        current_dir is None or urlsplit(configured_dir).path not in current_dir
    ):
        context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="millrace-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so that Python workers can import it regardless of the launch directory."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(LIBRARY_ARCHIVE) for name in context.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_folder(spark, 'code')}/{LIBRARY_ARCHIVE}"
    files.create_file(spark, path, buffer.getvalue())
    context.addPyFile(path)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Previously unset keys are unset again on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back.

    Prefer this to :func:`checkpoint_dataframe` for large, frequently read results: Parquet supports
    pruning and size estimates.
    """
    return _write_and_read_back(rows, scratch_folder(rows.sparkSession, "table"))


class IterationMaterialiser:
    """Materialises each iteration of a loop, then deletes the previous iteration's output."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folder: str | None = None

    def hand_over(self, rows: DataFrame) -> DataFrame:
        """Materialise and return ``rows``, which may depend on the previous iteration's output."""
        folder = scratch_folder(self._spark, "stage")
        materialised_df = _write_and_read_back(rows, folder)
        self.close()
        self._own_folder = folder
        return materialised_df

    def close(self) -> None:
        """Delete the latest iteration's output."""
        if self._own_folder:
            file_system, hadoop_path = files.resolve_hadoop_path(
                self._spark, self._own_folder
            )
            file_system.delete(hadoop_path, True)
            self._own_folder = None


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise ``rows`` like :func:`materialise`, deleting the staging directory on exit."""
    with closing(IterationMaterialiser(rows.sparkSession)) as materialiser:
        yield materialiser.hand_over(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions within the context. Lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(actions: Iterable[Callable[[], object]]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
        return [future.result() for future in futures]
