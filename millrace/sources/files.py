"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or directory. ``uri`` uses the same format as a scan's ``_metadata.file_path`` column."""

    path: str
    uri: str
    is_folder: bool


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple:
    """Return the Hadoop ``Path`` class and configuration, cached because the lookup takes several JVM calls."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    path_class, configuration = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(configuration), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def _list_visible_entries(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    statuses_by_name = {status.getPath().getName(): status for status in statuses}
    return {
        name: statuses_by_name[name]
        for name in sorted(statuses_by_name)
        if not name.startswith(("_", "."))
    }


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder``, excluding those Spark hides, or an empty list if it does not exist."""
    return list(_list_visible_entries(spark, folder))


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """Like :func:`list_names`, but return :class:`FileEntry` objects. If ``path`` is a file, list only that file."""
    path_class, _ = _get_hadoop_handles(spark.sparkContext)
    entries = []
    for status in _list_visible_entries(spark, path).values():
        entry_path = status.getPath().toString()
        entries.append(
            FileEntry(
                entry_path,
                path_class(entry_path).toUri().toString(),
                status.isDirectory(),
            )
        )
    return entries


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory as bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. Raise ``FileExistsError`` if ``path`` exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)
