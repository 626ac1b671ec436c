"""Read CSV files by header name, regardless of each file's layout, size and line endings."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_csv,
    lit,
    raise_error,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from millrace.sources import files
from millrace.sources.csv_records import (
    UnclosedQuoteError,
    read_first_lines,
    read_multiline_records,
    file_position_columns,
)
from millrace.sources.datasets import from_records

# RFC 4180: quotes inside a field are escaped by doubling, and whitespace is part of the field.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

POSITION_TYPE = "struct<file_number:int,block_start:bigint,serial:bigint>"


class MissingColumnsError(ValueError):
    """A CSV header lacks required columns. ``missing`` maps each affected file to its missing columns."""

    def __init__(self, missing: Mapping[str, Sequence[str]]):
        self.missing = dict(missing)
        super().__init__(
            "; ".join(
                f"{path} lacks {', '.join(names)}" for path, names in missing.items()
            )
        )


class CsvLayout(NamedTuple):
    """A file's column names and whether it contains multiline records."""

    header: tuple[str, ...] = ()
    spans_lines: bool = False


def read_dated_csv(
    spark: SparkSession,
    paths: Mapping[date, str],
    columns: Sequence[str],
    *,
    strict: bool = True,
    date_column_ddl: str = "file_date date",
) -> DataFrame:
    """Read one CSV per date or timestamp: a file, or a directory of part files with headers, in name order.

    The result contains ``columns`` as strings, with empty fields as null, plus:

    - the source file's date or timestamp, with the name and type given by ``date_column_ddl``,
    - ``line_position``, a sort key that reproduces the source row order,
    - ``missing_columns``, the requested columns that are absent from the source file and set to null.

    Whitespace-only lines are skipped. Missing files and unclosed quotes raise an error, as do
    missing columns if ``strict`` is set. Any uncompressed file can be split across tasks.
    """
    part_files = [
        (day, entry)
        for day in sorted(paths)
        for entry in _list_part_files(spark, paths[day])
    ]
    layouts = _detect_layouts(spark, [entry for _, entry in part_files])
    missing = {
        entry.path: sorted(set(columns) - set(layout.header))
        for entry, layout in layouts.items()
    }
    if strict and any(missing.values()):
        raise MissingColumnsError(
            {path: names for path, names in missing.items() if names}
        )

    files_by_layout = defaultdict(list)
    for entry, layout in layouts.items():
        if layout.header:
            files_by_layout[layout].append(entry)
    fields_ddl = ", ".join(f"`{name}` string" for name in columns)
    schema = f"_uri string, _block_start bigint, _serial bigint, missing_columns array<string>, {fields_ddl}"
    scans = [
        _scan(spark, entries, layout, columns)
        for layout, entries in files_by_layout.items()
    ]
    file_metadata = from_records(
        spark,
        [
            (entry.uri, file_number, day)
            for file_number, (day, entry) in enumerate(part_files)
        ],
        f"_uri string, _file_number int, {date_column_ddl}",
    )
    # Use a left join so that inconsistent URIs from the file system raise an error instead of dropping rows.
    lines = reduce(
        DataFrame.unionByName, scans or [from_records(spark, [], schema)]
    ).join(file_metadata, "_uri", "left")
    date_column = file_metadata.columns[-1]
    return lines.select(
        coalesce(date_column, raise_error(concat(lit("unlisted file "), "_uri"))).alias(
            date_column
        ),
        struct("_file_number", "_block_start", "_serial")
        .cast(POSITION_TYPE)
        .alias("line_position"),
        *columns,
        "missing_columns",
    )


def _list_part_files(spark: SparkSession, path: str) -> list[files.FileEntry]:
    part_files = [
        entry for entry in files.list_entries(spark, path) if not entry.is_folder
    ]
    if not part_files:
        raise FileNotFoundError(f"no CSV file at {path}")
    return part_files


def _escape_glob_paths(entries: Sequence[files.FileEntry]) -> list[str]:
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", entry.path) for entry in entries]


def _detect_layouts(
    spark: SparkSession, entries: Sequence[files.FileEntry]
) -> dict[files.FileEntry, CsvLayout]:
    """Detect each file's layout with a distributed scan, collecting one row per file to the driver."""
    entries_by_uri = {entry.uri: entry for entry in entries}
    layouts = dict.fromkeys(entries, CsvLayout())
    for uri, first_line, is_multiline in (
        read_first_lines(spark, _escape_glob_paths(entries)).collect()
        if entries
        else []
    ):
        header = tuple(next(csv.reader([first_line.removeprefix("\ufeff") + "\n"])))
        if not header:
            raise ValueError(f"{uri} begins with an empty line instead of a header")
        if header[-1].endswith("\n"):
            raise UnclosedQuoteError([uri])
        layouts[entries_by_uri[uri]] = CsvLayout(header, is_multiline)
    return layouts


def _scan(
    spark: SparkSession,
    entries: Sequence[files.FileEntry],
    layout: CsvLayout,
    columns: Sequence[str],
) -> DataFrame:
    """Scan files that share a layout into one row per record. Duplicate column names use the first occurrence."""
    header = layout.header
    paths = _escape_glob_paths(entries)
    has_unique_identifiers = len(
        {name.lower() for name in header if name.isidentifier()}
    ) == len(header)
    names = (
        header
        if has_unique_identifiers
        else [f"_c{index}" for index in range(len(header))]
    )
    schema = StructType([StructField(name, StringType()) for name in names])
    if layout.spans_lines:
        rows = read_multiline_records(spark, paths).withColumn(
            "fields", from_csv("record", schema.toDDL(), CSV_OPTIONS)
        )
    else:
        raw_df = (
            spark.read.options(**CSV_OPTIONS).schema(schema).csv(paths, header=True)
        )
        rows = raw_df.select(*file_position_columns(), struct("*").alias("fields"))
    fields = [
        col("fields")[names[header.index(name)]] if name in header else lit(None)
        for name in columns
    ]
    return rows.select(
        "_uri",
        "_block_start",
        "_serial",
        lit(sorted(set(columns) - set(header)))
        .cast("array<string>")
        .alias("missing_columns"),
        *(value.cast("string").alias(name) for name, value in zip(columns, fields)),
    )
