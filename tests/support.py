"""Shared test helpers: data directories, DuckDB views and row comparison."""

from __future__ import annotations

import itertools
import math
import os
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.session import build_session
from millrace.sources.datasets import from_records


def start_session(base_dir: Path):
    """Start a local SparkSession with its checkpoint directory under ``base_dir``."""
    session = build_session(
        "millrace-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Use a large, fractional-hour UTC offset so code that depends on the session time zone fails.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_data_dir(name: str) -> str:
    """Return the path of the named dataset directory under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(record.values()) for record in collect_records(selected_df)),
        key=_sort_key,
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, *, ordered: bool = False
) -> None:
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert df.columns == expected_columns
    assert_same_rows(
        [tuple(record.values()) for record in collect_records(df)],
        expected_rows,
        ordered=ordered,
    )


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], *, ordered: bool = False
) -> None:
    """Assert that the rows match, comparing floats within a tolerance and all other values exactly."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> list:
    def value_sort_key(value):
        if value is None:
            return (0, 0)
        if isinstance(value, list | dict) or value != value:
            return (2, repr(value))
        return (1, value)

    return [value_sort_key(value) for value in row]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return type(left) is type(right) and left == right


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def evaluate_expression(
    spark, column_fn, values: list, data_type: str = "string"
) -> list:
    """Apply ``column_fn`` to a column of ``values`` and return the results in input order."""
    df = from_records(
        spark, enumerate(values), f"n int, value {data_type}"
    ).repartition(2)
    return [
        result
        for _, result in collect_sorted_tuples(
            df.select("n", column_fn(col("value")).alias("result"))
        )
    ]


@contextmanager
def stopped_after(owner, name: str, calls: int = 1):
    """Inject a crash right after the ``calls``-th call to a function or method, and assert that the block raises it."""
    original = getattr(owner, name)
    counter = itertools.count(1)

    def crashing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(counter) == calls:
            raise RuntimeError("planned crash")
        return result

    with mock.patch.object(owner, name, crashing_wrapper), pytest.raises(
        Exception, match="planned crash"
    ):
        yield
