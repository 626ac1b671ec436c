"""Slices, alignment and statistics, compared with pandas on the same small table."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import col

from millrace.operators import slicing
from millrace.operators.statistics import grouped_statistics, profile_columns
from millrace.sources.datasets import from_records
from tests.support import assert_same_rows, collect_sorted_tuples

ROWS = [(label * 3, label, -label, label % 4) for label in range(30)]
PANDAS_DF = pd.DataFrame(ROWS, columns=["label", "a", "b", "c"]).set_index("label")


@pytest.fixture
def table(spark):
    return from_records(spark, reversed(ROWS), "label bigint, a int, b int, c int")


@pytest.mark.parametrize(
    ("labels", "columns"),
    [((4, 21), ("a", "b")), ((None, 9), ("b", None)), ((80, None), (None, "a"))],
)
def test_label_slices_include_both_bounds(table, labels, columns):
    expected = PANDAS_DF.loc[slice(*labels), slice(*columns)]
    assert collect_sorted_tuples(
        slicing.slice_by_label(table, "label", labels, columns)
    ) == list(expected.itertuples(name=None))


@pytest.mark.parametrize(
    "positions",
    [slice(3, 9), slice(None, 4), slice(25, 10**9), slice(-5, None), slice(9, 3)],
)
def test_position_slices_exclude_upper_bound(table, positions):
    sliced_df = slicing.slice_by_position(table, "label", positions, slice(1, 3))
    assert collect_sorted_tuples(sliced_df) == [
        (row[0] // 3, *row)
        for row in PANDAS_DF.iloc[positions, 1:3].itertuples(name=None)
    ]


def test_head_and_tail_overlap_on_a_short_table(table):
    head_tail_df = slicing.head_and_tail(table.where("a < 3"), "label", head=2, tail=10)
    expected = [
        ("head", 1, 0),
        ("head", 2, 3),
        ("tail", 1, 0),
        ("tail", 2, 3),
        ("tail", 3, 6),
    ]
    assert collect_sorted_tuples(head_tail_df, "side", "position", "label") == expected


def test_tables_align_by_label(spark, table):
    other_df = from_records(spark, [(6, 60), (0, 1), (1, 10)], "label bigint, c int")
    joined_df = slicing.join_aligned_columns(
        table.where("a < 3"), other_df, "label", ["c"]
    )
    assert collect_sorted_tuples(joined_df, "label", "c") == [
        (0, 1),
        (3, None),
        (6, 60),
    ]
    assert collect_sorted_tuples(
        slicing.filter_by_aligned_rows(table, other_df, "label", col("c") > 5)
    ) == [ROWS[2]]


def test_update_cells_inserts_no_rows_and_preserves_types(table):
    updated_df = slicing.update_cells(table, "label", {(3, "b"): 7, (4, "b"): 8})
    assert collect_sorted_tuples(updated_df) == [ROWS[0], (3, 1, 7, 1), *ROWS[2:]]
    assert updated_df.dtypes == table.dtypes


@pytest.fixture
def measured(spark):
    rows = [
        ("a", 1.0),
        ("a", 3.0),
        ("a", math.nan),
        ("one", 40.0),
        ("none", None),
        (None, 50.0),
        ("", math.nan),
    ]
    return from_records(spark, rows, "key string, value double")


def test_sql_filter_treats_nan_as_null_but_preserves_it_in_output(measured):
    assert collect_sorted_tuples(
        slicing.filter_by_sql(measured, "value > 30"), "value"
    ) == [(40.0,), (50.0,)]
    assert_same_rows(
        collect_sorted_tuples(
            slicing.filter_by_sql(measured, "value IS NULL AND key = 'a'")
        ),
        [("a", math.nan)],
    )


def test_statistics_skip_missing_keys_and_values(measured):
    result = grouped_statistics(measured, ["key"], {"value": ["mean", "std", "max"]})
    expected = [
        ("", None, None, None),
        ("a", 2.0, math.sqrt(2), 3.0),
        ("none", None, None, None),
        ("one", 40.0, None, 40.0),
    ]
    assert_same_rows(collect_sorted_tuples(result), expected)


def test_profile_counts_non_missing_values(measured):
    assert collect_sorted_tuples(profile_columns(measured)) == [
        ("key", 0, "string", 6, 7),
        ("value", 1, "double", 4, 7),
    ]
    assert collect_sorted_tuples(
        profile_columns(measured.limit(0)), "non_null_count", "row_count"
    ) == [(0, 0), (0, 0)]
