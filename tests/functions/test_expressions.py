"""Boundary and invalid-input tests for the column functions."""

import math
import sys
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from millrace.functions import arrays, numbers, text, times
from tests.support import evaluate_expression, utc


def assert_evaluates_to(spark, expression, expected: dict, data_type: str = "string"):
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, expression, list(expected), data_type),
            )
        )
        == expected
    )


def test_whitespace_matches_python_except_separator_controls():
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }
    assert set(text.WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.text(text.WHITE_SPACE + "a~!\x7f\0é😀\u200b", max_size=5), min_size=40)
)
def test_trimmed_matches_python_strip(spark, texts):
    assert evaluate_expression(spark, text.trimmed, texts) == [
        value.strip(text.WHITE_SPACE) for value in texts
    ]


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    valid = {"21.5": 21.5, "+.5": 0.5, "5.": 5.0, "-2.15e+01": -21.5, "1e-999": 0.0}
    invalid = [
        None,
        "",
        " 1",
        "1\n",
        *"21,5 NaN inf -Infinity 1d 1f 0x1p3 1e999 ٣ . 1e".split(),
    ]
    assert_evaluates_to(spark, numbers.parse_double, valid | dict.fromkeys(invalid))


def test_parse_int_accepts_only_32_bit_integers(spark):
    valid = {"+007": 7, "-2147483648": -(2**31)}
    assert_evaluates_to(
        spark,
        numbers.parse_int,
        valid | dict.fromkeys(["2147483648", "1.0", "1e2", "", "-"]),
    )


def test_parse_decimal_rounds_without_floating_point_error(spark):
    rounded = {
        "2.675": "2.68",
        "-0.125": "-0.13",
        "0.00499999999999999999999": "0.00",
        "9999.994": "9999.99",
    }
    rounded |= {"2.15e+01": "21.50", "0e99": "0.00", "1e-999999999": "0.00"}
    expected = {value: Decimal(result) for value, result in rounded.items()}
    expected |= dict.fromkeys(["9999.995", "1e300", "1d"])
    assert_evaluates_to(
        spark,
        lambda value: numbers.parse_decimal(
            value, numbers.parse_double(value), "decimal(6,2)"
        ),
        expected,
    )


def test_bin_values_assigns_boundary_values_to_upper_bin(spark):
    expected = {
        -math.inf: "low",
        0.9: "low",
        1.0: "mid",
        2.0: "high",
        math.nan: None,
        None: None,
    }
    assert_evaluates_to(
        spark,
        lambda value: numbers.bin_values(value, [1, 2], ["low", "mid", "high"]),
        expected,
        "double",
    )
    with pytest.raises(ValueError, match="ascend"):
        numbers.bin_values(lit(1), [2, 1], ["a", "b", "c"])


def test_parse_instant_accepts_only_valid_iso_dates_and_timestamps(spark):
    valid = {
        "2026-02-13": utc(2026, 2, 13),
        "2026-02-13 08:05:00": utc(2026, 2, 13, 8, 5),
        "2026-02-13T00:30:00.9+01:00": utc(2026, 2, 12, 23, 30, 0, 900_000),
        "2026-02-13T00:00:00+23:59": utc(2026, 2, 12, 0, 1),
        "2026-02-13T00:00:00-18:30": utc(2026, 2, 13, 18, 30),
        "2024-02-29T23:59:59.999999999Z": utc(2024, 2, 29, 23, 59, 59, 999_999),
    }
    invalid = [
        "12:30",
        "2026",
        "now",
        "2026-02-30",
        "0000-01-01",
        "2026-02-13T24:00:00",
        "2026-02-13T08:05",
        None,
    ]
    invalid += [
        "2026-02-13T00:00:00+24:00",
        "2026-02-13T00:00:00+01:60",
        "2026-02-30T00:00:00+20:00",
    ]
    assert_evaluates_to(spark, times.parse_instant, valid | dict.fromkeys(invalid))
    assert_evaluates_to(
        spark,
        lambda value: times.parse_instant(value, require_time=True),
        {"2026-02-13": None},
    )


def test_utc_date_and_floor_instant_handle_pre_epoch_timestamps(spark):
    instant = utc(1969, 12, 31, 23, 59, 59, 500_000)
    assert_evaluates_to(
        spark, times.utc_date, {instant: date(1969, 12, 31)}, "timestamp"
    )
    assert_evaluates_to(
        spark,
        times.floor_instant,
        {instant: utc(1969, 12, 31, 23, 59, 59)},
        "timestamp",
    )
    assert_evaluates_to(
        spark,
        lambda value: times.floor_instant(value, 3600),
        {instant: utc(1969, 12, 31, 23)},
        "timestamp",
    )


def test_local_date_handles_daylight_saving_time(spark):
    expected = {
        utc(2026, 3, 28, 22, 30): date(2026, 3, 28),
        utc(2026, 3, 29, 22, 30): date(2026, 3, 30),
    }
    assert_evaluates_to(
        spark,
        lambda value: times.local_date(value, "Europe/Berlin"),
        expected,
        "timestamp",
    )


def test_append_missing_elements_preserves_existing_duplicates_and_nulls(spark):
    inputs = [None, [], ["a", None, "a"]]
    actual = evaluate_expression(
        spark,
        lambda items: arrays.append_missing_elements(items, lit(["b", "a", "b"])),
        inputs,
        "array<string>",
    )
    assert actual == [["b", "a"], ["b", "a"], ["a", None, "a", "b"]]
    null_array = lit(None).cast("array<string>")
    assert (
        evaluate_expression(
            spark,
            lambda items: arrays.append_missing_elements(items, null_array),
            inputs,
            "array<string>",
        )
        == inputs
    )
