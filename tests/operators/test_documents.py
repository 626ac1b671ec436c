"""Strict JSON decoding and validation rules. The invalid documents are synthetic."""

from pyspark.sql.functions import col

from millrace.operators.documents import (
    at_least,
    find_invalid_fields,
    decode_json,
    list_of,
    object_with,
    one_of,
    present,
)
from millrace.sources.datasets import from_records
from tests.support import get_final_plan, collect_sorted_tuples, utc


def decode(spark, texts, schema: str):
    return decode_json(
        from_records(spark, zip(texts), "text string").repartition(2),
        "text",
        schema,
        "doc",
    )


def assert_decoded_values(spark, data_type: str, expected: dict):
    expected_by_text = {
        f'{{"a": {value}}}': result for value, result in expected.items()
    }
    assert (
        dict(
            collect_sorted_tuples(
                decode(spark, expected_by_text, f"a {data_type}"), "text", "doc.a"
            )
        )
        == expected_by_text
    )


def test_decode_requires_single_well_formed_json_object(spark):
    malformed = [None, "", "null", "[{}]", '{"a": 1', '{"a": 1} x', "{}{}", "{},0]"]
    malformed += ["{'a': 1}", '{"a": NaN}', '{"a": 01}']
    values = {
        " {}\n": None,
        '{"A": 1}': None,
        '{"\\u0061": 2, "b": []}': 2,
        '{"a": 1, "a": 3}': 3,
    }
    documents = {text: {"a": value} for text, value in values.items()}
    expected = dict.fromkeys(malformed) | documents
    assert dict(collect_sorted_tuples(decode(spark, expected, "a int"))) == expected


def test_decode_does_not_coerce_types(spark):
    assert_decoded_values(
        spark,
        "int",
        {"-2147483648": -(2**31)}
        | dict.fromkeys(["2147483648", "1.0", "1e2", '"1"', "true", "[1]"]),
    )
    assert_decoded_values(
        spark,
        "string",
        {'""': "", '"null"': "null"} | dict.fromkeys(["1", "null", "{}", '["a"]']),
    )
    assert_decoded_values(
        spark, "boolean", {"false": False} | dict.fromkeys(["0", '"true"'])
    )
    assert_decoded_values(
        spark,
        "double",
        {"1": 1.0, "-0.25": -0.25, "2e2": 200.0}
        | dict.fromkeys(["1e999", '"1"', "true"]),
    )
    invalid_timestamps = dict.fromkeys(['"2026-04-24"', "1777000000"])
    assert_decoded_values(
        spark,
        "timestamp",
        {'"2026-04-24 01:00:00"': utc(2026, 4, 24, 1)} | invalid_timestamps,
    )
    assert_decoded_values(
        spark,
        "array<struct<b:int>>",
        {'[{"b": 1}, {"b": "1"}, 1]': [{"b": 1}, {"b": None}, None], '{"b": 1}': None},
    )


def test_validation_reports_each_invalid_field(spark):
    rules = {
        "tier": one_of("gold"),
        "id": present,
        "items": list_of(object_with(n=at_least(1)), min_items=1),
    }
    expected = {
        '{"id": "", "tier": "gold", "items": [{"n": 1}], "extra": 0}': [],
        '{"id": 1, "tier": "Gold", "items": []}': ["id", "items", "tier"],
        '{"id": "", "tier": "gold", "items": [{"n": 1}, null]}': ["items"],
        '{"id": "", "tier": "gold", "items": [{"n": 1}, {"n": 0}]}': ["items"],
        "[]": ["document"],
    }
    decoded_df = decode(
        spark, expected, "id string, tier string, items array<struct<n:int>>"
    )
    assert (
        dict(
            collect_sorted_tuples(
                decoded_df.select("text", find_invalid_fields(col("doc"), rules))
            )
        )
        == expected
    )


def test_filter_does_not_reparse_json(spark):
    plan = get_final_plan(
        decode(spark, ["{}"], "a int, b int").filter("doc.a IS NULL AND doc.b IS NULL")
    )
    assert plan.count("parseJson") == 1
