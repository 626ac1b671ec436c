"""Strict decoding of JSON text into typed, nested columns, and validation of the result."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    concat,
    forall,
    is_variant_null,
    lit,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from millrace.functions.numbers import is_finite
from millrace.functions.times import parse_instant
from millrace.operators.projection import with_columns_evaluated_once

Rule = Callable[[Column], Column]
WHOLE_DOCUMENT = "document"


def decode_json(
    df: DataFrame, text_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse the JSON object in ``text_col`` into ``output_col``, a struct with the DDL ``schema``.

    The result is null unless the whole text is one well-formed object. Fields of the wrong JSON type
    become null, whereas ``from_json`` would coerce ``7`` to ``"7"``. Keys are case-sensitive and
    undeclared fields are ignored. For duplicate keys, the last value is used if the session allows
    them (see ``session.allow_duplicate_json_keys``); otherwise the text is treated as malformed.
    """
    target_schema = StructType.fromDDL(schema)
    text = col(text_col)
    # Spark's parser stops after the first value. Wrapping the text in an array that ends with a
    # sentinel forces it to keep parsing, so trailing content is detected.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    variant_struct = when(
        try_variant_get("_sealed", "$[1]", "bigint") == sentinel,
        try_variant_get("_sealed", "$[0]", _with_variant_leaves(target_schema)),
    )
    parsed_df = (
        df.withColumn("_sealed", wrapped)
        .withColumn(output_col, variant_struct)
        .drop("_sealed")
    )
    return with_columns_evaluated_once(
        parsed_df, {output_col: cast_variant_strict(col(output_col), target_schema)}
    )


def _with_variant_leaves(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = (
            f"`{field.name}`:{_with_variant_leaves(field.dataType)}"
            for field in data_type
        )
        return f"struct<{','.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_with_variant_leaves(data_type.elementType)}>"
    return "variant"


def cast_variant_strict(value: Column, data_type: DataType) -> Column:
    """Cast variants, including those nested in structs and arrays, to their declared type; null on a mismatch."""
    match data_type:
        case StructType():
            fields = (
                cast_variant_strict(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
            return when(value.isNotNull(), struct(*fields))
        case ArrayType():
            return transform(
                value,
                lambda element: cast_variant_strict(element, data_type.elementType),
            )
        case VariantType():
            return when(~is_variant_null(value), value)
        case StringType():
            return when(schema_of_variant(value) == "STRING", value.try_cast("string"))
        case BooleanType():
            return when(
                schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean")
            )
        case IntegralType():
            return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))
        case DoubleType():
            number = value.try_cast("double")
            return when(
                schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
                & is_finite(number),
                number,
            )
        case TimestampType():
            return parse_instant(
                cast_variant_strict(value, StringType()), require_time=True
            )
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")


def present(value: Column) -> Column:
    """Check that the field has a non-null value of its declared type."""
    return value.isNotNull()


def one_of(*allowed: str) -> Rule:
    """Return a rule that requires an exact match with one of the ``allowed`` values."""
    return lambda value: value.isin(*allowed)


def at_least(minimum: int) -> Rule:
    """Return a rule that requires a number greater than or equal to ``minimum``."""
    return lambda value: value >= minimum


def object_with(**rules: Rule) -> Rule:
    """Return a rule that requires a nested object whose named fields satisfy their rules."""

    def validate_object(value: Column) -> Column:
        is_valid = value.isNotNull()
        for name, rule in rules.items():
            is_valid &= rule(value[name])
        return is_valid

    return validate_object


def list_of(rule: Rule, min_items: int = 0) -> Rule:
    """Return a rule that requires an array of at least ``min_items`` elements, all satisfying ``rule``."""
    return lambda value: (array_size(value) >= min_items) & forall(value, rule)


def find_invalid_fields(document: Column, rules: Mapping[str, Rule]) -> Column:
    """Return the sorted names of the fields that fail validation, or ``['document']`` for a null document.

    A rule that evaluates to null, as most do for a missing value, counts as a failure.
    """
    invalid_names = [
        when(~rules[name](document[name]).eqNullSafe(True), name)
        for name in sorted(rules)
    ]
    return when(document.isNull(), array(lit(WHOLE_DOCUMENT))).otherwise(
        array_compact(array(*invalid_names))
    )
