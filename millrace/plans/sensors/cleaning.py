"""Parse, deduplicate and validate raw sensor lines.

A raw line has the reading's fields as strings, the ``delivered_at`` of its file and a ``line_id``
that orders lines by arrival. A later line with the same ``reading_id`` supersedes an earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from millrace.functions.numbers import parse_decimal, parse_double
from millrace.functions.text import null_if_empty, trimmed
from millrace.functions.times import floor_instant, parse_instant
from millrace.operators.merge import keep_latest_per_key
from millrace.operators.projection import with_columns_evaluated_once
from millrace.session import staged

# Required columns of every input file.
READING_COLUMNS = (
    "reading_id",
    "sensor_id",
    "site",
    "temperature_c",
    "humidity_pct",
    "status",
    "recorded_at",
)
MEASURES = ("temperature_c", "humidity_pct")
# Raw strings that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")
NORMAL_STATUS = "ok"
MEASURE_DECIMAL_TYPE = "decimal(6,2)"
# Possible outcomes of loading a file.
LOADED, REFUSED = "loaded", "refused"


# Building the parser expressions takes many JVM calls, so cache them across loads and micro-batches.
@cache
def _normalise_field(name: str) -> Column:
    return when(~col(name).isin(*MISSING_TOKENS), trimmed(col(name)))


@cache
def _build_field_parsers() -> dict[str, Column]:
    return {
        "sensor_id": null_if_empty(col("sensor_id")),
        "site": col("site"),
        **{name: parse_double(col(f"{name}_text")) for name in MEASURES},
        "status": lower(coalesce("status", lit(NORMAL_STATUS))),
        "recorded_at": parse_instant(col("recorded_at")),
    }


def with_reading_id(lines: DataFrame) -> DataFrame:
    """Trim ``reading_id``; missing or blank values become null."""
    return lines.withColumn("reading_id", null_if_empty(_normalise_field("reading_id")))


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Normalise and parse all fields except ``reading_id``; missing or malformed values become null.

    Measures are parsed as doubles. Their source strings are kept in ``<measure>_text`` for exact arithmetic.
    """
    normalised = lines.withColumns(
        {
            name: _normalise_field(name)
            for name in ("sensor_id", "site", "status", "recorded_at")
        }
        | {f"{name}_text": _normalise_field(name) for name in MEASURES}
    )
    return with_columns_evaluated_once(normalised, _build_field_parsers())


@cache
def defect() -> Column:
    """Return the first validation error of a parsed line, or null if the line is valid."""
    return (
        when(isnull("reading_id"), "no_reading_id")
        .when(isnull("sensor_id"), "no_sensor_id")
        .when(isnull("site"), "no_site")
        .when(isnull("temperature_c"), "bad_temperature")
        .when(isnull("humidity_pct"), "bad_humidity")
        .when(isnull("recorded_at"), "bad_time")
    )


@cache
def as_written(measure: str, decimal_type: str) -> Column:
    """Parse a measure's source string as ``decimal_type``, returning null on overflow."""
    return parse_decimal(col(f"{measure}_text"), col(measure), decimal_type)


@cache
def overflows() -> Column:
    """Return whether any measure of a parsed line overflows the fact table's decimal type."""
    temperature_overflows, humidity_overflows = (
        isnotnull(name)
        & (F.abs(name) > 9999)
        & as_written(name, MEASURE_DECIMAL_TYPE).isNull()
        for name in MEASURES
    )
    return temperature_overflows | humidity_overflows


def cast_to_fact_types(readings: DataFrame) -> DataFrame:
    """Cast parsed readings to the fact table's types: two-decimal measures and whole-second timestamps."""
    fact_columns = {name: as_written(name, MEASURE_DECIMAL_TYPE) for name in MEASURES}
    fact_columns["recorded_at"] = floor_instant(col("recorded_at"))
    return readings.withColumns(fact_columns).drop(
        *(f"{name}_text" for name in MEASURES)
    )


def deduplicate_readings(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Keep and parse the latest line of each reading, with its number of input lines in ``line_count``.

    Lines without an id collapse into one invalid row. Superseded lines are never parsed.
    """
    keyed = with_reading_id(lines.select(*per, "line_id", *READING_COLUMNS))
    return with_parsed_fields(
        keep_latest_per_key(
            keyed, ["reading_id", *per], "line_id", line_count=count("*")
        )
    )


def clean_readings(lines: DataFrame) -> DataFrame:
    """Return the valid readings of one batch. A reading whose latest line is invalid is dropped entirely."""
    return deduplicate_readings(lines).filter(defect().isNull())


@dataclass(frozen=True)
class CleanedFiles:
    """The valid ``readings`` of the accepted files, and one report per input file in delivery order.

    A report has ``delivered_at``, ``input_rows``, ``valid_rows`` and ``outcome``.
    """

    readings: DataFrame
    reports: list[dict]


@contextmanager
def cleaned_files(lines: DataFrame) -> Iterator[CleanedFiles]:
    """Clean each file independently in a single pass. Reject the whole file if a valid reading overflows."""
    parsed = deduplicate_readings(lines, per=["delivered_at"]).drop("line_id")
    with staged(
        parsed.withColumns({"valid": defect().isNull(), "overflows": overflows()})
    ) as validated:
        file_stats = validated.groupBy("delivered_at").agg(
            F.sum("line_count").alias("input_rows"),
            count_if("valid").alias("valid_rows"),
            when(bool_or(col("valid") & col("overflows")), REFUSED)
            .otherwise(LOADED)
            .alias("outcome"),
        )
        reports = file_stats.toArrow().sort_by("delivered_at").to_pylist()
        rejected_deliveries = [
            report["delivered_at"] for report in reports if report["outcome"] == REFUSED
        ]
        readings = validated.filter(
            col("valid") & ~col("delivered_at").isin(rejected_deliveries)
        )
        yield CleanedFiles(readings.drop("line_count", "valid", "overflows"), reports)


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each raw line; null for lines that batch cleaning keeps.

    The latest lines are joined back on ``line_id``, which is unique, so a heavily duplicated
    reading cannot skew the join.
    """
    latest = deduplicate_readings(lines).select(
        "line_id", lit(True).alias("_is_last"), defect().alias("_defect")
    )
    reason = (
        when(null_if_empty(_normalise_field("reading_id")).isNull(), "no_reading_id")
        .when(isnull("_is_last"), "superseded")
        .otherwise(col("_defect"))
    )
    return lines.join(latest, "line_id", "left").select(
        *lines.columns, reason.alias("reason")
    )


def quarantine_rejected_lines(lines: DataFrame, path: str) -> dict[str, int]:
    """Write rejected lines with their raw fields and reason to the new directory ``path``; return row counts."""
    with_rejection_reason(lines).filter(isnotnull("reason")).write.parquet(path)
    input_count = lines.count()
    rejected_count = lines.sparkSession.read.parquet(path).count()
    return {
        "input_rows": input_count,
        "valid_rows": input_count - rejected_count,
        "rejected_rows": rejected_count,
    }
