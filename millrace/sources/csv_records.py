"""Detect CSV record boundaries in parallel across file blocks.

A quote starts a quoted field only as the field's first character; embedded quotes are escaped by doubling.
Outside quotes, LF, CRLF and CR all terminate a record and may be mixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    when,
)

from millrace.functions.arrays import collect_in_order
from millrace.session import materialise

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r]*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_COMPLETE_RECORDS_PATTERN = rf"^{_FIELD_PATTERN}(?:[,\r]{_FIELD_PATTERN})*+\z"


class UnclosedQuoteError(ValueError):
    """A CSV file, or its header line, ends inside a quoted field."""

    def __init__(self, paths: Sequence[str]):
        super().__init__(f"a quote is never closed in {', '.join(sorted(paths))}")


def file_position_columns() -> list[Column]:
    """Return the source file column ``_uri`` and the within-file sort keys ``_block_start`` and ``_serial``."""
    return [
        col("_metadata.file_path").alias("_uri"),
        col("_metadata.file_block_start").alias("_block_start"),
        monotonically_increasing_id().alias("_serial"),
    ]


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & ~line.rlike(_COMPLETE_RECORDS_PATTERN)


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each non-empty file's ``_uri``, first line and multiline flag in a single scan."""
    lines = spark.read.text(list(paths)).select(*file_position_columns(), "value")
    first_line = min_by("value", when(col("_block_start") == 0, col("_serial")))
    # collect_set makes Spark use hash aggregation for the strings; it would otherwise sort all lines.
    is_multiline = size(collect_set(when(_has_unclosed_quote(col("value")), True))) > 0
    return lines.groupBy("_uri").agg(
        first_line.alias("first_line"), is_multiline.alias("spans_lines")
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose each row's quote state transition with all preceding transitions in ``window``.

    ``if_closed`` and ``if_open`` indicate whether a quote is open after the transition, given a closed or
    open initial state. A transition preserves, toggles or resets the state to a fixed value, so only the
    toggles since the last reset matter.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    if_closed = col("if_closed")
    if_open = col("if_open")
    toggle_parity = col("flipped")
    last_reset = last(
        when(if_closed == if_open, if_closed != toggle_parity), ignorenulls=True
    ).over(running_window)
    parity_df = transitions.withColumn(
        "flipped", count_if(if_closed & ~if_open).over(running_window) % 2 == 1
    )
    states = {
        "if_closed": coalesce(last_reset, lit(False)),
        "if_open": coalesce(last_reset, lit(True)),
    }
    return parity_df.withColumns(
        {name: state != toggle_parity for name, state in states.items()}
    ).drop("flipped")


def _compute_block_states(lines: DataFrame) -> DataFrame:
    """Compute each block's start and end quote states and the number of records that end before it.

    Only per-block summaries are combined across blocks.
    """
    summaries = lines.groupBy("_uri", "_block_start").agg(
        *(max_by(state, "_serial").alias(state) for state in ("if_closed", "if_open")),
        *(
            count_if(~col(state)).alias(f"ends_{state}")
            for state in ("if_closed", "if_open")
        ),
    )
    file_window = Window.partitionBy("_uri").orderBy("_block_start")
    blocks = _accumulate_quote_state(summaries, file_window).withColumn(
        "starts_open", lag("if_closed", 1, False).over(file_window)
    )
    record_count = when(col("starts_open"), col("ends_if_open")).otherwise(
        col("ends_if_closed")
    )
    record_offset = (F.sum(record_count).over(file_window) - record_count).alias(
        "earlier_records"
    )
    return blocks.select(
        "_uri",
        "_block_start",
        "starts_open",
        col("if_closed").alias("ends_open"),
        record_offset,
    )


def read_multiline_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each ``record`` after the header with its :func:`file_position_columns`, preserving embedded line breaks.

    Each block is evaluated for both initial states, outside and inside a quoted field. The block
    summaries then determine the actual state. Blank records are skipped, and an unclosed quote raises an error.
    """
    line = col("value")
    transitions = spark.read.text(list(paths), lineSep="\n").select(
        *file_position_columns(),
        line,
        _has_unclosed_quote(line).alias("if_closed"),
        (~line.contains('"') | _has_unclosed_quote(concat(lit('"'), line))).alias(
            "if_open"
        ),
    )
    block_window = Window.partitionBy("_uri", "_block_start").orderBy("_serial")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    record_counts = {
        f"ended_{state}": count_if(~col(state)).over(preceding_window)
        for state in ("if_closed", "if_open")
    }
    lines = materialise(
        _accumulate_quote_state(transitions, block_window).withColumns(record_counts)
    )

    blocks = materialise(_compute_block_states(lines))
    file_states = blocks.groupBy("_uri").agg(
        max_by("ends_open", "_block_start").alias("ends_open")
    )
    if unclosed_uris := [uri for uri, _ in file_states.filter("ends_open").collect()]:
        raise UnclosedQuoteError(unclosed_uris)

    index_in_block = when(col("starts_open"), col("ended_if_open")).otherwise(
        col("ended_if_closed")
    )
    record_number = (col("earlier_records") + index_in_block).alias("number")
    record_text = array_join(
        collect_in_order(line, struct("_block_start", "_serial")), "\n"
    )
    lf_delimited_records = (
        lines.join(blocks, ["_uri", "_block_start"])
        .groupBy("_uri", record_number)
        .agg(record_text.alias("text"))
    )
    cr_delimited_parts = when(
        col("text").contains("\r"), regexp_extract_all("text", lit(_RECORD_PATTERN), 0)
    )
    records = lf_delimited_records.select(
        "_uri",
        col("number").alias("_block_start"),
        posexplode(cr_delimited_parts.otherwise(array("text"))).alias(
            "_serial", "record"
        ),
    )
    return records.filter("_block_start + _serial > 0").filter(
        col("record").rlike(r"[^\x00-\x20]")
    )
