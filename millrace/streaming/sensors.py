"""Incrementally update the sensor fact table and site mart from a stream of raw lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from millrace.operators.merge import upsert_newest
from millrace.plans.sensors import cleaning
from millrace.plans.sensors.cleaning import READING_COLUMNS
from millrace.plans.sensors.marts import site_daily_stats
from millrace.plans.sensors.warehouse import (
    READING_SCHEMA,
    SITE_MART_KEYS,
    SITE_MART_SCHEMA,
)
from millrace.session import cached
from millrace.sources.keyed import KeyedTable, CommitLabel, refresh_summary
from millrace.sources.tables import BatchTable
from millrace.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    read_parquet_stream,
    run_batches,
)

LINE_SCHEMA = "line_id bigint, file_date date, " + ", ".join(
    f"{name} string" for name in READING_COLUMNS
)


class StreamingReadingStore:
    """Tables populated from a stream of sensor lines, stored under ``location``.

    Each line is validated independently, and the valid line with the highest ``line_id`` is kept for
    each reading. The result therefore does not depend on arrival order or micro-batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, location: str, *, with_site_mart: bool = True
    ):
        self.spark = spark
        self.location = location
        self.with_site_mart = with_site_mart
        self.fact = KeyedTable(
            spark,
            f"{location}/readings",
            f"{READING_SCHEMA}, line_id bigint",
            ["reading_id"],
            split_by="recorded_at",
        )
        self.site_mart = KeyedTable(
            spark,
            f"{location}/site_daily",
            SITE_MART_SCHEMA,
            SITE_MART_KEYS,
            split_by="reading_date",
        )
        self._quarantine = BatchTable(
            spark, f"{location}/quarantine", f"{LINE_SCHEMA}, reason string"
        )

    def consume(self, input_dir: str, trigger: Pace = AVAILABLE_NOW) -> None:
        """Ingest raw sensor lines from ``input_dir``."""
        lines = read_parquet_stream(self.spark, input_dir, LINE_SCHEMA, trigger)
        run_batches(lines, self.add_batch, f"{self.location}/progress", trigger)

    def add_batch(self, lines: DataFrame, label: CommitLabel) -> None:
        """Quarantine invalid lines, upsert valid readings, and refresh the mart for their old and new dates."""
        raw = lines.withColumn("raw", struct("*"))
        parsed = cleaning.with_parsed_fields(cleaning.with_reading_id(raw))
        validated = parsed.withColumn(
            "reason",
            coalesce(cleaning.defect(), when(cleaning.overflows(), "overflow")),
        )
        is_invalid = isnotnull("reason")
        with cached(
            cleaning.cast_to_fact_types(
                validated.withColumn("raw", when(is_invalid, col("raw")))
            )
        ) as validated:
            self._quarantine.add_once(
                validated.filter(is_invalid).select("raw.*", "reason"), label
            )
            readings = validated.filter(~is_invalid).select(*READING_COLUMNS, "line_id")
            merge_fn = partial(upsert_newest, keys=self.fact.keys, version="line_id")
            self.fact.merge(readings, merge_fn, label=label, cache=False)
        if self.with_site_mart:
            refresh_summary(self.fact, self.site_mart, site_daily_stats)

    def quarantine(self) -> DataFrame:
        """Return the quarantined raw lines with their rejection ``reason``."""
        return self._quarantine.read()
