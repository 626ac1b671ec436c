"""Sensor jobs that run on the ``sensor_readings`` table of a data directory.

Jobs that write tables use a new scratch location and return the written data.
"""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.plans.sensors import cleaning, estimates
from millrace.plans.sensors.alerts import train_alert_classifier
from millrace.session import scratch_folder
from millrace.sources.database import Database
from millrace.sources.datasets import load_table

log = logging.getLogger(__name__)


def _load_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sensor_readings")


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each reading, normalised and parsed, if that version is valid."""
    return cleaning.clean_readings(_load_raw_readings(spark, data_dir)).select(
        *cleaning.READING_COLUMNS
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected line with its reason, so that valid and rejected rows add up to the input."""
    quarantine_path = scratch_folder(spark, "quarantine")
    log.info(
        "sensor lines: %s",
        cleaning.quarantine_rejected_lines(
            _load_raw_readings(spark, data_dir), quarantine_path
        ),
    )
    return spark.read.parquet(quarantine_path).select("line_id", "file_date", "reason")


def _split_into_batches(lines: DataFrame, split_date: date) -> list[DataFrame]:
    return [
        lines.filter(col("file_date") < split_date),
        lines.filter(col("file_date") >= split_date),
    ]


def site_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature percentiles per site, which are more robust to outliers than means."""
    return estimates.site_percentiles(clean_readings(spark, data_dir))


def active_count_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active sensors per day and over a rolling seven-day window."""
    return estimates.active_sensor_counts(clean_readings(spark, data_dir))


def alert_classifier(
    spark: SparkSession,
    data_dir: str,
    holdout_start: datetime = datetime(2026, 4, 24, tzinfo=UTC),
) -> DataFrame:
    """Train an alert classifier on temperature and humidity, and score the holdout period."""
    scored = train_alert_classifier(
        clean_readings(spark, data_dir), holdout_start, scratch_folder(spark, "models")
    )
    return scored.select("reading_id", "label", "probability", "prediction")
