"""Sketch-based statistics of cleaned readings. Sketches have a fixed size and merge across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    when,
)

from millrace.plans.sensors.marts import reading_date

QUANTILES = {"p50_c": 0.5, "p95_c": 0.95, "p99_c": 0.99}
# 2^14 registers give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def site_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p95 and p99 temperatures per site, within a rank error of ``1 / accuracy``."""
    site_stats = readings.groupBy("site").agg(
        count("*").alias("readings_count"),
        percentile_approx("temperature_c", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_columns = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return site_stats.select("site", "readings_count", *quantile_columns)


def active_sensor_counts(readings: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct sensors per day and over the rolling ``window_days`` days ending on that day.

    Readings are aggregated into one HLL sketch per day; only the sketches are replicated across windows.
    """
    daily_sketches = readings.groupBy(reading_date()).agg(
        count("*").alias("readings_count"),
        hll_sketch_agg("sensor_id", HLL_LG_CONFIG_K).alias("sensors"),
    )
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    is_window_end = col("age") == 0
    windows = exploded.groupBy(
        date_add("reading_date", "age").alias("reading_date")
    ).agg(
        F.max(when(is_window_end, col("readings_count"))).alias("readings_count"),
        F.max(when(is_window_end, hll_sketch_estimate("sensors"))).alias("sensors_day"),
        hll_sketch_estimate(hll_union_agg("sensors")).alias(
            f"sensors_{window_days}_days"
        ),
    )
    return windows.filter(isnotnull("readings_count"))
