"""Consumers of the weather topic, whose payloads are JSON forecasts with a temperature in Celsius."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count_if,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType

from millrace.functions.times import SECONDS_PER_HOUR, floor_instant
from millrace.operators.documents import decode_json, cast_variant_strict
from millrace.session import allow_duplicate_json_keys, cached
from millrace.sources.keyed import KeyedTable, CommitLabel
from millrace.streaming.batches import AVAILABLE_NOW, Pace, run_batches
from millrace.streaming.topics import MESSAGE_SCHEMA, Topic

CONVERSION_SCHEMA = "celsius double, fahrenheit double, kelvin double"
REJECT_SCHEMA = f"{MESSAGE_SCHEMA}, reason string"
HOURLY_SCHEMA = """
    msg_key string not null, hour_start timestamp not null, message_count bigint,
    min_celsius double, max_celsius double, avg_celsius double, sum_celsius double"""


def with_temperature(messages: DataFrame) -> DataFrame:
    """Add the parsed ``celsius`` value, or a rejection ``reason``, to a batch or streaming DataFrame."""
    decoded = decode_json(
        messages, "payload", "current struct<temperature_2m:variant>", "forecast"
    )
    raw_temperature = col("forecast.current.temperature_2m")
    reason = (
        when(isnull("forecast"), "malformed")
        .when(raw_temperature.isNull(), "missing_temperature")
        .when(isnull("celsius"), "not_a_number")
    )
    readings = decoded.withColumn(
        "celsius", cast_variant_strict(raw_temperature, DoubleType())
    )
    return readings.withColumn("reason", reason).drop("forecast")


def convert_temperatures(messages: DataFrame) -> DataFrame:
    """Replace valid payloads with Celsius, Fahrenheit and Kelvin as JSON; invalid ones get a ``reason``."""
    celsius = col("celsius")
    temperatures = struct(
        celsius,
        bround(celsius * 9 / 5 + 32, 2).alias("fahrenheit"),
        bround(celsius + 273.15, 2).alias("kelvin"),
    )
    payload = when(celsius.isNotNull(), to_json(temperatures)).otherwise(col("payload"))
    return with_temperature(messages).withColumn("payload", payload).drop("celsius")


def unpack_conversions(messages: DataFrame) -> DataFrame:
    """Parse converted payloads into ``celsius``, ``fahrenheit`` and ``kelvin`` columns."""
    parsed = messages.withColumn("scales", from_json("payload", CONVERSION_SCHEMA))
    return parsed.select("topic_partition", "msg_offset", "msg_key", "scales.*")


def convert(
    source: Topic,
    sink: Topic,
    rejects: Topic,
    consumer: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Republish each temperature with Fahrenheit and Kelvin added, starting from the earliest offset.

    Invalid messages go to the dead-letter topic ``rejects`` with a reason. Each ``consumer`` has its
    own checkpoint under ``progress``.
    """

    def publish_batch(batch_df: DataFrame, label: CommitLabel) -> None:
        with cached(batch_df):
            sink.publish(batch_df.filter(isnull("reason")).drop("reason"), label)
            rejects.publish(batch_df.filter(isnotnull("reason")), label)

    allow_duplicate_json_keys(source.spark)
    checkpoint_dir = f"{progress}/{consumer}"
    run_batches(
        convert_temperatures(source.subscribe("earliest", checkpoint_dir, pace)),
        publish_batch,
        checkpoint_dir,
        pace,
    )


def follow(
    source: Topic, sink: Topic, consumer: str, progress: str, pace: Pace = AVAILABLE_NOW
) -> None:
    """Copy messages to ``sink``, starting from the latest offset and resuming from the checkpoint on restart."""
    checkpoint_dir = f"{progress}/{consumer}"
    run_batches(
        source.subscribe("latest", checkpoint_dir, pace),
        sink.publish,
        checkpoint_dir,
        pace,
    )


def consumption_report(converted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the offset range and the converted and rejected counts for each source partition."""
    outputs = converted.select(
        "topic_partition", "msg_offset", lit(True).alias("converted")
    ).union(rejected.select("topic_partition", "msg_offset", lit(False)))
    return outputs.groupBy("topic_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if("converted").alias("converted_count"),
        count_if(~col("converted")).alias("rejected_count"),
    )


def _merge_partial_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    merged = partial_aggregates.groupBy("msg_key", "hour_start").agg(
        F.sum("message_count").alias("message_count"),
        F.min("min_celsius").alias("min_celsius"),
        F.max("max_celsius").alias("max_celsius"),
        F.sum("sum_celsius").alias("sum_celsius"),
    )
    return merged.withColumn("avg_celsius", col("sum_celsius") / col("message_count"))


class HourlyStatistics:
    """Running temperature statistics per station and UTC hour, stored under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.progress = f"{location}/progress"
        self.table = KeyedTable(
            spark,
            f"{location}/hourly",
            HOURLY_SCHEMA,
            ["msg_key", "hour_start"],
            split_by="hour_start",
        )

    def consume(self, source: Topic, pace: Pace = AVAILABLE_NOW) -> None:
        """Aggregate valid messages with a non-null key by hour, including arbitrarily late data."""
        allow_duplicate_json_keys(source.spark)
        run_batches(
            source.subscribe("earliest", self.progress, pace),
            self.add_batch,
            self.progress,
            pace,
        )

    def add_batch(self, messages: DataFrame, label: CommitLabel) -> None:
        """Merge one micro-batch into the affected daily partitions."""
        readings = with_temperature(messages.filter(isnotnull("msg_key"))).filter(
            isnotnull("celsius")
        )
        partial_aggregates = readings.select(
            "msg_key",
            floor_instant(col("produced_at"), SECONDS_PER_HOUR).alias("hour_start"),
            lit(1).alias("message_count"),
            *(
                col("celsius").alias(f"{statistic}_celsius")
                for statistic in ("min", "max", "sum")
            ),
        )
        self.table.merge(
            _merge_partial_aggregates(partial_aggregates),
            lambda existing, updates: _merge_partial_aggregates(
                existing.unionByName(updates)
            ),
            label=label,
        )
