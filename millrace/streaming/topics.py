"""Message topics backed by Kafka or by a directory of Parquet files.

A message has a ``topic_partition``, a ``msg_offset`` within it, a ``msg_key``, a ``produced_at``
timestamp and a string ``payload``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from millrace.sources import files
from millrace.sources.keyed import CommitLabel
from millrace.sources.tables import BatchTable
from millrace.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    read_parquet_stream,
    run_batches,
)

MESSAGE_SCHEMA = "topic_partition bigint, msg_offset bigint, msg_key string, produced_at timestamp, payload string"
StartingOffsets = Literal["earliest", "latest"]


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each batch is published exactly once."""

    spark: SparkSession
    folder: str

    def subscribe(
        self, starting_offsets: StartingOffsets, checkpoint_dir: str, trigger: Pace
    ) -> DataFrame:
        """Return the messages as a stream. ``starting_offsets`` only applies to a new checkpoint."""
        marker_path = f"{checkpoint_dir}/joined"
        if starting_offsets == "latest" and not files.exists(self.spark, marker_path):
            # A file source cannot start at the latest offset, so checkpoint the existing files without reading them.
            backlog = read_parquet_stream(
                self.spark, self.folder, MESSAGE_SCHEMA, AVAILABLE_NOW
            )
            run_batches(
                backlog, lambda batch_df, label: None, checkpoint_dir, AVAILABLE_NOW
            )
            files.create_file(self.spark, marker_path, b"")
        return read_parquet_stream(self.spark, self.folder, MESSAGE_SCHEMA, trigger)

    def publish(self, messages: DataFrame, label: CommitLabel) -> None:
        """Publish a batch of messages, including any extra columns."""
        BatchTable(self.spark, self.folder, messages.schema.toDDL()).add_once(
            messages, label
        )

    def read(self, schema: str = MESSAGE_SCHEMA) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return BatchTable(self.spark, self.folder, schema).read()


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    Spark's Kafka sink provides at-least-once delivery. Each message carries its source partition
    and offset in headers, so consumers can deduplicate replayed batches.
    """

    spark: SparkSession
    servers: str
    name: str

    def subscribe(
        self, starting_offsets: StartingOffsets, checkpoint_dir: str, trigger: Pace
    ) -> DataFrame:
        """Return the messages as a stream. ``starting_offsets`` only applies to a new checkpoint."""
        reader = self.spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        # Without this, a hot partition of the topic would be read by a single task.
        reader = reader.option(
            "minPartitions", self.spark.sparkContext.defaultParallelism
        )
        if trigger.max_messages:
            reader = reader.option("maxOffsetsPerTrigger", trigger.max_messages)
        return from_kafka_records(
            reader.load(subscribe=self.name, startingOffsets=starting_offsets)
        )

    def publish(self, messages: DataFrame, label: CommitLabel) -> None:
        """Publish a batch of messages."""
        writer = (
            to_kafka_records(messages)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
        )
        writer.save(topic=self.name)


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://<servers>/<name>``, or a ``FolderTopic`` for any other URI."""
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        return KafkaTopic(spark, parts.netloc, parts.path.lstrip("/"))
    return FolderTopic(spark, uri)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        col("partition").cast("bigint").alias("topic_partition"),
        col("offset").alias("msg_offset"),
        col("key").cast("string").alias("msg_key"),
        col("timestamp").alias("produced_at"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records. Every column except key and payload becomes a header."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.drop("msg_key", "payload").columns
    ]
    key = col("msg_key").alias("key")
    value = col("payload").alias("value")
    return messages.select(key, value, array(*headers).alias("headers"))
