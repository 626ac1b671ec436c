"""Micro-batch processing without data loss or duplicates across restarts.

On restart, Spark replays the last uncommitted batch under the same label, which sinks use as an
idempotency key. The jobs keep their state in tables rather than in the state store: they must
handle arbitrarily late data, so no watermark could ever evict it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from millrace.sources.keyed import SequencedCommit


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    With an ``interval`` such as ``"30 seconds"`` the query runs indefinitely; otherwise it stops once
    caught up. ``max_files`` and ``max_messages`` limit the batch size for file and Kafka sources.
    """

    interval: str | None = None
    max_files: int | None = None
    max_messages: int | None = None

    def writer(self, stream: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return a writer for ``stream`` that uses this trigger and checkpoints to ``checkpoint_dir``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint_dir
        )


AVAILABLE_NOW = Pace()


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, trigger: Pace
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories with an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if trigger.max_files:
        reader = reader.option("maxFilesPerTrigger", trigger.max_files)
    return reader.parquet(input_dir)


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, SequencedCommit], None],
    checkpoint_dir: str,
    trigger: Pace,
) -> None:
    """Call ``handler`` with each micro-batch and a commit label that is unique across queries."""
    query_id_future = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, SequencedCommit(str(query_id_future.result()), batch_id))

    query = trigger.writer(stream, checkpoint_dir).foreachBatch(process_batch).start()
    query_id_future.set_result(query.id)
    try:
        query.awaitTermination()
    finally:
        query.stop()
