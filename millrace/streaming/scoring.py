"""Score a stream of new samples with a saved classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from millrace.plans.classifier.samples import SAMPLE_SCHEMA, score_new_samples
from millrace.streaming.batches import AVAILABLE_NOW, Pace, read_parquet_stream


def score_sample_stream(
    spark: SparkSession,
    model_path: str,
    input_dir: str,
    location: str,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each new sample's score to ``<location>/scores`` exactly once, and return that table."""
    scores = score_new_samples(
        PipelineModel.load(model_path),
        read_parquet_stream(spark, input_dir, SAMPLE_SCHEMA, trigger),
    )
    trigger.writer(scores, f"{location}/progress").start(
        f"{location}/scores", format="parquet"
    ).awaitTermination()
    return spark.read.schema(scores.schema).parquet(f"{location}/scores")
