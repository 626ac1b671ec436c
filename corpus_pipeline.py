"""Five-stage pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables, and processes the full output of the previous stage. Every
stage but the last preserves its input columns. Any column may be null, duplicate rows are allowed,
and empty input produces empty output.

Stages whose output passes through Python cap the session's Arrow batch size at 8 MB, unless the
session already configures a size.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from millrace.llm.balanced_packing import pack_by_cost
from millrace.llm.decontamination import Benchmark, drop_contaminated
from millrace.llm.frames import configure_arrow_batch_size, materialize
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.queries import load_production_vocabulary, training_labels
from millrace.llm.repeats import remove_repeats
from millrace.llm.toxicity import drop_toxic, train_toxicity
from millrace.session import build_session
from millrace.sources.datasets import load_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a weakly supervised toxicity classifier on ``docs`` and drop the documents it flags."""
    configure_arrow_batch_size(spark)
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of 200+ bytes, drop documents this empties, and recompute ``n_chars``."""
    configure_arrow_batch_size(spark)
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, Benchmark(load_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into cost-balanced 2048-token sequences, returning one row per piece with its token IDs."""
    configure_arrow_batch_size(spark)
    return pack_by_cost(docs, load_production_vocabulary()).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising intermediate results in the shared directory."""
    docs = load_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--tables", required=True, help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
