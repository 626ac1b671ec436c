"""Queries that run each operator on a dataset's full ``documents`` table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
)

from millrace.llm import toxicity
from millrace.llm.balanced_packing import pack_by_cost
from millrace.llm.decontamination import Benchmark, add_overlap
from millrace.llm.frames import text
from millrace.llm.language_id import add_language, fit_language_centroids
from millrace.llm.language_model import add_log_probability, train_language_model
from millrace.llm.licenses import add_licenses
from millrace.llm.near_duplicates import add_duplicate_cluster
from millrace.llm.repeats import add_unrepeated_bytes
from millrace.llm.token_matrices import pack_best_fit, write_matrices
from millrace.llm.tokens import Vocabulary
from millrace.llm.unigram import add_unigram_score, count_tokens
from millrace.session import scratch_folder
from millrace.sources.datasets import load_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def load_production_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary used for sequence packing."""
    return Vocabulary.load(TOKENIZER_FILE, END_ID, folder)


def toxicity_hold_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return in_fold(2, 4)


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the toxicity labels for training, excluding the holdout set."""
    return load_table(spark, sf_dir, "labels").filter(~toxicity_hold_out())


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document shares with the benchmark and a digest of the matched item ids."""
    benchmark = Benchmark(load_table(spark, sf_dir, "benchmark"))
    return add_overlap(load_table(spark, sf_dir, "documents"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into rows of 2048 token ids using best fit, write them to files and read them back."""
    sequences = pack_best_fit(
        load_table(spark, sf_dir, "documents"), load_production_vocabulary()
    )
    return write_matrices(sequences, scratch_folder(spark, "token-matrices"))


def balanced_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the cost-balanced sequences and a checksum of its token ids."""
    chunks = pack_by_cost(
        load_table(spark, sf_dir, "documents"), load_production_vocabulary()
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_cost",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without the held-out labels."""
    documents = load_table(spark, sf_dir, "documents")
    model = toxicity.train_toxicity(documents, training_labels(spark, sf_dir))
    scored = toxicity.add_toxicity(documents, model, "score")
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        toxicity_hold_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated spans of 200 bytes or more, and return the amount removed and a digest of each result."""
    n_bytes = octet_length(text()).cast("long")
    return add_unrepeated_bytes(load_table(spark, sf_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under the Bloom filter model and unigram baseline (10% holdout)."""
    documents = load_table(spark, sf_dir, "documents").withColumn(
        "held_out", in_fold(0, 10)
    )
    training = documents.filter("NOT held_out")
    scored = add_unigram_score(
        add_log_probability(documents, train_language_model(training)),
        count_tokens(training),
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the license texts and notices in each document."""
    return add_licenses(load_table(spark, sf_dir, "documents")).select(
        "doc_id", "license", "dice", "license_matches"
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near-duplicates, identified by its smallest ``doc_id``."""
    return add_duplicate_cluster(load_table(spark, sf_dir, "documents")).select(
        "doc_id", "class_id", "is_duplicate"
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language by nearest centroid and flag low-confidence predictions (20% holdout)."""
    documents = load_table(spark, sf_dir, "documents").withColumn(
        "held_out", in_fold(0, 5)
    )
    return add_language(
        documents, fit_language_centroids(documents.filter("NOT held_out"))
    ).select(
        "doc_id",
        "held_out",
        col("nearest_lang").alias("lang_pred"),
        col("lang_similarity").alias("score"),
        (col("detected_lang") != col("nearest_lang")).alias("rejected"),
    )
