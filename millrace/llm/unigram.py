"""A unigram model with exact counts and additive smoothing, used as a baseline for the Bloom filter scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, log10

from millrace.llm.arrays import (
    count_unique,
    lengths_to_offsets,
    parent_indices,
    lookup_sorted,
)
from millrace.llm.frames import (
    Columns,
    add_text_columns,
    join_on_row_key,
    to_list_array,
    map_batches,
    row_key,
    split_batches,
    materialize,
    text,
)
from millrace.llm.language_model import END_TOKEN_HASH
from millrace.llm.words import WHITESPACE_TABLE, Words

ADDED_COUNT = 0.1
MAX_BROADCAST_TOKENS = 1 << 22
COUNT_BATCH_BYTES = 1 << 21


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and the hash of every token, including end tokens."""
    words = Words.split(texts, WHITESPACE_TABLE)
    return parent_indices(words.counts + 1), np.insert(
        words.hashes, words.offsets[1:], END_TOKEN_HASH
    ).view(np.int64)


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return the ``count`` per ``token``, identified by its 64-bit hash. Every text, even a null one, has one end token."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            count_unique(_hash_tokens(batch["text"])[1])
            for batch in split_batches(batches, COUNT_BATCH_BYTES)
        )

    partial_counts = map_batches(
        documents.select(text().alias("text")),
        count_per_batch,
        "token long, count long",
    )
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def add_unigram_score(
    documents: DataFrame,
    token_counts: DataFrame,
    alpha: float = ADDED_COUNT,
    max_broadcast: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Add ``base_score``, the sum over tokens of ``log10((c + alpha) / (N + alpha * (V + 1)))``.

    ``c`` is the token's count, ``V`` the vocabulary size and ``N`` the total count, which is added
    as ``train_tokens``. ``n_known`` is the number of tokens in the text with ``c > 0``.

    Fewer than ``max_broadcast`` tokens can have a count above ``N / max_broadcast``. Those are
    broadcast and only the rare tokens are joined, which keeps hot keys out of the join.
    """
    total_tokens, vocab_size = token_counts.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()
    is_common = col("count") > total_tokens // max_broadcast
    common_table = token_counts.filter(is_common).toArrow().sort_by("token")
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(
        (common_table["token"].to_numpy(), common_table["count"].to_numpy())
    )
    denominator = total_tokens + alpha * (vocab_size + 1)

    def score_common_tokens(texts: pa.Array) -> Columns:
        (common_tokens, common_counts), (text_indices, tokens) = (
            broadcast_counts.value,
            _hash_tokens(texts),
        )
        unique_tokens, inverse = np.unique(tokens, return_inverse=True)
        vocab_indices = lookup_sorted(common_tokens, unique_tokens)[inverse]
        found = vocab_indices >= 0
        scores = np.bincount(
            text_indices[found],
            np.log10((common_counts[vocab_indices[found]] + alpha) / denominator),
            len(texts),
        )
        rare_tokens = to_list_array(
            tokens[~found],
            lengths_to_offsets(np.bincount(text_indices[~found], minlength=len(texts))),
        )
        return (
            np.bincount(text_indices[found], minlength=len(texts)),
            scores,
            rare_tokens,
        )

    texts_df = documents.select(row_key().alias("key"), "text")
    scored_df = add_text_columns(
        texts_df,
        score_common_tokens,
        "n_known long, base_score double, rare array<long>",
    )
    scored_df = materialize(scored_df.drop("text").dropDuplicates(["key"]))
    rare_df = scored_df.select("key", explode("rare").alias("token")).join(
        token_counts.filter(~is_common), "token", "left"
    )
    count = coalesce("count", lit(0))
    rare_scores = rare_df.select(
        "key", (count > 0).cast("long"), log10((count + alpha) / denominator)
    )
    partial_scores = scored_df.drop("rare").union(rare_scores)
    total_scores = partial_scores.groupBy("key").agg(
        F.sum("n_known").alias("n_known"), F.sum("base_score").alias("base_score")
    )
    return join_on_row_key(documents, total_scores).withColumn(
        "train_tokens", lit(total_tokens).cast("long")
    )
