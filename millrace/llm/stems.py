"""Word-prefix features and feature selection for binary text classification.

A stem is the first 3 to 10 bytes of a word, or the whole word. Stems generalise to inflected and
compound forms not seen in training, in any language that separates words with spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from millrace.functions.numbers import total
from millrace.llm.arrays import (
    count_unique,
    lengths_to_offsets,
    parent_indices,
    lookup_sorted,
    concat_ranges,
)
from millrace.llm.frames import (
    Columns,
    to_list_array,
    map_batches,
    split_batches,
    materialize,
)
from millrace.llm.words import Words, hash_spans

STEM_BYTES = range(3, 11)
# Cap on the distinct words counted per stem in a text; higher counts add no signal.
SATURATION_COUNT = 4
MAX_SELECTED_STEMS = 1024


def _hash_stems(words: Words, word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stem count of each selected word, and the stem hashes. A whole word includes its trailing space."""
    lengths = words.lengths[word_idx]
    counts = (lengths - STEM_BYTES.start + 1).clip(0, len(STEM_BYTES)) + 1
    stem_lengths = concat_ranges(STEM_BYTES.start, counts)
    stem_lengths[lengths_to_offsets(counts)[1:] - 1] = lengths + 1
    return counts, hash_spans(
        words.data, np.repeat(words.starts[word_idx], counts), stem_lengths
    ).view(np.int64)


@dataclass(frozen=True)
class StemCounts:
    """Sparse counts sorted by row: text ``row[i]`` has ``count[i]`` distinct words with stem ``vocabulary[stem[i]]``."""

    vocabulary: np.ndarray
    row: np.ndarray
    stem: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: np.ndarray | None = None) -> StemCounts:
        """Count the stems in ``vocabulary``, a sorted array of hashes, or all stems if it is omitted."""
        unique_words, word_type = np.unique(words.hashes, return_inverse=True)
        representative_idx = np.empty(len(unique_words), np.int64)
        representative_idx[word_type] = np.arange(len(word_type))
        n_stems, hashes = _hash_stems(words, representative_idx)
        if vocabulary is None:
            vocabulary, stem = np.unique(hashes, return_inverse=True)
        else:
            stem = lookup_sorted(vocabulary, hashes)
            n_stems = np.bincount(
                parent_indices(n_stems)[stem >= 0], minlength=len(unique_words)
            )
            stem = stem[stem >= 0]
        row_type_pairs, _ = count_unique(
            (words.owner << 32 | word_type)[n_stems[word_type] > 0]
        )
        row = row_type_pairs >> 32
        type_idx = row_type_pairs & 0xFFFFFFFF
        stem = stem[
            concat_ranges(lengths_to_offsets(n_stems)[type_idx], n_stems[type_idx])
        ]
        row_stem_pairs, count = count_unique(
            np.repeat(row, n_stems[type_idx]) << 32 | stem
        )
        return cls(
            vocabulary,
            row_stem_pairs >> 32,
            row_stem_pairs & 0xFFFFFFFF,
            count.clip(max=SATURATION_COUNT),
        )

    def as_columns(self, n_texts: int) -> Columns:
        """Return two list columns holding each text's stems and their counts."""
        offsets = np.searchsorted(self.row, np.arange(n_texts + 1))
        return to_list_array(self.stem, offsets), to_list_array(self.count, offsets)

    @classmethod
    def from_columns(
        cls, vocabulary: np.ndarray, stems: pa.Array, counts: pa.Array
    ) -> StemCounts:
        """Rebuild the counts from the output of :meth:`as_columns`."""
        row = parent_indices(stems.value_lengths().to_numpy())
        return cls(
            vocabulary, row, stems.flatten().to_numpy(), counts.flatten().to_numpy()
        )


def select_predictive_stems(
    examples: DataFrame, limit: int = MAX_SELECTED_STEMS
) -> np.ndarray:
    """Return sorted hashes of the ``limit`` stems most significantly associated with a high ``target`` (0 to 1)."""

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, 1 << 21):
            counts = StemCounts.of(Words.normalised(batch["text"]))
            positive = counts.count * batch["target"].to_numpy()[counts.row]
            yield counts.vocabulary, np.bincount(
                counts.stem, counts.count
            ), np.bincount(counts.stem, positive)

    batch_counts = map_batches(
        examples.select("text", "target"),
        count_stems,
        "stem long, uses double, positive double",
    )
    # Round so that floating-point summation order cannot break ties between stems.
    sums = [F.round(total(name), 6).alias(name) for name in ("uses", "positive")]
    totals = materialize(batch_counts.groupBy("stem").agg(*sums))
    base_rate = totals.agg((total("positive") + 1) / (total("uses") + 2)).first()[0]
    positive = col("positive")
    negative = col("uses") - col("positive")
    stem_rate = (positive + base_rate) / (col("uses") + 1)
    log_likelihood_ratio = positive * log(stem_rate / base_rate) + negative * log(
        (1 - stem_rate) / (1 - base_rate)
    )
    top_stems = (
        totals.filter(stem_rate > base_rate)
        .orderBy(log_likelihood_ratio.desc(), "stem")
        .limit(limit)
    )
    return np.sort(
        np.array([row.stem for row in top_stems.select("stem").collect()], np.int64)
    )
