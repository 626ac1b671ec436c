"""Language identification using a nearest-centroid classifier on TF-IDF vectors.

Each text is represented by hashed UTF-8 byte n-grams of its normalised words, weighted by
``1 + ln(count)`` times inverse document frequency and L2-normalised. Spherical k-means fits
several centroids per language to cover its different scripts and genres.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, create_map, lit, xxhash64

from millrace.llm.arrays import (
    count_unique,
    sliding_uint64,
    lengths_to_offsets,
    parent_indices,
)
from millrace.llm.frames import (
    Columns,
    add_text_columns,
    to_binary_array,
    get_bytes_and_offsets,
    map_batches,
    split_batches,
    text,
)
from millrace.llm.words import Words

UNDETERMINED = "und"
NGRAM_BYTE_LENGTHS = (2, 3, 4)
FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS
CENTROIDS_PER_LANGUAGE = 4
EXAMPLES_PER_LANGUAGE = 1000
ACCEPTANCE_QUANTILE = 0.99
# Caps the centroids that are collected and broadcast at 128 MB.
MAX_CENTROIDS = 1024
KMEANS_ITERATIONS = 10
PREDICTION_SCHEMA = "nearest_lang string, lang_similarity double, detected_lang string"


@dataclass(frozen=True)
class SparseVectors:
    """Sparse row vectors in coordinate (COO) format, sorted by ``row``."""

    count: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    @classmethod
    def of_grams(cls, texts: pa.Array) -> SparseVectors:
        """Count the hashed n-grams in each text."""
        words = Words.normalised(texts)
        data, word_offsets = words.joined()
        row_indices = parent_indices(np.diff(word_offsets[words.offsets])).astype(
            np.uint32
        )
        byte_windows = sliding_uint64(data).astype(np.uint32)
        keys = []
        for size in NGRAM_BYTE_LENGTHS:
            features = (byte_windows & (1 << 8 * size) - 1) * np.uint32(
                0x9E3779B1
            ) >> 32 - FEATURE_BITS
            same_text = row_indices[: 1 - size] == row_indices[size - 1 :]
            keys.append((row_indices << FEATURE_BITS | features)[: 1 - size][same_text])
        unique_keys, counts = count_unique(np.concatenate(keys))
        unique_keys = unique_keys.astype(np.int64)
        return cls(
            len(texts),
            unique_keys >> FEATURE_BITS,
            unique_keys & NUM_FEATURES - 1,
            counts,
        )

    def tf_idf(self, idf: np.ndarray) -> SparseVectors:
        """Convert the counts to L2-normalised TF-IDF vectors."""
        weights = (1 + np.log(self.value, dtype=np.float32)) * idf[self.feature]
        norms = np.sqrt(np.bincount(self.row, weights * weights, self.count))
        return SparseVectors(
            self.count,
            self.row,
            self.feature,
            (weights / norms[self.row]).astype(np.float32),
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each row to each centroid, or 0 for empty rows."""
        similarities = np.zeros((self.count, len(centroids)))
        offsets = np.searchsorted(self.row, np.arange(self.count + 1))
        non_empty = np.flatnonzero(np.diff(offsets))
        for i, centroid in enumerate(centroids):
            similarities[non_empty, i] = np.add.reduceat(
                centroid.take(self.feature) * self.value, offsets[non_empty]
            )
        return similarities

    def centres(self, assignments: np.ndarray) -> np.ndarray:
        """Return the L2-normalised centroid of each non-empty cluster."""
        cluster_ids, assignments = np.unique(assignments, return_inverse=True)
        sums = np.bincount(
            assignments[self.row] * NUM_FEATURES + self.feature,
            self.value,
            len(cluster_ids) * NUM_FEATURES,
        )
        sums = sums.reshape(len(cluster_ids), NUM_FEATURES)
        return (
            sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1e-12)
        ).astype(np.float32)


def spherical_k_means(vectors: SparseVectors, max_clusters: int) -> np.ndarray:
    """Fit up to ``max_clusters`` centroids, seeding each new one from the rows least similar to the existing ones."""
    assignments = np.zeros(vectors.count, np.int64)
    centroids = vectors.centres(assignments)
    for k in range(2, max_clusters + 1):
        max_similarity = vectors.cosines(centroids).max(axis=1)
        assignments[np.argsort(max_similarity, kind="stable")[: vectors.count // k]] = (
            max_clusters
        )
        for _ in range(KMEANS_ITERATIONS):
            centroids = vectors.centres(assignments)
            prev_assignments = assignments
            assignments = vectors.cosines(centroids).argmax(axis=1)
            if np.array_equal(prev_assignments, assignments):
                break
    return centroids


@dataclass(frozen=True)
class LanguageCentroids:
    """A fitted model in which centroid ``i`` predicts ``languages[i]`` within a cosine distance of ``radius[i]``."""

    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    radius: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Predict the language of each text and return the ``PREDICTION_SCHEMA`` columns."""
        if not len(self.languages):
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [UNDETERMINED] * len(texts),
            )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        cosines = SparseVectors.of_grams(texts).tf_idf(self.idf).cosines(self.centroids)
        nearest = cosines.argmax(axis=1)
        similarity = cosines.max(axis=1).clip(0, 1) * has_letter
        language = np.where(has_letter, self.languages[nearest], UNDETERMINED)
        return (
            language,
            similarity,
            np.where(1 - similarity <= self.radius[nearest], language, UNDETERMINED),
        )


def _inverse_document_frequencies(
    labelled_df: DataFrame, num_documents: int
) -> np.ndarray:
    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in split_batches(batches):
            doc_counts += np.bincount(
                SparseVectors.of_grams(batch["text"]).feature, minlength=NUM_FEATURES
            )
        yield np.flatnonzero(doc_counts), doc_counts[doc_counts > 0]

    partial_counts = map_batches(
        labelled_df.select("text"),
        count_doc_frequencies,
        "feature long, documents long",
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.bincount(
        totals["feature"].to_numpy(), totals["documents"].to_numpy(), NUM_FEATURES
    )
    return (1 + np.log((1 + num_documents) / (1 + frequencies))).astype(np.float32)


def _sample_per_language(
    labelled_df: DataFrame, distinct_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample distinct texts by thresholding ``draw``, aiming for slightly more than ``sample_size`` per language."""
    map_args = [
        lit(arg)
        for lang, count in distinct_counts.items()
        for arg in (lang, 1.2 * sample_size / count)
    ]
    fraction = create_map(*map_args).cast("map<string, double>")[col("lang")]
    return labelled_df.filter(col("draw") < fraction).dropDuplicates(["lang", "draw"])


def fit_language_centroids(
    documents: DataFrame,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    acceptance_quantile: float = ACCEPTANCE_QUANTILE,
) -> LanguageCentroids:
    """Fit a model on the ``text`` and ``lang`` columns, skipping rows with a null ``lang`` or no letters.

    Document frequencies are computed over all remaining rows. Centroids are fitted on at most
    ``examples_per_language`` distinct texts per language, so a dominant language costs no more
    than a rare one. A language's radius is the ``acceptance_quantile`` of its examples' cosine
    distances to their nearest centroid.
    """
    uniform_hash = xxhash64(text()) / 2.0**64 + 0.5
    labelled_df = documents.select(
        col("lang").cast("string"), text().alias("text"), uniform_hash.alias("draw")
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    counts_df = labelled_df.groupBy("lang").agg(F.count("*"), count_distinct("draw"))
    lang_counts = counts_df.limit(MAX_CENTROIDS + 1).collect()
    if len(lang_counts) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(
            f"so many languages need more than the {MAX_CENTROIDS} centroids that may be broadcast"
        )
    idf = _inverse_document_frequencies(
        labelled_df, sum(num_rows for _, num_rows, _ in lang_counts)
    )

    def vectorise(texts: pa.Array) -> Columns:
        vectors = SparseVectors.of_grams(texts).tf_idf(idf)
        offsets = lengths_to_offsets(np.bincount(vectors.row, minlength=len(texts)))
        return to_binary_array(
            vectors.feature.astype(np.int32), offsets
        ), to_binary_array(vectors.value, offsets)

    def fit_centroids(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("draw")[:examples_per_language]
        features, offsets = get_bytes_and_offsets(examples["features"].combine_chunks())
        values, _ = get_bytes_and_offsets(examples["values"].combine_chunks())
        row_indices = parent_indices(np.diff(offsets) // 4)
        vectors = SparseVectors(
            len(examples), row_indices, features.view(np.int32), values.view(np.float32)
        )
        centroids = spherical_k_means(vectors, centroids_per_language)
        radius = np.quantile(
            1 - vectors.cosines(centroids).max(axis=1).clip(0, 1),
            acceptance_quantile,
            method="higher",
        )
        lang_fields = {"lang": examples["lang"][0].as_py(), "radius": radius}
        return pa.Table.from_pylist(
            [lang_fields | {"centroid": centroid.tobytes()} for centroid in centroids]
        )

    sampled_df = _sample_per_language(
        labelled_df,
        {lang: num_distinct for lang, _, num_distinct in lang_counts},
        examples_per_language,
    )
    vectors_df = add_text_columns(
        sampled_df, vectorise, "features binary, values binary"
    )
    centroids_df = (
        vectors_df.drop("text")
        .groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, radius double, centroid binary")
    )
    table = centroids_df.toArrow().sort_by(
        [("lang", "ascending"), ("centroid", "ascending")]
    )
    centroids = np.frombuffer(
        b"".join(table["centroid"].to_pylist()), np.float32
    ).reshape(-1, NUM_FEATURES)
    return LanguageCentroids(
        idf, table["lang"].to_numpy(), centroids, table["radius"].to_numpy()
    )


def add_language(documents: DataFrame, model: LanguageCentroids) -> DataFrame:
    """Add document-level language predictions without a shuffle.

    ``nearest_lang`` is the language of the nearest centroid, with ties broken alphabetically, and
    ``lang_similarity`` is the cosine similarity to it. ``detected_lang`` is the same language, or
    ``und`` if the text falls outside its radius. The result is ``und``, 0 and ``und`` if the text is
    null or has no letters, or if the model has no languages.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(
        documents, lambda texts: broadcast_model.value.predict(texts), PREDICTION_SCHEMA
    )
