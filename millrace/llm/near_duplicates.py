"""Cluster near-duplicates: documents whose weighted word shingles have a Jaccard similarity of 0.8 or more.

A cluster is a connected component of the similarity graph. Every edge is verified on the full texts,
without an all-pairs comparison within buckets:

1. Collapse exact duplicates into one node.
2. Assign nodes to LSH buckets by banding their DartMinHash signatures.
3. Compare each bucket's members with its most central member. This resolves nearly all of a
   near-duplicate cluster, regardless of its size.
4. If the other members still span several clusters, an edge between them may be missing. Apply an
   exact prefix filter on their rarest shingles to find the cross-cluster pairs that could meet
   the threshold, and compare those too.

Two documents that share a bucket and meet the threshold therefore always end up in the same cluster.
With the default bands, the probability that a pair shares no bucket is 1 in 20,000 at a similarity
of exactly 0.8, and 1 in five billion at 0.9.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    md5,
    struct,
    unhex,
    xxhash64,
)

from millrace.llm.arrays import lengths_to_offsets
from millrace.llm.components import connected_components
from millrace.llm.dart_minhash import WeightedSets, bucket_keys, signatures
from millrace.llm.frames import (
    ROW_BYTES,
    Columns,
    add_text_columns,
    join_on_row_key,
    skew_join_aggregate,
    to_list_array,
    map_batches,
    row_key,
    split_batches,
    slice_by_size,
    materialize,
    text,
    get_column_type,
    temp_column_name,
)

_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding settings for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's ``digest`` and LSH ``buckets``. A text without words has no buckets."""

    def compute_buckets(text_batch: pa.Array) -> Columns:
        shingle_sets = WeightedSets.of_shingles(text_batch, config.shingle_words)
        has_words = shingle_sets.totals() > 0
        keys = bucket_keys(
            signatures(shingle_sets, config.bands * config.band_size)[has_words],
            config.bands,
        )
        return [
            to_list_array(
                keys.ravel().view(np.int64),
                lengths_to_offsets(has_words * config.bands),
            )
        ]

    with_buckets = add_text_columns(texts, compute_buckets, "buckets array<long>")
    return with_buckets.select("node", unhex(md5("text")).alias("digest"), "buckets")


def _build_star_edges(sketches: DataFrame) -> DataFrame:
    """Return a (``bucket``, ``node``, ``centre``) edge from each non-center bucket member to the center.

    The center is the member with the largest total size of shared buckets: among edited copies, the original.
    """
    postings = sketches.select("node", explode("buckets").alias("bucket"))
    members = materialize(
        skew_join_aggregate(
            postings, postings.groupBy("bucket").count().filter("count > 1"), "bucket"
        )
    )
    centrality = members.groupBy("node").agg(F.sum("count").alias("company"))
    center = F.max(struct("company", "node"))["node"].alias("centre")
    centers = members.join(centrality, "node").groupBy("bucket").agg(center)
    return (
        skew_join_aggregate(members, centers, "bucket")
        .filter("node != centre")
        .drop("count")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct node pairs whose texts meet the similarity threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sizes = sum(
                pc.binary_length(batch[name]).to_numpy().astype(np.int64)
                for name in ("text", "other_text")
            )
            for rows in slice_by_size(sizes + ROW_BYTES):
                left = WeightedSets.of_shingles(
                    batch["text"][rows], config.shingle_words
                )
                right = WeightedSets.of_shingles(
                    batch["other_text"][rows], config.shingle_words
                )
                is_similar = left.similarity(right) >= config.threshold - _EPSILON
                yield batch["node"][rows].filter(is_similar), batch["other"][
                    rows
                ].filter(is_similar)

    pairs = pairs.toDF("node", "other").distinct()
    pairs_with_text = pairs.join(texts, "node").join(
        texts.toDF("other", "other_text"), "other"
    )
    return map_batches(
        pairs_with_text,
        verify,
        "node {0}, other {0}".format(get_column_type(texts, "node")),
    )


def _find_unresolved_nodes(star_edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for each bucket's non-center members if they span multiple clusters."""
    members = star_edges.join(roots, "node", "left").select(
        "bucket", "node", coalesce("root", "node").alias("root")
    )
    multi_cluster_buckets = (
        members.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("divided"))
        .filter("divided")
    )
    return (
        skew_join_aggregate(members, multi_cluster_buckets, "bucket")
        .select("node", "root")
        .distinct()
    )


def _extract_prefixes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each text's prefix: its rarest shingles, of which any near-duplicate must share at least one.

    Shingles found in only one cluster cannot link clusters and are dropped. ``rest`` is the cumulative
    weight of a shingle and all more frequent ones, and ``total`` is the weight of the whole text.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            shingle_sets = WeightedSets.of_shingles(batch["text"], config.shingle_words)
            nodes = batch["node"].take(shingle_sets.owner)
            cluster_ids = batch["family"].take(shingle_sets.owner)
            yield nodes, cluster_ids, shingle_sets.totals()[
                shingle_sets.owner
            ], shingle_sets.element.view(np.int64), shingle_sets.weight

    ddl = f"node {get_column_type(texts, 'node')}, family long, total double, shingle long, weight double"
    shingles = map_batches(
        texts.select("node", xxhash64("root").alias("family"), "text"),
        explode_shingles,
        ddl,
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("texts"), (F.min("family") != F.max("family")).alias("crosses")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("texts"), "shingle")
    suffix_weight = F.sum("weight").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    cross_cluster_shingles = skew_join_aggregate(
        shingles, shingle_stats.filter("crosses"), "shingle"
    )
    ranked = cross_cluster_shingles.select(
        "shingle", "node", "family", "total", suffix_weight.alias("rest")
    )
    return ranked.filter(col("rest") >= (config.threshold - _EPSILON) * col("total"))


def _find_cross_cluster_candidates(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that pass the prefix and positional filters of PPJoin (Xiao et al., 2008).

    In a matching pair, each text's suffix from the rarest shared shingle must weigh at least
    ``min_overlap_ratio`` of their combined weight. Joining on clusters before texts avoids a
    self-join within a large cluster.
    """
    min_overlap_ratio = threshold / (1 + threshold) - _EPSILON
    index_prefixes = prefixes.filter(
        col("rest") >= 2 * min_overlap_ratio * col("total")
    )
    probe_prefixes = prefixes.toDF(
        "shingle", "other", "other_family", "other_total", "other_rest"
    )
    cluster_min_weights = index_prefixes.groupBy("shingle", "family").agg(
        F.min("total").alias("lightest")
    )
    cross_cluster_probes = probe_prefixes.join(cluster_min_weights, "shingle").filter(
        (col("family") != col("other_family"))
        & (
            col("other_rest")
            >= min_overlap_ratio * (col("lightest") + col("other_total"))
        )
    )
    pairs = index_prefixes.join(cross_cluster_probes, ["shingle", "family"]).filter(
        (
            struct("total", "node")
            < struct(col("other_total").alias("total"), col("other").alias("node"))
        )
        & (
            least("rest", "other_rest")
            >= min_overlap_ratio * (col("total") + col("other_total"))
        )
    )
    return pairs.select("node", "other")


def _cluster_documents(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each distinct row ``key`` with its ``root``, the smallest key in its cluster."""
    texts = documents.select(row_key().alias("node"), text().alias("text"))
    sketches = materialize(_compute_sketches(texts, config))
    unique_sketches = sketches.groupBy("digest").agg(
        F.min("node").alias("node"), first("buckets").alias("buckets")
    )
    star_edges = materialize(_build_star_edges(unique_sketches))
    candidate_nodes = star_edges.select(
        explode(array("node", "centre")).alias("node")
    ).distinct()
    candidate_texts = materialize(
        texts.join(candidate_nodes, "node").dropDuplicates(["node"])
    )
    roots = connected_components(
        _verify_pairs(star_edges.select("node", "centre"), candidate_texts, config)
    )

    unresolved_texts = materialize(
        _find_unresolved_nodes(star_edges, roots).join(candidate_texts, "node")
    )
    pairs = _find_cross_cluster_candidates(
        materialize(_extract_prefixes(unresolved_texts, config)), config.threshold
    )
    roots = connected_components(
        roots.union(_verify_pairs(pairs, candidate_texts, config))
    )

    row_digests = sketches.select(col("node").alias("key"), "digest").distinct()
    row_nodes = skew_join_aggregate(
        row_digests, unique_sketches.drop("buckets"), "digest"
    )
    return materialize(
        row_nodes.join(roots, "node", "left").select(
            "key", coalesce("root", "node").alias("root")
        )
    )


def add_duplicate_cluster(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in the cluster, and ``is_duplicate``, false for that document.

    Texts without words are clustered only by exact match, with null treated as empty. Null ids sort last.
    Rows with the same id and text get the same result.
    """
    clusters = _cluster_documents(documents, config).selectExpr(
        "key", "root.doc_id AS class_id", "key != root AS is_duplicate"
    )
    return join_on_row_key(documents, clusters)


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per :func:`add_duplicate_cluster` cluster: the one with the smallest ``doc_id``."""
    key_col = temp_column_name()
    root_keys = (
        _cluster_documents(documents, config)
        .filter("key = root")
        .select(col("key").alias(key_col))
    )
    return (
        documents.withColumn(key_col, row_key())
        .join(root_keys, key_col)
        .dropDuplicates([key_col])
        .drop(key_col)
    )
