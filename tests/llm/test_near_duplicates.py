"""Test MinHash collision rates and check duplicate clusters against a brute-force pairwise comparison."""

import math
import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace.llm import queries
from millrace.llm.components import connected_components
from millrace.llm.dart_minhash import WeightedSets, signatures
from millrace.llm.near_duplicates import (
    SimilarityConfig,
    add_duplicate_cluster,
    drop_near_duplicates,
)
from millrace.sources.datasets import from_records
from tests.llm.corpus import collect_by_doc_id, make_documents, replace_words, prose
from tests.support import get_data_dir, collect_sorted_tuples


def _shingle_weights(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    counts = Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def _weighted_jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def _equivalence_classes(texts):
    weights, cluster_ids = list(map(_shingle_weights, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (texts[i] or "") == (texts[j] or "") or _weighted_jaccard(
            weights[i], weights[j]
        ) >= 0.8:
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize("scale", [0.01, 1, 40])
def test_signature_collision_rate_approximates_weighted_jaccard(scale):
    weights = np.random.default_rng(3).random((2, 30)) * scale
    left, right = (
        signatures(WeightedSets(1, np.arange(30, dtype=np.uint64), row), 4000)
        for row in weights
    )
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["one", prose(1, 2000), "", prose(2, 20)]
    batched = signatures(WeightedSets.of_shingles(pa.array(texts), 5), 125)
    unbatched = [
        signatures(WeightedSets.of_shingles(pa.array([text]), 5), 125)[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
    ]
    actual = collect_sorted_tuples(
        connected_components(from_records(spark, edges, "one int, other int"))
    )
    assert actual == [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in range(1001, 2000)),
    ]


@pytest.mark.parametrize(
    "nearness", [SimilarityConfig(), SimilarityConfig(bands=8, band_size=1)]
)
def test_clusters_match_brute_force_despite_lsh_bucket_collisions(spark, nearness):
    template = prose("template", 140)
    chain = [prose("chain", 120)]
    for step in range(8):
        chain.append(replace_words(chain[-1], step, 2))
    templated_texts = [f"{template} {prose(i, 25)}" for i in range(40)]
    texts = [
        *chain,
        *templated_texts,
        *(
            replace_words(text, "copy", 1 + i % 4)
            for i, text in enumerate(templated_texts[::2])
        ),
        *(replace_words(prose("family", 100), i, i % 5) for i in range(60)),
        *(
            None,
            "",
            "?!",
            "?!",
            "...",
            "Two words",
            "two, WORDS",
            "words two",
            "la " * 50,
            "la " * 51,
            "la " * 6,
        ),
    ]
    random.Random(1).shuffle(texts)
    assert collect_by_doc_id(
        add_duplicate_cluster(make_documents(spark, texts), nearness), "class_id"
    ) == _equivalence_classes(texts)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = prose("kept", 200)
    words = prose("edge", 104).split()
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (9, replace_words(text, 1, 1)),
        (None, "no id"),
        (5, None),
        (6, ""),
    ]
    threshold_rows = [
        (10, " ".join(words)),
        (11, " ".join(words[:84])),
        (12, " ".join(words[21:])),
    ]
    deduplicated_df = drop_near_duplicates(
        from_records(spark, rows + threshold_rows, "doc_id bigint, text string")
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (4,),
        (5,),
        (10,),
        (12,),
    ]


def test_query_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert collect_by_doc_id(
        queries.near_duplicate_classes(spark, data_dir), "class_id"
    ) == _equivalence_classes(texts)
