"""Test Bloom filter error rates and compare the unigram and n-gram models with in-memory references."""

import math
import re
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.llm import queries
from millrace.llm.bloom import LogFrequencyFilter, build_shard, quantise_counts
from millrace.llm.language_model import (
    Smoothing,
    add_log_probability,
    train_language_model,
)
from millrace.llm.unigram import add_unigram_score, count_tokens
from millrace.sources.datasets import from_records
from tests.llm.corpus import collect_by_doc_id, make_documents, prose
from tests.support import assert_same_rows, get_data_dir, collect_sorted_tuples

SENTENCE = "the quick brown fox jumps over the lazy dog"
TRAINING_TEXTS = [
    None,
    "",
    *[SENTENCE] * 300,
    *(prose(seed, 80, ["a", "B", "ç"]) for seed in range(40)),
]
EVALUATION_TEXTS = [
    None,
    SENTENCE,
    " ".join(reversed(SENTENCE.split())),
    "never seen words",
    prose("new", 400, ["a", "b", "ç"]),
]


def _tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def _reference_unigram_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in _tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for tokens in map(_tokenize, texts):
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield sum(token in counts for token in tokens), counts.total(), score


def _reference_smoothed_scores(training_texts, texts, order, smoothing=Smoothing()):
    def extract_ngrams(text):
        tokens = [None, *_tokenize(text)]
        stops = range(2, len(tokens) + 1)
        return [
            [
                tuple(tokens[stop - size : stop])
                for size in range(1, min(order, stop) + 1)
            ]
            for stop in stops
        ]

    exact_counts = Counter(
        ngram
        for text in training_texts
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    counts = Counter(
        {
            ngram: 0.75 * 2 ** count.bit_length() - 0.5
            for ngram, count in exact_counts.items()
        }
    )
    counts[()] = sum(len(_tokenize(text)) for text in training_texts)
    vocab_size = sum(len(ngram) == 1 for ngram in exact_counts) + 1
    for text in texts:
        score = 0.0
        for ngrams in extract_ngrams(text):
            probability = 1 / (smoothing.unseen_ratio * vocab_size)
            for ngram in ngrams:
                context_count = counts[ngram[:-1]]
                prior_weight = (
                    smoothing.floor
                    + smoothing.scale * context_count**smoothing.exponent
                    if ngram[:-1]
                    else vocab_size
                )
                probability = (counts[ngram] + prior_weight * probability) / (
                    context_count + prior_weight
                )
            score += math.log10(probability)
        yield score


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = rng.zipf(1.5, 20_000)
    levels = LogFrequencyFilter.of_shard(build_shard(keys[:20_000], counts)).levels(
        keys
    )
    error = levels - quantise_counts(np.append(counts, np.zeros(20_000)))
    assert (
        error.min() == 0 and (error > 0).mean() < 0.015 and (error > 1).mean() < 0.001
    )


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_quantised_reference_with_and_without_broadcast(spark, order):
    # Oversize the Bloom filter to avoid false positives.
    model = train_language_model(
        make_documents(spark, TRAINING_TEXTS),
        order,
        bits_per_entry=2000,
        text_bytes_per_shard=4000,
    )
    scores = collect_by_doc_id(
        add_log_probability(make_documents(spark, EVALUATION_TEXTS), model), "score"
    )
    assert model.shards > 5
    assert scores == pytest.approx(
        list(_reference_smoothed_scores(TRAINING_TEXTS, EVALUATION_TEXTS, order)),
        rel=1e-12,
    )
    assert scores == collect_by_doc_id(
        add_log_probability(
            make_documents(spark, EVALUATION_TEXTS), model, max_broadcast_bytes=0
        ),
        "score",
    )
    assert scores[1] > scores[2] + 5


@pytest.mark.parametrize("training", [TRAINING_TEXTS, []], ids=["trained", "untrained"])
def test_batched_shard_scoring_matches_broadcast_on_edge_cases(spark, training):
    model = train_language_model(
        make_documents(spark, training), text_bytes_per_shard=4000
    )
    rows = [
        *enumerate([*TRAINING_TEXTS, *EVALUATION_TEXTS, prose("long", 30_000)]),
        *[(7, SENTENCE)] * 50,
        (None, None),
        (None, "a"),
    ]
    edge_cases_df = from_records(
        spark,
        [(*row, "kept") for row in rows],
        "doc_id bigint, text string, lot string",
    )
    score_sharded = partial(
        add_log_probability,
        model=model,
        max_broadcast_bytes=-1,
        text_bytes_per_lot=5000,
    )
    assert collect_sorted_tuples(score_sharded(edge_cases_df)) == collect_sorted_tuples(
        add_log_probability(edge_cases_df, model)
    )
    assert score_sharded(edge_cases_df.limit(0)).isEmpty()


@pytest.mark.parametrize("max_broadcast", [1, 100, 10**6])
def test_unigram_scores_match_reference_for_any_broadcast_limit(spark, max_broadcast):
    counts = count_tokens(make_documents(spark, TRAINING_TEXTS))
    scored_df = add_unigram_score(
        make_documents(spark, EVALUATION_TEXTS), counts, max_broadcast=max_broadcast
    )
    actual = collect_by_doc_id(scored_df, "n_known", "train_tokens", "base_score")
    assert_same_rows(
        actual,
        list(_reference_unigram_scores(TRAINING_TEXTS, EVALUATION_TEXTS)),
        ordered=True,
    )


def test_query_baseline_is_exact_and_model_outperforms_it_on_held_out_texts(spark):
    data_dir = get_data_dir("sf0.01")
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    training_texts = [
        text
        for doc_id, text in enumerate(texts)
        if zlib.crc32(str(doc_id).encode()) % 10
    ]
    scores_df = queries.language_model_scores(spark, data_dir)
    rows = collect_by_doc_id(
        scores_df, "n_known", "train_tokens", "base_score", "score", "held_out"
    )
    assert_same_rows(
        [row[:3] for row in rows],
        list(_reference_unigram_scores(training_texts, texts)),
        ordered=True,
    )
    assert (
        sum(
            score - base_score for _, _, base_score, score, held_out in rows if held_out
        )
        > 0
    )
