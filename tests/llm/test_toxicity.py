"""Tests for the label model on simulated labelling functions, and the toxicity classifier on held-out texts.

The toxic content in these texts is synthetic.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from millrace.llm import queries
from millrace.llm.label_model import fit_label_model
from millrace.llm.toxicity import add_toxicity, drop_toxic, train_toxicity
from millrace.sources.datasets import from_records, load_table
from tests.llm.corpus import collect_by_doc_id, make_documents, prose
from tests.support import get_data_dir, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(2)
    y_true = rng.random(60_000) < 0.2
    p_given_toxic = np.array([0.7, 0.6, 0.5, 0.6, 0.5, 0.05])
    p_given_clean = np.array([0.01, 0.03, 0.01, 0.02, 0.12, 0.4])
    votes = rng.random((len(y_true), 6)) < np.where(
        y_true[:, None], p_given_toxic, p_given_clean
    )
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(y_true)) < 0.01)])
    polarities = np.array([1, 1, 1, 1, 1, 0, 1])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan), polarities)

    assert model.positive_share == pytest.approx(0.2, abs=0.02)
    accuracies = [
        (y_true[fired] == polarity).mean()
        for fired, polarity in zip(votes.T, polarities)
    ]
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.correlations[4, 6] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    correlated_pair_only = np.array([[0, 0, 0, 0, 1, 0, 1]], bool)
    empirical_posterior = y_true[(votes == correlated_pair_only).all(axis=1)].mean()
    assert model.posterior(correlated_pair_only)[0] == pytest.approx(
        empirical_posterior, abs=0.03
    )


def test_learns_words_cooccurring_with_toxic_terms_without_labels(spark):
    insults = ["idiot", "stupid", "trash", "shut up", "disgusting", "bastard"]
    rng = random.Random(1)
    toxic_texts = [
        f"{prose(seed, 30)} {' '.join(rng.sample(insults, 3))} grobnak grobnaks"
        for seed in range(60)
    ]
    corpus = make_documents(
        spark, [*toxic_texts, *(prose(-seed, 40) for seed in range(1, 400))]
    )
    model = train_toxicity(corpus, from_records(spark, [], LABEL_SCHEMA))
    texts = [
        f"{prose('x', 30)} stupid idiot grobnak",
        f"{prose('y', 30)} grobnak grobnaks",
        prose("z", 30),
        None,
    ]
    scores = collect_by_doc_id(
        add_toxicity(make_documents(spark, texts), model), "toxicity"
    )
    assert scores[0] > 0.5 and scores[1] > 0.3 and max(scores[2:]) < 0.05


def test_learns_stems_from_labels_when_no_labelling_function_covers_them(spark):
    toxic_texts = [
        f"{prose(seed, 30)} zrok{prose(seed, 1)} zrok{prose(-seed, 1)}s"
        for seed in range(60)
    ]
    corpus = make_documents(
        spark, [*toxic_texts, *(prose(-seed, 40) for seed in range(1, 400))]
    )
    labels = [
        *((doc_id, int(doc_id < 60)) for doc_id in range(0, 459, 2)),
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    model = train_toxicity(
        corpus, from_records(spark, labels, LABEL_SCHEMA), max_examples=200
    )
    texts = [f"{prose('long', 30_000)} zrokish zrokly", prose("long", 30_000), "", None]
    assert collect_sorted_tuples(
        drop_toxic(make_documents(spark, texts), model), "doc_id"
    ) == [(1,), (2,), (3,)]


def test_held_out_precision_and_recall(spark):
    data_dir = get_data_dir("sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(load_table(spark, data_dir, "labels"), "doc_id")
    true_positives, predicted_positives, actual_positives = labelled_df.agg(
        F.sum(expr("toxic * predicted")), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert (
        true_positives / predicted_positives > 0.93
        and true_positives / actual_positives > 0.93
    )
