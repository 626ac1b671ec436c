"""A toxicity classifier trained with weak supervision (Ratner et al., 2016).

1. Manual lexicons and regex patterns are combined with lexicons mined from any available labels.
2. These voters (labelling functions) run on every document, and Spark counts documents per vote pattern.
3. A generative label model learns the voters' accuracies and correlations from those counts.
4. A logistic regression is trained on the model's posterior labels. It selects its own stem features from
   labelled and unlabelled texts, so it also learns words that only co-occur with known abusive terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from millrace.llm.arrays import parent_indices
from millrace.llm.frames import (
    Columns,
    add_text_columns,
    to_list_array,
    materialize,
    text,
    temp_column_name,
)
from millrace.llm.label_model import LabelModel, fit_label_model
from millrace.llm.logistic import SparseFeatures, fit_logistic, sigmoid
from millrace.llm.stems import SATURATION_COUNT, StemCounts, select_predictive_stems
from millrace.llm.voters import FOLDS, MANUAL_VOTERS, VoterEnsemble, Voter
from millrace.llm.words import Words

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
# Together with the mined voters this allows 2**22 vote patterns, which bounds the rows collected for the label model.
MAX_MANUAL_VOTERS = 18
# Priors: the log-odds of a text with no signal, and the log-odds added by a perfectly accurate vote.
PRIOR_MARGIN, PRIOR_VOTE_MARGIN = -3.0, 2.0
# Sample weight of a ground-truth label relative to a posterior label.
LABEL_WEIGHT = 5.0
# Shorter texts are less likely to contain a stem by chance, so their stem counts are upweighted.
USUAL_WORDS, BREVITY_BONUS = 300, 0.15


@dataclass(frozen=True)
class _FeatureSpace:
    """Feature layout, in order: intercept, log text length, manual votes and stem counts."""

    voters: tuple[Voter, ...]
    stems: np.ndarray

    def __len__(self) -> int:
        return 2 + len(self.voters) + len(self.stems)

    @property
    def vote_columns(self) -> np.ndarray:
        return 2 + np.arange(len(self.voters))

    def of(self, texts: pa.Array) -> SparseFeatures:
        words = Words.normalised(texts)
        relative_length = (words.counts + 10) / USUAL_WORDS
        votes = [SATURATION_COUNT * voter.fires(texts, words) for voter in self.voters]
        dense = np.stack([np.ones(len(texts)), np.log(relative_length), *votes], axis=1)
        stem_counts, (row, column) = StemCounts.of(words, self.stems), np.nonzero(dense)
        return SparseFeatures(
            np.concatenate([row, stem_counts.row]),
            np.concatenate([column, dense.shape[1] + stem_counts.stem]),
            np.concatenate(
                [
                    dense[row, column],
                    stem_counts.count
                    * relative_length.clip(max=1)[stem_counts.row] ** -BREVITY_BONUS,
                ]
            ),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the label model and the names of the voters used to train it."""

    space: _FeatureSpace
    weights: np.ndarray
    voter_names: list[str]
    label_model: LabelModel

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        row, column, value = self.space.of(texts)
        return sigmoid(np.bincount(row, value * self.weights[column], len(texts)))


def _fold_id() -> Column:
    return pmod(xxhash64("text"), lit(FOLDS))


def _with_labels(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return every document's ``text``, with a ``label`` for at most ``limit`` ids, without shuffling text."""
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("double").alias("label")
    ).filter("label IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = materialize(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return (
        documents.select("doc_id", text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id", "left")
        .drop("doc_id")
    )


def _deduplicate_texts(texts_df: DataFrame) -> DataFrame:
    return texts_df.groupBy("text").agg(F.max("label").alias("label"))


def _sample_texts(texts_df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample: the ``limit`` distinct texts with the lowest hashes."""
    text_hash = xxhash64("text")
    lowest_hashes = (
        texts_df.select(text_hash.alias("draw")).distinct().orderBy("draw").limit(limit)
    )
    return _deduplicate_texts(
        texts_df.filter(text_hash <= lit(lowest_hashes.agg(F.max("draw")).first()[0]))
    )


def _build_voter_ensemble(
    labelled_df: DataFrame, voters: tuple[Voter, ...]
) -> VoterEnsemble:
    examples = materialize(
        _deduplicate_texts(labelled_df).withColumnRenamed("label", "target")
    )
    stems = select_predictive_stems(examples)

    def count_stems(texts: pa.Array) -> Columns:
        return StemCounts.of(Words.normalised(texts), stems).as_columns(len(texts))

    counts_df = add_text_columns(
        examples, count_stems, "stems array<short>, counts array<byte>"
    )
    table = counts_df.select(
        "target", _fold_id().alias("fold"), "stems", "counts"
    ).toArrow()
    stem_counts = StemCounts.from_columns(
        stems, table["stems"].combine_chunks(), table["counts"].combine_chunks()
    )
    return VoterEnsemble.assemble(
        voters, stem_counts, table["target"].to_numpy() == 1, table["fold"].to_numpy()
    )


def _fit_to_votes(texts_df: DataFrame, ensemble: VoterEnsemble) -> LabelModel:
    voter_bits = 1 << np.arange(len(ensemble.sides))

    def encode_votes(texts: pa.Array, folds: pa.Array) -> Columns:
        return [ensemble.vote(texts, folds.to_numpy()) @ voter_bits]

    votes_df = add_text_columns(texts_df, encode_votes, "votes long", _fold_id())
    table = (
        votes_df.groupBy("votes", "label")
        .count()
        .toArrow()
        .sort_by([("votes", "ascending"), ("label", "ascending")])
    )
    patterns = table["votes"].to_numpy()[:, None] & voter_bits > 0
    return fit_label_model(
        patterns, table["count"].to_numpy(), table["label"].to_numpy(), ensemble.sides
    )


def _fit_classifier(
    examples: DataFrame, feature_space: _FeatureSpace, label_model: LabelModel
) -> np.ndarray:
    """Fit the classifier, masking the votes in half of the examples so it does not just copy the label model."""

    def featurise(texts: pa.Array) -> Columns:
        row, column, value = feature_space.of(texts)
        order = np.argsort(row, kind="stable")
        offsets = np.searchsorted(row[order], np.arange(len(texts) + 1))
        return to_list_array(column[order], offsets), to_list_array(
            value[order].astype(np.float32), offsets
        )

    features_df = add_text_columns(
        examples, featurise, "columns array<short>, values array<float>"
    )
    table = (
        features_df.withColumn("draw", xxhash64("text"))
        .drop("text")
        .toArrow()
        .sort_by("draw")
    )
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    row = parent_indices(columns.value_lengths().to_numpy())
    all_features = SparseFeatures(
        row, columns.flatten().to_numpy(), values.flatten().to_numpy()
    )
    keep_mask = (row % 2 == 0) | ~np.isin(
        all_features.column, feature_space.vote_columns
    )
    voter_weights = (2 * label_model.sides - 1) * (2 * label_model.accuracies - 1).clip(
        min=0
    )
    prior_weights = np.zeros(len(feature_space))
    prior_weights[0], prior_weights[feature_space.vote_columns] = (
        PRIOR_MARGIN,
        PRIOR_VOTE_MARGIN
        / SATURATION_COUNT
        * voter_weights[: len(feature_space.voters)],
    )
    features = SparseFeatures(*(component[keep_mask] for component in all_features))
    return fit_logistic(
        features,
        table["target"].to_numpy(),
        table["importance"].to_numpy(),
        prior_weights,
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = MANUAL_VOTERS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a toxicity model on the documents' texts and ``labels`` (``doc_id``, ``toxic``), which may be empty.

    Votes are counted over all documents. At most ``max_examples`` labels are used, and the
    classifier is fitted on at most that many distinct texts with their posterior labels; both are
    sampled by hash. Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1.
    """
    if len(voters) > MAX_MANUAL_VOTERS:
        raise ValueError(
            f"at most {MAX_MANUAL_VOTERS} written voters are supported; merge some lexicons"
        )
    texts_df = _with_labels(documents, labels, max_examples)
    ensemble = _build_voter_ensemble(
        texts_df.filter("label IS NOT NULL"), tuple(voters)
    )
    label_model = _fit_to_votes(texts_df, ensemble)

    def compute_posterior(texts: pa.Array, folds: pa.Array) -> Columns:
        return [label_model.posterior(ensemble.vote(texts, folds.to_numpy()))]

    posterior_df = add_text_columns(
        _sample_texts(texts_df, max_examples),
        compute_posterior,
        "posterior double",
        _fold_id(),
    )
    sample_weight = (
        when(isnotnull("label"), LABEL_WEIGHT).otherwise(1.0).alias("importance")
    )
    examples = materialize(
        posterior_df.select(
            "text", coalesce("label", "posterior").alias("target"), sample_weight
        )
    )
    feature_space = _FeatureSpace(tuple(voters), select_predictive_stems(examples))
    weights = _fit_classifier(examples, feature_space, label_model)
    return ToxicityModel(feature_space, weights, ensemble.names, label_model)


def add_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add the probability that the whole text is toxic. Null and empty texts get the no-signal baseline score."""
    return add_text_columns(
        documents, lambda texts: [model.score(texts)], f"`{output_col}` double"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, unchanged and without a shuffle."""
    score_col = temp_column_name()
    return (
        add_toxicity(documents, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )
