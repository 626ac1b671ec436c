"""Training and scoring for two-feature samples, split by ``sample_set`` into train, test and new."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.plans.classifier.experiments import Experiment, Run
from millrace.plans.classifier.model import RIDGE, Parameters, score

SAMPLE_SCHEMA = "sample_id bigint, sample_set string, feature_1 double, feature_2 double, label double"
FEATURES = ("feature_1", "feature_2")


def filter_sample_set(samples_df: DataFrame, set_name: str) -> DataFrame:
    """Return the samples in the given set."""
    return samples_df.filter(col("sample_set") == set_name)


def train(
    samples_df: DataFrame, experiment: Experiment, parameters: Parameters = RIDGE
) -> Run:
    """Fit on the training set, evaluate on the test set and record the run in ``experiment``."""
    return experiment.run(
        filter_sample_set(samples_df, "train"),
        filter_sample_set(samples_df, "test"),
        FEATURES,
        parameters,
    )


def score_new_samples(model: PipelineModel, samples_df: DataFrame) -> DataFrame:
    """Score every new sample in a batch or streaming DataFrame. Labels are ignored."""
    return score(model, filter_sample_set(samples_df, "new")).select(
        "sample_id", "probability", "prediction"
    )
