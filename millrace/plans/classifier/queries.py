"""Classifier jobs that run on the ``model_samples`` table in a data directory."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.plans.classifier import model
from millrace.plans.classifier.experiments import Experiment
from millrace.plans.classifier.samples import (
    FEATURES,
    filter_sample_set,
    score_new_samples,
    train,
)
from millrace.session import scratch_folder
from millrace.sources.datasets import from_records, load_table
from millrace.sources.tables import save_snapshot


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "model_samples")


def _create_experiment(
    spark: SparkSession, name: str = "samples", location: str | None = None
) -> Experiment:
    return Experiment(spark, location or scratch_folder(spark, "models"), name)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples whose features are all finite, with the features assembled into an array."""
    vectors_df = model.with_feature_vectors(_load_samples(spark, data_dir), FEATURES)
    return vectors_df.select(
        "sample_id",
        "sample_set",
        vector_to_array(col("features")).alias("features"),
        "label",
    )


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    experiment_name: str = "samples",
    location: str | None = None,
) -> DataFrame:
    """Train a ridge model, record and save it in the named experiment, and score the test set."""
    samples_df = _load_samples(spark, data_dir)
    run = train(samples_df, _create_experiment(spark, experiment_name, location))
    return model.score(
        run.model,
        model.filter_valid_examples(filter_sample_set(samples_df, "test"), FEATURES),
    ).drop("sample_set")


def run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ridge and elastic-net models and return their run records for comparison."""
    experiment = _create_experiment(spark)
    for parameters in (model.RIDGE, model.ELASTIC_NET):
        train(_load_samples(spark, data_dir), experiment, parameters)
    return experiment.runs.read().drop("finished_at")


def coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elastic-net model and return its intercept and weights."""
    fitted_model = model.fit(
        filter_sample_set(_load_samples(spark, data_dir), "train"),
        FEATURES,
        model.ELASTIC_NET,
    )
    return from_records(
        spark,
        model.coefficients(fitted_model).items(),
        "term string, coefficient double",
    )


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then write its scores for all new samples to a table."""
    samples_df = _load_samples(spark, data_dir)
    experiment = _create_experiment(spark)
    loaded_model = experiment.load_model(train(samples_df, experiment).run_id)
    return save_snapshot(
        score_new_samples(loaded_model, samples_df), experiment.folder, "scores"
    )
