"""Experiment tracking: persist the parameters, metrics and model of each training run."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from millrace.plans.classifier.model import (
    Parameters,
    evaluate,
    fit,
    filter_valid_examples,
)
from millrace.sources.datasets import from_records
from millrace.sources.tables import ParquetTable

ALGORITHM = "logistic_regression"
RUN_SCHEMA = """
    run_name string, run_id string, algorithm string, train_rows bigint, test_rows bigint, max_iter int,
    reg_param double, elastic_net_param double, accuracy double, num_features int, finished_at timestamp"""


@dataclass(frozen=True)
class Run:
    """A completed training run. ``accuracy`` is ``None`` if there were no valid test examples."""

    run_id: str
    model: PipelineModel
    accuracy: float | None


class Experiment:
    """A named experiment whose run table and models are stored under ``location``."""

    def __init__(self, spark: SparkSession, location: str, name: str):
        self.spark = spark
        self.folder = f"{location}/{name}"
        self.runs = ParquetTable(spark, f"{self.folder}/runs", RUN_SCHEMA)

    def run(
        self,
        train_df: DataFrame,
        test_df: DataFrame,
        features: Sequence[str],
        parameters: Parameters,
    ) -> Run:
        """Fit on ``train_df``, evaluate on ``test_df``, save the model and append a run record.

        The record is written last, so every recorded run has a model that can be loaded.
        """
        model = fit(train_df, features, parameters)
        train_count = filter_valid_examples(train_df, features).count()
        test_count, accuracy = evaluate(model, test_df)
        run_id = uuid.uuid4().hex
        model.save(self.model_path(run_id))
        record = (
            parameters.name,
            run_id,
            ALGORITHM,
            train_count,
            test_count,
            parameters.max_iter,
            parameters.reg_param,
            parameters.elastic_net_param,
            accuracy,
            len(features),
            datetime.now(UTC),
        )
        self.runs.append(from_records(self.spark, [record], RUN_SCHEMA))
        return Run(run_id, model, accuracy)

    def model_path(self, run_id: str) -> str:
        """Return the path of a run's saved model."""
        return f"{self.folder}/models/{run_id}"

    def load_model(self, run_id: str) -> PipelineModel:
        """Load a run's saved pipeline model, including its feature assembler."""
        return PipelineModel.load(self.model_path(run_id))
