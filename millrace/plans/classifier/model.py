"""Fit and apply a pipeline of feature assembly and logistic regression."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit, when

from millrace.functions.numbers import is_finite


@dataclass(frozen=True)
class Parameters:
    """A named set of hyperparameters. Regularisation applies to the standardised weights."""

    name: str
    max_iter: int
    reg_param: float
    elastic_net_param: float


RIDGE = Parameters("ridge", max_iter=20, reg_param=0.05, elastic_net_param=0.0)
ELASTIC_NET = Parameters(
    "elastic_net", max_iter=30, reg_param=0.25, elastic_net_param=0.1
)


def has_features(features: Sequence[str]) -> Column:
    """Check whether all ``features`` are finite numbers."""
    return reduce(operator.and_, (is_finite(col(name)) for name in features))


def filter_valid_examples(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the examples valid for training or testing: finite features and a ``label`` of 0 or 1."""
    return df.filter(has_features(features) & col("label").isin(0.0, 1.0))


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(
        inputCols=list(features), outputCol="features", handleInvalid="keep"
    )


def with_feature_vectors(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep the examples whose features are all finite and add the assembled ``features`` vector."""
    return _build_assembler(features).transform(df.filter(has_features(features)))


def fit(
    df: DataFrame, features: Sequence[str], parameters: Parameters
) -> PipelineModel:
    """Fit a binary logistic regression with an unpenalised intercept on the valid examples."""
    df = filter_valid_examples(df, features)
    if df.isEmpty():
        raise ValueError("there is no usable training example")
    estimator = LogisticRegression(
        family="binomial",
        maxIter=parameters.max_iter,
        regParam=parameters.reg_param,
        elasticNetParam=parameters.elastic_net_param,
    )
    return Pipeline(stages=[_build_assembler(features), estimator]).fit(
        df.select(*features, "label")
    )


def feature_names(model: PipelineModel) -> list[str]:
    """Return the model's input column names."""
    return model.stages[0].getInputCols()


def coefficients(model: PipelineModel) -> dict[str, float]:
    """Return the intercept and each feature's weight on its original scale."""
    lr_model = model.stages[-1]
    weights = zip(feature_names(model), lr_model.coefficients.toArray().tolist())
    return {"intercept": lr_model.intercept, **dict(weights)}


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the ``probability`` of label 1 and the ``prediction`` to a batch or streaming DataFrame.

    Rows with a missing or infinite feature are kept, with both columns null. The model is applied as
    a column expression because ``model.transform`` builds vectors for every row and, in Spark 4.1,
    cannot send a freshly fitted model to the executors once the session has used an ``Observation``.
    """
    weights = coefficients(model)
    margin = sum(
        (weights[name] * col(name) for name in feature_names(model)),
        lit(weights["intercept"]),
    )
    scored_df = df.withColumn(
        "probability", when(has_features(feature_names(model)), 1 / (1 + exp(-margin)))
    )
    return scored_df.withColumn("prediction", (col("probability") > 0.5).cast("double"))


def evaluate(model: PipelineModel, df: DataFrame) -> tuple[int, float | None]:
    """Return the number of valid examples and the accuracy on them (``None`` if there are none)."""
    scored_df = score(model, filter_valid_examples(df, feature_names(model)))
    count, accuracy = scored_df.agg(
        F.count("*"), avg((col("prediction") == col("label")).cast("int"))
    ).first()
    return count, accuracy
