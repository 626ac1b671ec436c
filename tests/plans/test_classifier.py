"""The classifier, compared with the exact minimiser of its objective."""

import math

import numpy as np
import pytest

from millrace.plans.classifier import model, queries, sql
from millrace.plans.classifier.experiments import Experiment
from millrace.plans.classifier.model import ELASTIC_NET, RIDGE
from millrace.plans.sensors.queries import alert_classifier
from millrace.plans.sensors.sql import CLEAN_READINGS
from millrace.sources.datasets import from_records
from tests.support import (
    assert_matches_sql,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)


class ReferenceModel:
    """Logistic regression fitted by proximal gradient descent on standardised features, run well past convergence."""

    def __init__(self, rows, params):
        features = np.array(rows)[:, :2]
        labels = np.array(rows)[:, 2]
        mean = features.mean(axis=0)
        std = features.std(axis=0, ddof=1)
        standardised = (features - mean) / std
        l1, l2 = params.reg_param * np.array(
            [params.elastic_net_param, 1 - params.elastic_net_param]
        )
        intercept, weights = 0.0, np.zeros(2)
        for _ in range(1000):
            error = 1 / (1 + np.exp(-intercept - standardised @ weights)) - labels
            intercept -= error.mean()
            weights -= standardised.T @ error / len(labels) + l2 * weights
            weights = np.sign(weights) * np.maximum(np.abs(weights) - l1, 0)
        self.weights = weights / std
        self.intercept = intercept - self.weights @ mean

    def probability(self, *features):
        if not all(value is not None and math.isfinite(value) for value in features):
            return None
        return 1 / (1 + math.exp(-self.intercept - self.weights @ features))


def load_valid_samples(
    data_dir: str, sample_set: str, columns: str = "feature_1, feature_2, label"
):
    condition = f"sample_set = '{sample_set}' AND isfinite(feature_1) AND isfinite(feature_2) AND label IN (0, 1)"
    return run_sql(f"SELECT {columns} FROM model_samples WHERE {condition}", data_dir)[
        1
    ]


def assert_scores(scored_df, key_col: str, reference: ReferenceModel, examples):
    rows = collect_records(scored_df)
    assert len(rows) == len(examples)
    expected = {
        example_id: reference.probability(*features)
        for example_id, *features in examples
    }
    assert {row[key_col]: row["probability"] for row in rows} == pytest.approx(
        expected, abs=0.002
    )
    for row in rows:
        assert row["prediction"] == (
            None if row["probability"] is None else float(row["probability"] > 0.5)
        )


def test_feature_vectors_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.feature_vectors(spark, data_dir), sql.FEATURE_VECTORS, data_dir
    )


def test_held_out_scores_match_reference(spark, data_dir):
    reference = ReferenceModel(load_valid_samples(data_dir, "train"), RIDGE)
    examples = load_valid_samples(data_dir, "test", "sample_id, feature_1, feature_2")
    assert_scores(
        queries.train_and_score(spark, data_dir), "sample_id", reference, examples
    )


def test_new_sample_scores_match_reference(spark, data_dir):
    new_samples_sql = "SELECT sample_id, feature_1, feature_2 FROM model_samples WHERE sample_set = 'new'"
    reference = ReferenceModel(load_valid_samples(data_dir, "train"), RIDGE)
    assert_scores(
        queries.batch_scoring(spark, data_dir),
        "sample_id",
        reference,
        run_sql(new_samples_sql, data_dir)[1],
    )


def test_elastic_net_coefficients(spark, data_dir):
    reference = ReferenceModel(load_valid_samples(data_dir, "train"), ELASTIC_NET)
    expected = {
        "intercept": reference.intercept,
        "feature_1": reference.weights[0],
        "feature_2": reference.weights[1],
    }
    assert dict(
        collect_sorted_tuples(queries.coefficients(spark, data_dir))
    ) == pytest.approx(expected, rel=0.002)


def test_run_records(spark, data_dir):
    train = load_valid_samples(data_dir, "train")
    test = load_valid_samples(data_dir, "test")
    runs = {
        row["run_name"]: row
        for row in collect_records(queries.run_records(spark, data_dir))
    }
    assert len({row["run_id"] for row in runs.values()}) == 2
    for params in (RIDGE, ELASTIC_NET):
        reference, run = ReferenceModel(train, params), runs[params.name]
        is_correct = [
            (reference.probability(*features) > 0.5) == label
            for *features, label in test
        ]
        assert (run["train_rows"], run["test_rows"], run["num_features"]) == (
            len(train),
            len(test),
            2,
        )
        assert run["accuracy"] == pytest.approx(np.mean(is_correct), abs=0.002)


def test_held_out_alert_scores_match_reference(spark, data_dir):
    ((cutoff,),) = run_sql(
        f"SELECT quantile_disc(recorded_at, 0.8) FROM ({CLEAN_READINGS})", data_dir
    )[1]
    valid_readings_sql = f"FROM ({CLEAN_READINGS}) WHERE temperature_c BETWEEN -40 AND 85 AND recorded_at"
    _, train = run_sql(
        f"SELECT temperature_c, humidity_pct, (status <> 'ok')::DOUBLE {valid_readings_sql} < '{cutoff}'",
        data_dir,
    )
    _, test = run_sql(
        f"SELECT reading_id, temperature_c, humidity_pct {valid_readings_sql} >= '{cutoff}'",
        data_dir,
    )
    assert_scores(
        alert_classifier(spark, data_dir, cutoff),
        "reading_id",
        ReferenceModel(train, RIDGE),
        test,
    )


@pytest.fixture
def examples(spark):
    rows = [(n / 2, 7.0, float(n % 7 < n - 3)) for n in range(12)]
    return from_records(spark, rows, "x double, same double, label double")


def test_saved_model_scores_match_fitted_pipeline(spark, tmp_path, examples):
    experiment = Experiment(spark, str(tmp_path), "small")
    run = experiment.run(examples, examples.limit(0), ["x", "same"], ELASTIC_NET)
    loaded_model = experiment.load_model(run.run_id)
    assert collect_sorted_tuples(
        experiment.runs.read(), "run_id", "test_rows", "accuracy"
    ) == [(run.run_id, 0, None)]
    assert collect_sorted_tuples(
        model.score(loaded_model, examples)
    ) == collect_sorted_tuples(model.score(run.model, examples))
    expected = {
        row.x: row.probability[1] for row in loaded_model.transform(examples).collect()
    }
    assert dict(
        collect_sorted_tuples(model.score(loaded_model, examples), "x", "probability")
    ) == pytest.approx(expected, abs=1e-12)
    assert model.coefficients(loaded_model)["same"] == 0


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_model_trained_on_single_class_predicts_that_class(examples, label):
    fitted_model = model.fit(examples.filter(f"label = {label}"), ["x"], RIDGE)
    assert set(
        collect_sorted_tuples(
            model.score(fitted_model, examples), "probability", "prediction"
        )
    ) == {(label, label)}


def test_fit_raises_without_valid_examples(examples):
    with pytest.raises(ValueError, match="no usable training example"):
        model.fit(examples.filter("x < 0"), ["x"], RIDGE)
