"""Predict sensor alerts from temperature and humidity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from millrace.plans.classifier.experiments import Experiment
from millrace.plans.classifier.model import RIDGE, score
from millrace.plans.sensors.audits import plausible_temperature
from millrace.plans.sensors.cleaning import MEASURES, NORMAL_STATUS
from millrace.session import materialise


def train_alert_classifier(
    readings: DataFrame, holdout_start: datetime, location: str
) -> DataFrame:
    """Train on plausible readings before ``holdout_start``, log the run and score the holdout set."""
    label = (col("status") != NORMAL_STATUS).cast("double").alias("label")
    is_holdout = (col("recorded_at") >= lit(holdout_start)).alias("held_out")
    examples = materialise(
        readings.filter(plausible_temperature()).select(
            "reading_id", *MEASURES, label, is_holdout
        )
    )
    train_df = examples.filter(~col("held_out"))
    test_df = examples.filter("held_out")
    run = Experiment(readings.sparkSession, location, "sensor_alerts").run(
        train_df, test_df, MEASURES, RIDGE
    )
    return score(run.model, test_df)
