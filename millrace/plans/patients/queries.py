"""Patient queries that run on the ``patients`` table in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators import slicing
from millrace.operators.statistics import profile_columns
from millrace.plans.patients import cohorts, study
from millrace.plans.patients.cohorts import LABEL
from millrace.session import scratch_folder
from millrace.sources.datasets import load_table

STUDY_YEAR = 2026


def _load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "patients")


def _load_classified_patients(
    spark: SparkSession, data_dir: str, year: int
) -> DataFrame:
    return cohorts.with_classes(_load_patients(spark, data_dir), year)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, data type and non-null count of every data column."""
    return profile_columns(_load_patients(spark, data_dir).drop(LABEL))


def age_bmi_classes(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Return each patient's age, BMI class and age group."""
    classified_df = _load_classified_patients(spark, data_dir, year)
    return classified_df.select(
        *cohorts.PERSON_COLUMNS,
        "geschlecht",
        "raucher",
        "bmi",
        "bmi_klasse",
        "altersgruppe",
    )


def young_nonsmoking_women(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Return the cohort of non-smoking women aged 18 to 29."""
    return cohorts.filter_young_nonsmoking_women(
        _load_classified_patients(spark, data_dir, year)
    )


def normal_weight_by_age(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Rank normal-weight patients by descending age, both overall and within the adult age group."""
    return cohorts.rank_normal_weight_by_age(
        _load_classified_patients(spark, data_dir, year)
    )


def children_by_blood_group(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[str] = cohorts.BLOOD_GROUPS,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Return the children with one of the given blood groups."""
    return cohorts.children_by_blood_group(
        _load_classified_patients(spark, data_dir, year), groups
    )


def matching_condition(
    spark: SparkSession,
    data_dir: str,
    condition: str = cohorts.MEN_OVER_BMI_30,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Return the patients matching a Spark SQL condition; by default, men with a BMI above 30."""
    return cohorts.filter_patients(
        _load_classified_patients(spark, data_dir, year), condition
    )


def stats_by_sex_and_smoking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min and max of height, weight and BMI by sex and smoking status."""
    return cohorts.stats_by_sex_and_smoking(_load_patients(spark, data_dir))


def chosen_stats_by_sex_and_smoking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean height, mean weight and maximum BMI by sex and smoking status."""
    return cohorts.stats_by_sex_and_smoking(
        _load_patients(spark, data_dir), cohorts.CHOSEN_STATISTICS
    )


def heavy_age_groups(
    spark: SparkSession,
    data_dir: str,
    threshold_kg: float = cohorts.HEAVY_MEAN_KG,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Return mean height and weight for the age groups whose mean weight exceeds the threshold."""
    return cohorts.age_groups_above_weight(
        _load_classified_patients(spark, data_dir, year), threshold_kg
    )


def age_group_slice(
    spark: SparkSession,
    data_dir: str,
    groups: tuple[str, str] = ("Erwachsen", "Kind"),
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Return mean height and weight for an inclusive alphabetical range of age groups."""
    return slicing.filter_by_label_range(
        cohorts.means_by_age_group(_load_classified_patients(spark, data_dir, year)),
        "altersgruppe",
        *groups,
    )


def head_tail(
    spark: SparkSession, data_dir: str, head: int = 5, tail: int = 10
) -> DataFrame:
    """Return the first ``head`` and last ``tail`` rows of the registry."""
    patients_df = _load_patients(spark, data_dir).select(
        LABEL, "vorname", "nachname", "geburtsdatum"
    )
    return slicing.head_and_tail(patients_df, LABEL, head, tail)


def label_slice(
    spark: SparkSession,
    data_dir: str,
    labels: tuple[int | None, int | None] = (100, 200),
    columns: tuple[str | None, str | None] = ("hausarzt", "familienstand"),
) -> DataFrame:
    """Slice the registry by inclusive ranges of row labels and column names."""
    return slicing.slice_by_label(
        _load_patients(spark, data_dir), LABEL, labels, columns
    )


def position_slice(
    spark: SparkSession,
    data_dir: str,
    positions: slice = slice(100, 200),
    columns: slice = slice(11, 19),
) -> DataFrame:
    """Slice the registry by row and column positions, with exclusive upper bounds."""
    return slicing.slice_by_position(
        _load_patients(spark, data_dir), LABEL, positions, columns
    )


def label_lookup(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[int] = (5, 10),
    older_than: int = 25,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Return allergies and height for the patients in ``labels`` whose age exceeds ``older_than``."""
    selected_df = slicing.filter_by_labels(
        _load_classified_patients(spark, data_dir, year), LABEL, labels
    )
    return selected_df.filter(col("alter_jahre") > older_than).select(
        LABEL, "allergien", "groesse_cm"
    )


def study_snapshot(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Run the full study and return the saved snapshot."""
    return study.run(
        _load_patients(spark, data_dir), year, scratch_folder(spark, "study")
    )
