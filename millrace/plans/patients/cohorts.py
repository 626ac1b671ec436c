"""Derived categories and cohorts for the patient registry, whose column names and values are in German.

``row_id`` identifies and orders the rows. The transformations can be chained with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_last, lit, when

from millrace.functions.numbers import bin_values
from millrace.operators.ordering import number_rows
from millrace.operators.slicing import filter_by_sql
from millrace.operators.statistics import grouped_statistics

LABEL = "row_id"
PERSON_COLUMNS = (LABEL, "vorname", "nachname", "geburtsdatum", "alter_jahre")

# Bin edges and bin labels.
AGE_GROUPS = ((18, 65), ("Kind", "Erwachsen", "Senior"))
BMI_CLASSES = (
    (18.5, 25, 30),
    ("Untergewicht", "Normalgewicht", "Übergewicht", "Adipositas"),
)

# Study defaults. The first blood group is spelled with the digit zero, not the letter O.
BLOOD_GROUPS = ("0+", "AB+")
MEN_OVER_BMI_30 = "geschlecht = 'männlich' AND bmi > 30"
HEAVY_MEAN_KG = 85.1

ALL_STATISTICS = dict.fromkeys(
    ["groesse_cm", "gewicht_kg", "bmi"], ("mean", "std", "min", "max")
)
CHOSEN_STATISTICS = {"groesse_cm": ["mean"], "gewicht_kg": ["mean"], "bmi": ["max"]}


def with_age(patients_df: DataFrame, year: int) -> DataFrame:
    """Add each patient's age and age group as of the end of ``year``."""
    age = lit(year) - F.year("geburtsdatum")
    return patients_df.withColumns(
        {"alter_jahre": age, "altersgruppe": bin_values(age, *AGE_GROUPS)}
    )


def with_classes(patients_df: DataFrame, year: int) -> DataFrame:
    """Add age, age group and the class of the recorded BMI. Cohort functions take the result as ``view``."""
    return with_age(patients_df, year).withColumn(
        "bmi_klasse", bin_values(col("bmi"), *BMI_CLASSES)
    )


def in_age_group(view: DataFrame, group: str) -> DataFrame:
    """Return the patients in the given age group."""
    return view.filter(col("altersgruppe") == group)


def in_bmi_class(view: DataFrame, bmi_class: str) -> DataFrame:
    """Return the patients in the given BMI class."""
    return view.filter(col("bmi_klasse") == bmi_class)


def filter_young_nonsmoking_women(view: DataFrame) -> DataFrame:
    """Return non-smoking women aged 18 to 29. Patients with unknown smoking status are excluded."""
    cohort_df = view.filter(
        col("alter_jahre").between(18, 29)
        & (col("geschlecht") == "weiblich")
        & ~col("raucher")
    )
    return cohort_df.select(*PERSON_COLUMNS, "geschlecht", "raucher")


def rank_normal_weight_by_age(view: DataFrame) -> DataFrame:
    """Rank normal-weight patients by descending age, both overall and within the adult age group.

    Adults sort directly after seniors, so the adult rank is the overall rank minus the senior count.
    """
    cohort_df = view.transform(in_bmi_class, "Normalgewicht").select(
        *PERSON_COLUMNS, "bmi", "altersgruppe"
    )
    ranked_df = number_rows(cohort_df, _order_by_age_desc(), "position")
    senior_count = in_age_group(ranked_df, "Senior").count()
    adult_position = when(
        col("altersgruppe") == "Erwachsen", col("position") - senior_count
    )
    return ranked_df.withColumn("adult_position", adult_position).drop("altersgruppe")


def _order_by_age_desc() -> list[Column]:
    return [desc_nulls_last("alter_jahre"), asc(LABEL)]


def children_by_blood_group(
    view: DataFrame, blood_groups: Sequence[str] = BLOOD_GROUPS
) -> DataFrame:
    """Return the children whose blood group exactly matches one of ``blood_groups``."""
    return (
        view.transform(in_age_group, "Kind")
        .filter(col("blutgruppe").isin(*blood_groups))
        .select(*PERSON_COLUMNS, "blutgruppe")
    )


def filter_patients(view: DataFrame, condition: str = MEN_OVER_BMI_30) -> DataFrame:
    """Return the patients matching a Spark SQL condition."""
    return filter_by_sql(view, condition).select(*PERSON_COLUMNS, "geschlecht", "bmi")


def stats_by_sex_and_smoking(
    patients_df: DataFrame, statistics=ALL_STATISTICS
) -> DataFrame:
    """Compute height, weight and BMI statistics by sex and smoking status."""
    return grouped_statistics(patients_df, ["geschlecht", "raucher"], statistics)


def means_by_age_group(view: DataFrame) -> DataFrame:
    """Compute mean height and weight by age group."""
    return grouped_statistics(
        view, ["altersgruppe"], {"groesse_cm": ["mean"], "gewicht_kg": ["mean"]}
    )


def age_groups_above_weight(
    view: DataFrame, threshold_kg: float = HEAVY_MEAN_KG
) -> DataFrame:
    """Return the age groups whose mean weight is strictly above the threshold."""
    return means_by_age_group(view).filter(col("gewicht_kg_mean") > threshold_kg)
