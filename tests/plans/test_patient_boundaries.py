"""Boundary value tests for the patient cohorts, with hand-computed expected results. The patients are synthetic."""

from datetime import date

import pytest

from millrace.plans.patients import cohorts
from millrace.sources.datasets import from_records
from tests.support import assert_same_rows, collect_sorted_tuples

SCHEMA = """row_id bigint, geburtsdatum date, geschlecht string, raucher boolean, blutgruppe string, bmi double,
    groesse_cm bigint, gewicht_kg bigint, vorname string, nachname string"""
PATIENTS = [
    (1, date(2009, 1, 1), "weiblich", False, "0+", 18.4, 160, 50),
    (2, date(2008, 12, 31), "weiblich", False, "AB+", 18.5, 170, 60),
    (3, date(1997, 1, 1), "weiblich", False, "A+", 24.9, 180, 70),
    (4, date(1996, 12, 31), "weiblich", None, "A+", 25.0, 165, 90),
    (5, date(1962, 6, 1), "männlich", True, "B-", 30.0, 175, 100),
    (6, date(1961, 12, 31), "männlich", None, "O+", 30.1, 185, 110),
    (7, date(2020, 5, 5), None, False, "O+", None, 120, None),
    (8, None, "weiblich", None, "AB+", 20.0, None, None),
    (9, date(1950, 1, 1), "divers", None, None, 22.0, 155, 70),
    (10, date(2000, 1, 1), "männlich", None, None, float("nan"), None, None),
]


def _build_classified_patients(spark, patients):
    return cohorts.with_classes(
        from_records(spark, [(*row, "A", "B") for row in patients], SCHEMA), 2026
    )


@pytest.fixture
def view(spark):
    return _build_classified_patients(spark, PATIENTS)


def test_class_lower_bounds_are_inclusive_and_age_uses_birth_year_only(view):
    assert collect_sorted_tuples(
        view, "row_id", "alter_jahre", "altersgruppe", "bmi_klasse"
    ) == [
        (1, 17, "Kind", "Untergewicht"),
        (2, 18, "Erwachsen", "Normalgewicht"),
        (3, 29, "Erwachsen", "Normalgewicht"),
        (4, 30, "Erwachsen", "Übergewicht"),
        (5, 64, "Erwachsen", "Adipositas"),
        (6, 65, "Senior", "Adipositas"),
        (7, 6, "Kind", None),
        (8, None, None, "Normalgewicht"),
        (9, 76, "Senior", "Normalgewicht"),
        (10, 26, "Erwachsen", None),
    ]


def test_cohorts(view):
    assert collect_sorted_tuples(
        cohorts.filter_young_nonsmoking_women(view), "row_id"
    ) == [(2,), (3,)]
    assert collect_sorted_tuples(cohorts.filter_patients(view), "row_id") == [(6,)]
    assert collect_sorted_tuples(cohorts.children_by_blood_group(view), "row_id") == [
        (1,)
    ]
    assert collect_sorted_tuples(
        cohorts.children_by_blood_group(view, ["O+"]), "row_id"
    ) == [(7,)]
    assert collect_sorted_tuples(
        cohorts.rank_normal_weight_by_age(view), "position", "row_id", "adult_position"
    ) == [
        (1, 9, None),
        (2, 3, 1),
        (3, 2, 2),
        (4, 8, None),
    ]


def test_stats_exclude_null_keys_and_single_row_stddev_is_null(view):
    columns = [
        "geschlecht",
        "raucher",
        "groesse_cm_mean",
        "groesse_cm_std",
        "gewicht_kg_min",
        "bmi_max",
    ]
    expected = [
        ("männlich", True, 175.0, None, 100, 30.0),
        ("weiblich", False, 170.0, 10.0, 50, 24.9),
    ]
    assert_same_rows(
        collect_sorted_tuples(cohorts.stats_by_sex_and_smoking(view), *columns),
        expected,
    )


def test_age_groups_above_weight_excludes_mean_equal_to_threshold(spark, view):
    assert collect_sorted_tuples(cohorts.age_groups_above_weight(view)) == [
        ("Senior", 170.0, 90.0)
    ]
    boundary_patients = [(*PATIENTS[4][:-1], weight) for weight in [85] * 9 + [86]]
    assert (
        cohorts.age_groups_above_weight(
            _build_classified_patients(spark, boundary_patients)
        ).count()
        == 0
    )
