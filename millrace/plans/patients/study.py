"""End-to-end job for the patient study."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from millrace.operators.slicing import update_cells
from millrace.operators.statistics import profile_columns
from millrace.plans.patients import cohorts
from millrace.sources.tables import save_reports, save_snapshot

# Known errors in the registry, as (row_id, column) -> corrected value.
CORRECTIONS = {(5, "groesse_cm"): 166}


def run(
    patients_df: DataFrame,
    year: int,
    location: str,
    corrections: Mapping[tuple[int, str], object] = CORRECTIONS,
) -> DataFrame:
    """Write the profile, cohort and statistics reports, then save and return the enriched snapshot.

    The reports use the uncorrected source data; ``corrections`` apply only to the snapshot.
    """
    classified_df = cohorts.with_classes(patients_df, year)
    reports = {
        "profile": profile_columns(patients_df.drop(cohorts.LABEL)),
        "young_nonsmoking_women": cohorts.filter_young_nonsmoking_women(classified_df),
        "normal_weight_by_age": cohorts.rank_normal_weight_by_age(classified_df),
        "children_by_blood_group": cohorts.children_by_blood_group(classified_df),
        "men_over_bmi_30": cohorts.filter_patients(classified_df),
        "stats_by_sex_and_smoking": cohorts.stats_by_sex_and_smoking(classified_df),
        "means_by_age_group": cohorts.means_by_age_group(classified_df),
        "heavy_age_groups": cohorts.age_groups_above_weight(classified_df),
    }
    save_reports(reports, location)
    snapshot_df = update_cells(
        cohorts.with_age(patients_df, year), cohorts.LABEL, corrections
    )
    return save_snapshot(snapshot_df, location, "snapshot")
