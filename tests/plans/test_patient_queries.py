"""The patient queries on full tables, compared with reference SQL."""

import pytest

from millrace.plans.patients import queries, sql
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    queries.table_profile: sql.TABLE_PROFILE,
    queries.age_bmi_classes: sql.AGE_BMI_CLASSES,
    queries.young_nonsmoking_women: sql.YOUNG_NONSMOKING_WOMEN,
    queries.normal_weight_by_age: sql.NORMAL_WEIGHT_BY_AGE,
    queries.children_by_blood_group: sql.CHILDREN_BY_BLOOD_GROUP,
    queries.matching_condition: sql.MEN_OVER_BMI_30,
    queries.stats_by_sex_and_smoking: sql.STATS_BY_SEX_AND_SMOKING,
    queries.chosen_stats_by_sex_and_smoking: sql.CHOSEN_STATS_BY_SEX_AND_SMOKING,
    queries.heavy_age_groups: sql.HEAVY_AGE_GROUPS,
    queries.age_group_slice: sql.AGE_GROUP_SLICE,
    queries.head_tail: sql.HEAD_TAIL,
    queries.label_slice: sql.LABEL_SLICE,
    queries.position_slice: sql.POSITION_SLICE,
    queries.label_lookup: sql.LABEL_LOOKUP,
    queries.study_snapshot: sql.STUDY_SNAPSHOT,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)
