"""Test the earthquake queries on full tables against reference SQL."""

import pytest

from millrace.plans.quakes import queries, sql
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    queries.operational_load: sql.OPERATIONAL_TABLE,
    queries.operational_reload: sql.RELOAD_COUNTS,
    queries.daily_count_mart: sql.DAILY_COUNTS,
    queries.daily_mean_mart: sql.DAILY_MEANS,
    queries.range_republish: sql.REPUBLISHED_RANGE,
    queries.mart_replace_dates: sql.DOWNLOAD_MART,
    queries.backfill: sql.BACKFILL_REPORT,
    queries.local_day_stats: sql.LOCAL_DAY_STATS,
    queries.latest_revision: sql.LATEST_REVISIONS,
    queries.quality_audit: sql.QUALITY_AUDIT,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)
