"""Test the search queries on full tables against reference SQL."""

import pytest

from millrace.plans.search import queries, sql
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    queries.term_index: sql.TERM_INDEX,
    queries.batch_top_hits: sql.TOP_HITS,
    queries.index_refresh: sql.CHANGED_TERM_COUNTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_ranked_products_match_sql_in_order(spark, data_dir):
    assert_matches_sql(
        queries.products_ranked(spark, data_dir),
        sql.RANKED_PRODUCTS,
        data_dir,
        ordered=True,
    )
