"""Compare corpus queries that are fully expressible in SQL against reference results from DuckDB."""

import pytest

from postsift.llm import queries, queries_sql
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES,
    queries.url_filters: queries_sql.URL_VERDICTS,
    queries.substring_dedup: queries_sql.WORDS_OUTSIDE_REPEATS,
    queries.jaccard_join: queries_sql.SIMILARITY_CLASSES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
