"""Tests that query results are unchanged when no model or lookup table is small enough to broadcast."""

import pytest

from postsift.operators.lookup import BROADCAST_LIMIT_CONF
from postsift.plans import analytics, classification, extraction, reports, streams
from postsift.session import default_settings
from tests.helpers import assert_matches_sql
from tests.test_queries_match_sql import SQL_BY_QUERY


@pytest.fixture(scope="module", autouse=True)
def nothing_is_small(spark):
    with default_settings(spark, {BROADCAST_LIMIT_CONF: "0"}):
        yield


@pytest.mark.parametrize("folder", ["odd_dir"])
@pytest.mark.parametrize(
    "query",
    [
        classification.classify_posts_adapter,
        classification.classifier_drift,
        classification.compare_classifiers,
        extraction.dictionary_extraction,
        reports.stage_counts,
        reports.append_new_reports,
        reports.upsert_reports,
        reports.retry_failed_extractions,
        analytics.place_rollup,
        analytics.incident_episodes,
        streams.stream_disaster_alerts,
    ],
)
def test_query_matches_sql_without_broadcasts(result_of, odd_dir, query, folder):
    assert_matches_sql(result_of(query, folder), SQL_BY_QUERY[query], odd_dir)
