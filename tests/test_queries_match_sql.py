"""Compare every query that can be expressed in SQL with its reference SQL."""

import pytest

from postsift.plans import (
    analytics,
    analytics_sql,
    classification,
    classification_sql,
    extraction,
    extraction_sql,
    files,
    files_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    topic,
    topic_sql,
)
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    files.missing_crawl_days: files_sql.MISSING_DAYS,
    files.replace_daily_files: files_sql.POSTS_AFTER_REPLACING_A_DAY,
    files.new_and_repeated_posts: files_sql.NEW_AND_REPEATED,
    topic.decode_messages: topic_sql.DECODED_MESSAGES,
    topic.quarantine_messages: topic_sql.QUARANTINED_MESSAGES,
    topic.republish_lost_posts: topic_sql.LOST_POSTS,
    topic.post_text_versions: topic_sql.TEXT_VERSIONS,
    topic.topic_offset_audit: topic_sql.OFFSET_AUDIT,
    classification.classify_posts: classification_sql.LINEAR_PREDICTIONS,
    classification.classify_posts_adapter: classification_sql.NETWORK_PREDICTIONS_WITH_ERRORS,
    classification.evaluate_classifier: classification_sql.CLASSIFIER_METRICS,
    classification.confidence_threshold_sweep: classification_sql.THRESHOLD_SWEEP,
    classification.calibrate_confidence: classification_sql.CALIBRATION,
    classification.compare_classifiers: classification_sql.DISAGREEMENTS,
    classification.classifier_drift: classification_sql.DRIFT,
    classification.suggest_search_terms: classification_sql.PREDICTIVE_HASHTAGS,
    classification.approx_frequent_hashtags: classification_sql.FREQUENT_HASHTAGS,
    extraction.parse_replies: extraction_sql.REPLY_FIELDS,
    extraction.extract_fields: extraction_sql.EXTRACTED_FIELDS,
    extraction.dictionary_extraction: extraction_sql.WORD_LIST_MATCHES,
    extraction.extract_fields_with_fallback: extraction_sql.FIELDS_WITH_FALLBACK,
    extraction.extractor_health: extraction_sql.SERVICE_HEALTH,
    extraction.reply_consensus: extraction_sql.CONSENSUS,
    extraction.evaluate_extraction: extraction_sql.EXTRACTION_METRICS,
    extraction.ungrounded_locations: extraction_sql.UNGROUNDED_LOCATIONS,
    reports.disaster_reports: reports_sql.DISASTER_REPORTS,
    reports.adapter_reports: reports_sql.NETWORK_REPORTS,
    reports.append_reports_rerun: reports_sql.TABLE_AFTER_TWO_RUNS,
    reports.append_new_reports: reports_sql.TABLE_WITH_NEW_POSTS,
    reports.upsert_reports: reports_sql.CURRENT_REPORTS,
    reports.compact_report_history: reports_sql.COMPACTED_HISTORY,
    reports.retry_failed_extractions: reports_sql.REPAIRED_HISTORY,
    reports.rescore_report_history: reports_sql.RESCORED_HISTORY,
    reports.stage_counts: reports_sql.STAGE_COUNTS,
    analytics.normalize_disaster_types: analytics_sql.DISASTER_TYPES,
    analytics.resolve_locations: analytics_sql.RESOLVED_LOCATIONS,
    analytics.daily_disaster_counts: analytics_sql.DAILY_COUNTS,
    analytics.disaster_spikes: analytics_sql.SPIKES,
    analytics.top_places_per_type: analytics_sql.TOP_PLACES,
    analytics.report_heatmap: analytics_sql.HEATMAP,
    analytics.place_rollup: analytics_sql.PLACE_ROLLUP,
    analytics.incident_episodes: analytics_sql.EPISODES,
    streams.incremental_reports: reports_sql.DISASTER_REPORTS,
    streams.stream_recover_reports: streams_sql.TABLE_AFTER_RECOVERY,
    streams.stream_latest_posts: streams_sql.LATEST_POSTS,
    streams.stream_hourly_counts: streams_sql.HOURLY_COUNTS,
    streams.stream_disaster_alerts: streams_sql.ALERTS,
}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(request, result_of, query, folder):
    assert (
        assert_matches_sql(
            result_of(query, folder),
            SQL_BY_QUERY[query],
            request.getfixturevalue(folder),
        )
        > 0
    )
