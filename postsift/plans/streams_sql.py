"""DuckDB SQL equivalents of the final results of the queries in ``streams.py``."""

from postsift.plans.shared_sql import (
    DECODED_CTE,
    HISTORY_CTE,
    LINEAGE_CTE,
    REPORTS,
    resolved_subquery,
    scored_subquery,
    typed,
    to_utc,
)

DISTINCT_REPORTS_WITHOUT_TIME = (
    f"WITH {REPORTS} SELECT DISTINCT * EXCLUDE (processing_timestamp) FROM reports"
)

TABLE_AFTER_RECOVERY = f"""
    WITH {REPORTS}, {HISTORY_CTE}, outage AS (SELECT max({to_utc("msg_timestamp")})::DATE AS day FROM topic_messages)
    SELECT *, false AS "RECOVERED" FROM history
    UNION ALL
    SELECT *, contains(tweet, chr(65532)) OR processing_timestamp >= (SELECT day FROM outage) FROM reports
"""

LATEST_POSTS = f"""
    WITH {DECODED_CTE}
    SELECT id, text, prediction, score AS confidence, min(msg_timestamp) OVER (PARTITION BY id) AS first_seen,
           msg_timestamp AS last_seen, count(*) OVER (PARTITION BY id) AS messages
    FROM {scored_subquery("decoded")} WHERE id <> ''
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC)
"""

HOURLY_COUNTS = f"""
    WITH {REPORTS}
    SELECT date_trunc('hour', processing_timestamp) AS hour_start, disaster_type, count(*) AS reports,
           max(confidence) AS max_confidence
    FROM {typed("reports")} GROUP BY ALL
"""

ALERTS = f"""
    WITH {REPORTS}, {LINEAGE_CTE}, posts AS (
        SELECT processing_timestamp::DATE AS day, disaster_type, place_id, id, min(processing_timestamp) AS seen_at
        FROM {typed("reports")} JOIN {resolved_subquery("reports")} USING (location)
        WHERE id <> '' AND disaster_type NOT IN ('unknown', 'other') AND place_id IS NOT NULL GROUP BY ALL
    )
    SELECT day, disaster_type, place_id, list(seen_at ORDER BY seen_at)[3] AS confirmed_at, count(*) AS posts
    FROM posts GROUP BY day, disaster_type, place_id HAVING count(*) >= 3
"""
