"""DuckDB SQL equivalents of the queries in ``reports.py``."""

from postsift.plans.classification_sql import network_predictions_sql
from postsift.plans.shared_sql import (
    DECODED_CTE,
    HISTORY_CTE,
    PARSED_REPLIES_CTE,
    REPORTS,
    extracted_subquery,
    is_known,
    scored_subquery,
    to_utc,
)

DISASTER_REPORTS = f"WITH {REPORTS} SELECT * FROM reports"

NETWORK_REPORTS = f"""
    WITH {DECODED_CTE}, {PARSED_REPLIES_CTE}, verdicts AS ({network_predictions_sql("decoded")})
    SELECT id AS "ID", text AS "TWEET", disaster AS "DISASTER", location AS "LOCATION",
           confidence::FLOAT AS "CONFIDENCE", msg_timestamp AS "PROCESSING_TIMESTAMP"
    FROM {extracted_subquery("verdicts")} WHERE prediction = 1 AND NOT contains(text, chr(65532))
"""

MODEL_FAILURES = f"""
    WITH {DECODED_CTE}, {PARSED_REPLIES_CTE}
    SELECT msg_partition, msg_offset, id, text, 'classify' AS stage, 'error' AS reason,
           NULL::INT AS http_status, NULL::VARCHAR AS answer
    FROM decoded WHERE contains(text, chr(65532))
    UNION ALL
    SELECT msg_partition, msg_offset, id, text, 'extract', outcome,
           if(outcome = 'http_error', reply_status, NULL), if(outcome = 'invalid_json', answer, NULL)
    FROM {extracted_subquery(scored_subquery("decoded"))} WHERE prediction = 1 AND outcome <> 'ok' AND NOT contains(text, chr(65532))
"""

TABLE_AFTER_TWO_RUNS = f"""
    WITH {REPORTS}, {HISTORY_CTE}
    SELECT * FROM history
    UNION ALL
    SELECT * FROM reports WHERE processing_timestamp < (SELECT max({to_utc("msg_timestamp")})::DATE FROM topic_messages)
    UNION ALL
    SELECT * FROM reports
"""

TABLE_WITH_NEW_POSTS = f"""
    WITH {REPORTS}, {HISTORY_CTE}
    SELECT * FROM history
    UNION ALL
    SELECT * EXCLUDE (msg_partition, msg_offset) FROM positioned_reports ANTI JOIN history USING (id) WHERE id <> ''
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY processing_timestamp, msg_partition, msg_offset)
"""

CURRENT_REPORTS = f"""
    WITH {REPORTS}, {HISTORY_CTE}
    SELECT * FROM (FROM history UNION ALL FROM reports) WHERE id <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY processing_timestamp DESC, tweet, disaster NULLS LAST, location NULLS LAST, confidence
    )
"""

COMPACTED_HISTORY = f"""
    WITH {HISTORY_CTE}
    SELECT *, count(*) OVER (PARTITION BY id, tweet, processing_timestamp) AS "COPIES" FROM history
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id, tweet, processing_timestamp
        ORDER BY {is_known("disaster")}::INT + {is_known("location")}::INT DESC, confidence DESC,
                 disaster NULLS LAST, location NULLS LAST
    )
"""

REPAIRED_HISTORY = f"""
    WITH {PARSED_REPLIES_CTE}, {HISTORY_CTE}, repairs AS (
        SELECT *, 'None' AS fallback FROM parsed
        WHERE outcome = 'ok' AND ({is_known("disaster")} OR {is_known("location")})
        QUALIFY reply_id = max(reply_id) OVER (PARTITION BY sentence)
    )
    SELECT h.* REPLACE (
               if(reply_id IS NULL, h.disaster, r.disaster) AS "DISASTER",
               if(reply_id IS NULL, h.location, r.location) AS "LOCATION"
           ),
           reply_id IS NOT NULL AS "REPAIRED"
    FROM history h LEFT JOIN repairs r ON sentence = tweet AND h.disaster = fallback AND h.location = fallback
"""

RESCORED_HISTORY = f"""
    WITH {HISTORY_CTE}
    SELECT * EXCLUDE (z, prediction, score) REPLACE (score::FLOAT AS "CONFIDENCE")
    FROM {scored_subquery("history", "next_weight", "tweet")} WHERE prediction = 1
"""

STAGE_COUNTS = f"""
    WITH {DECODED_CTE}, {PARSED_REPLIES_CTE}
    SELECT msg_timestamp::DATE AS day, count(*) AS messages, count(*) FILTER (text <> '') AS with_text,
           count(*) FILTER (text <> '' AND z IS NULL) AS blank, count(*) FILTER (prediction = 1) AS positive,
           count(*) FILTER (prediction = 1 AND outcome <> 'ok') AS extraction_failed,
           count(*) FILTER (prediction = 1 AND {is_known("location")} AND {is_known("disaster")}) AS complete
    FROM {extracted_subquery(scored_subquery("inspected"))} GROUP BY day
"""
