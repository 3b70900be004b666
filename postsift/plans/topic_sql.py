"""DuckDB SQL equivalents of the queries in ``topic.py``."""

from postsift.plans.shared_sql import DECODED_CTE

DECODED_MESSAGES = f"WITH {DECODED_CTE} SELECT * FROM decoded"

QUARANTINED_MESSAGES = f"""
    WITH {DECODED_CTE}
    SELECT msg_partition, msg_offset, msg_timestamp,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
                WHEN object IS NULL THEN 'not_an_object'
                WHEN text IS NULL THEN 'no_text'
                ELSE 'empty_text' END AS reason,
           octet_length(msg_value)::INT AS value_bytes
    FROM inspected WHERE coalesce(text, '') = ''
"""

LOST_POSTS = f"""
    WITH {DECODED_CTE}, crawl AS (
        SELECT run_date, id, text, count(*) AS crawled FROM daily_posts WHERE text <> '' GROUP BY ALL
    )
    SELECT c.*, count(d.text) AS delivered, crawled - count(d.text) AS missing
    FROM crawl c LEFT JOIN decoded d
        ON d.id IS NOT DISTINCT FROM c.id AND d.text = c.text AND d.msg_timestamp::DATE = c.run_date
    GROUP BY c.run_date, c.id, c.text, crawled HAVING missing > 0
"""

TEXT_VERSIONS = f"""
    WITH {DECODED_CTE}, changes AS (
        SELECT *, text IS DISTINCT FROM
                  lag(text) OVER (PARTITION BY id ORDER BY msg_timestamp, msg_partition, msg_offset) AS changed
        FROM decoded WHERE id <> ''
    ), numbered AS (
        SELECT *, sum(changed::INT) OVER (PARTITION BY id ORDER BY msg_timestamp, msg_partition, msg_offset) AS n
        FROM changes
    )
    SELECT id, n::INT AS version_no, text, min(msg_timestamp) AS valid_from,
           lead(min(msg_timestamp)) OVER (PARTITION BY id ORDER BY n) AS valid_to, count(*) AS messages
    FROM numbered GROUP BY id, n, text
"""

OFFSET_AUDIT = """
    WITH steps AS (
        SELECT topic, msg_partition, msg_offset, msg_offset - lag(msg_offset) OVER by_offset AS step,
               max(epoch_us(msg_timestamp)) OVER by_offset - epoch_us(msg_timestamp) AS lateness
        FROM topic_messages WINDOW by_offset AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
    )
    SELECT topic, msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
           max(msg_offset) AS last_offset,
           max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets,
           count(*) FILTER (step > 1) AS gaps, count(*) FILTER (lateness > 0) AS late_messages,
           max(lateness) // 1000 AS max_lateness_ms
    FROM steps GROUP BY topic, msg_partition
"""

EXACT_DISTINCT_POSTS = f"""
    WITH {DECODED_CTE}, seen AS (SELECT id, msg_timestamp::DATE AS seen_on FROM decoded WHERE id <> '')
    SELECT day, count(*) FILTER (seen_on = day) AS messages,
           count(DISTINCT id) FILTER (seen_on = day) AS posts_day, count(DISTINCT id) AS posts_week
    FROM (SELECT DISTINCT seen_on AS day FROM seen) JOIN seen ON seen_on BETWEEN day - 6 AND day
    GROUP BY day
"""
