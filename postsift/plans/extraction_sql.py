"""DuckDB SQL equivalents of the queries in ``extraction.py``."""

from postsift.plans.shared_sql import (
    PARSED_REPLIES_CTE,
    extracted_subquery,
    first_location_part,
    normalize_text,
    scored_subquery,
    typed,
    to_utc,
)


def _tokenize(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{Nd}}]+')"


def _most_voted_subquery(field: str) -> str:
    return f"""(
        SELECT sentence, {normalize_text(field)} AS choice, count(*) AS votes
        FROM parsed WHERE outcome = 'ok' AND choice NOT IN ('', 'none') GROUP BY sentence, choice
        QUALIFY 1 = row_number() OVER (PARTITION BY sentence ORDER BY votes DESC, choice)
    )"""


REPLY_FIELDS = f"WITH {PARSED_REPLIES_CTE} SELECT reply_id, outcome, location, disaster FROM parsed"

EXTRACTED_FIELDS = f"""
    WITH {PARSED_REPLIES_CTE}
    SELECT id, text, run_date, outcome, location, disaster
    FROM {extracted_subquery(scored_subquery("daily_posts"))} WHERE prediction = 1
"""

WORD_LIST_MATCHES = f"""
    WITH flagged AS (
        SELECT id, text, run_date FROM {scored_subquery("daily_posts")} WHERE prediction = 1
    ), starts AS (
        SELECT text, words, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS start
        FROM (SELECT DISTINCT text, {_tokenize("text")} AS words FROM flagged)
    ), best_term AS (
        SELECT text, disaster_type
        FROM starts JOIN (SELECT *, {_tokenize("term")} AS entry FROM disaster_terms) ON word = entry[1]
        WHERE words[start:start + len(entry) - 1] = entry
        QUALIFY 1 = row_number() OVER (PARTITION BY text ORDER BY start, len(entry) DESC, term)
    ), best_place AS (
        SELECT text, place_id, place_name
        FROM starts JOIN (SELECT *, {_tokenize("place_name")} AS entry FROM places) ON word = entry[1]
        WHERE words[start:start + len(entry) - 1] = entry
        QUALIFY 1 = row_number() OVER (
            PARTITION BY text ORDER BY start, len(entry) DESC, population DESC NULLS LAST, place_id
        )
    )
    SELECT * FROM flagged LEFT JOIN best_term USING (text) LEFT JOIN best_place USING (text)
"""

FIELDS_WITH_FALLBACK = f"""
    WITH answers AS ({EXTRACTED_FIELDS}),
    matches AS (SELECT DISTINCT text, place_name, disaster_type FROM ({WORD_LIST_MATCHES}))
    SELECT id, text, run_date, outcome,
           if(outcome = 'ok', location, coalesce(place_name, 'None')) AS location,
           if(outcome = 'ok', disaster, coalesce(disaster_type, 'None')) AS disaster
    FROM answers JOIN matches USING (text)
"""

SERVICE_HEALTH = f"""
    WITH {PARSED_REPLIES_CTE}
    SELECT date_trunc('hour', {to_utc("requested_at")}) AS hour_start, count(*) AS calls,
           count(*) FILTER (outcome = 'no_answer') AS no_answer,
           count(*) FILTER (outcome = 'http_error') AS http_error,
           count(*) FILTER (outcome = 'bad_body') AS bad_body,
           count(*) FILTER (outcome = 'invalid_json') AS invalid_json,
           count(*) FILTER (outcome = 'ok') AS ok,
           (calls - ok) / calls AS failure_rate, avg(latency_ms) AS mean_latency_ms
    FROM parsed GROUP BY hour_start
"""

CONSENSUS = f"""
    WITH {PARSED_REPLIES_CTE}, asked AS (
        SELECT sentence, count(*) AS calls, count(*) FILTER (outcome = 'ok') AS answers FROM parsed GROUP BY sentence
    ), locations AS {_most_voted_subquery("location")}, disasters AS {_most_voted_subquery("disaster")}
    SELECT asked.*, l.choice AS location, coalesce(l.votes, 0) AS location_votes,
           d.choice AS disaster, coalesce(d.votes, 0) AS disaster_votes
    FROM asked LEFT JOIN locations l USING (sentence) LEFT JOIN disasters d USING (sentence)
"""

EXTRACTION_METRICS = f"""
    WITH {PARSED_REPLIES_CTE}
    SELECT disaster_type, count(*) AS labelled, count(*) FILTER (outcome = 'ok') AS answered,
           count(*) FILTER (outcome = 'ok' AND answer_type = disaster_type) AS type_right,
           count(place_name) FILTER (outcome = 'ok') AS with_place,
           count(*) FILTER (outcome = 'ok' AND {first_location_part("location")} = {normalize_text("place_name")}) AS place_right
    FROM {typed(extracted_subquery("post_labels"), "answer_type")}
    WHERE is_disaster = 1 AND text IS NOT NULL AND disaster_type IS NOT NULL
    GROUP BY disaster_type
"""

UNGROUNDED_LOCATIONS = f"""
    SELECT id, tweet, location, {first_location_part("location")} AS claimed_place, count(*) AS reports
    FROM report_history
    WHERE claimed_place NOT IN ('', 'none') AND NOT contains(lower(tweet), claimed_place)
    GROUP BY ALL
"""

SAMPLING_UNITS = f"""
    SELECT *, count(*) OVER (PARTITION BY disaster_type) AS population
    FROM (SELECT DISTINCT disaster_type, id, tweet FROM {typed("report_history")} WHERE id <> '')
"""
