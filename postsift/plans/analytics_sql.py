"""DuckDB reference queries for ``analytics.py``."""

from postsift.plans.shared_sql import LINEAGE_CTE, resolved_subquery, typed, to_utc

_GEOCODED_CTE = f"""{LINEAGE_CTE},
    placed AS (
        SELECT nullif(id, '') AS id, confidence, disaster_type, {to_utc("processing_timestamp")} AS reported_at,
               reported_at::DATE AS day, place_id, place_name, country, latitude, longitude,
               disaster_type NOT IN ('unknown', 'other') AS is_listed
        FROM {typed("report_history")} LEFT JOIN {resolved_subquery("report_history")} USING (location)
    )"""

DISASTER_TYPES = f"""
    SELECT id, {to_utc("processing_timestamp")} AS processing_timestamp, disaster, disaster_type
    FROM {typed("report_history")}
"""

RESOLVED_LOCATIONS = f"WITH {LINEAGE_CTE} SELECT * EXCLUDE (latitude, longitude) FROM {resolved_subquery('report_history')}"

DAILY_COUNTS = f"""
    WITH {_GEOCODED_CTE}
    SELECT day, disaster_type, coalesce(country, 'unknown') AS country, count(*) AS reports,
           count(DISTINCT id) AS posts, avg(confidence) AS mean_confidence
    FROM placed GROUP BY ALL
"""

SPIKES = f"""
    WITH counts AS ({DAILY_COUNTS})
    SELECT c.day, c.disaster_type, c.country, c.posts, coalesce(sum(p.posts), 0)::BIGINT AS previous_posts,
           previous_posts / 7 AS baseline
    FROM counts c LEFT JOIN counts p
        ON p.disaster_type = c.disaster_type AND p.country = c.country AND p.day BETWEEN c.day - 7 AND c.day - 1
    WHERE c.disaster_type NOT IN ('unknown', 'other') AND c.country <> 'unknown'
        AND c.day >= (SELECT min(day) + 7 FROM counts)
    GROUP BY c.day, c.disaster_type, c.country, c.posts
    HAVING c.posts >= 3 AND 7 * c.posts > 3 * previous_posts
"""

TOP_PLACES = f"""
    WITH {_GEOCODED_CTE}, counts AS (
        SELECT disaster_type, place_id, place_name, country, count(DISTINCT id) AS posts
        FROM placed WHERE id IS NOT NULL AND is_listed AND place_id IS NOT NULL GROUP BY ALL
    )
    SELECT disaster_type,
           (row_number() OVER (PARTITION BY disaster_type ORDER BY posts DESC, place_id))::INT AS place_rank,
           place_id, place_name, country, posts
    FROM counts QUALIFY place_rank <= 10
"""

HEATMAP = f"""
    WITH {_GEOCODED_CTE}, mapped AS (
        SELECT *, floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon
        FROM placed WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    ), leaders AS (
        SELECT cell_lat, cell_lon, disaster_type AS top_type, count(DISTINCT id) AS top_type_posts
        FROM mapped GROUP BY cell_lat, cell_lon, disaster_type
        QUALIFY 1 = row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY top_type_posts DESC, top_type)
    ), cells AS (
        SELECT cell_lat, cell_lon, count(DISTINCT id) AS posts, count(DISTINCT place_id) AS places
        FROM mapped GROUP BY ALL
    )
    SELECT * FROM cells JOIN leaders USING (cell_lat, cell_lon)
"""

PLACE_ROLLUP = f"""
    WITH {_GEOCODED_CTE}, counts AS (
        SELECT above AS place_id, count(DISTINCT id) FILTER (levels_up = 0) AS own_posts,
               count(DISTINCT id) AS total_posts
        FROM placed JOIN lineage USING (place_id) WHERE id IS NOT NULL GROUP BY above
    ), depths AS (
        SELECT place_id, max(levels_up) AS depth FROM lineage GROUP BY place_id
    )
    SELECT place_id, place_name, kind, depth, own_posts, total_posts
    FROM counts JOIN places USING (place_id) JOIN depths USING (place_id)
"""

EPISODES = f"""
    WITH {_GEOCODED_CTE}, pauses AS (
        SELECT *, epoch_us(reported_at)
                  - epoch_us(lag(reported_at) OVER (PARTITION BY disaster_type, place_id ORDER BY reported_at)) AS pause
        FROM placed WHERE is_listed AND place_id IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > 86400000000)
                  OVER (PARTITION BY disaster_type, place_id ORDER BY reported_at) AS episode
        FROM pauses
    )
    SELECT disaster_type, place_id, min(reported_at) AS started_at, max(reported_at) AS ended_at,
           count(*) AS reports, count(DISTINCT id) AS posts, max(confidence) AS max_confidence
    FROM numbered GROUP BY disaster_type, place_id, episode
"""

INCIDENT_POINTS = f"""
    WITH {_GEOCODED_CTE}
    SELECT DISTINCT disaster_type, day, place_id, latitude, longitude, id
    FROM placed WHERE is_listed AND latitude IS NOT NULL AND longitude IS NOT NULL
"""
