"""DuckDB SQL equivalents of the queries in ``files.py``."""

MISSING_DAYS = r"""
    WITH named AS (
        SELECT split_part(file_path, '/', 1) AS feed,
               try_cast(regexp_extract(file_path, '/posts_(\d{4}-\d\d-\d\d)\.csv$', 1) AS DATE) AS day
        FROM daily_files
    ), expected AS (
        SELECT feed, unnest(generate_series(min(day), (SELECT max(day) FROM named), INTERVAL 1 DAY))::DATE AS day
        FROM named GROUP BY feed
    ), missing AS (
        SELECT *, day - (row_number() OVER (PARTITION BY feed ORDER BY day))::INT AS stretch
        FROM (FROM expected EXCEPT FROM named)
    )
    SELECT feed, min(day) AS first_missing, max(day) AS last_missing, count(*)::INT AS days
    FROM missing GROUP BY feed, stretch
"""

POSTS_AFTER_REPLACING_A_DAY = """
    WITH posts AS (SELECT run_date, coalesce(id, '') AS id, coalesce(text, '') AS text FROM daily_posts)
    SELECT * FROM posts WHERE run_date < (SELECT max(run_date) FROM posts)
    UNION ALL
    SELECT DISTINCT * FROM posts WHERE run_date = (SELECT max(run_date) FROM posts)
"""

NEW_AND_REPEATED = """
    WITH sightings AS (
        SELECT run_date, coalesce(id <> '', false) AS has_id,
               row_number() OVER (PARTITION BY id, run_date) AS nth_today,
               dense_rank() OVER (PARTITION BY id ORDER BY run_date) AS nth_day
        FROM daily_posts
    )
    SELECT run_date, count(*) AS records, count(*) FILTER (NOT has_id) AS without_id,
           count(*) FILTER (has_id AND nth_today = 1 AND nth_day = 1) AS new_posts,
           count(*) FILTER (has_id AND nth_today = 1 AND nth_day > 1) AS returning_posts,
           count(*) FILTER (has_id AND nth_today > 1) AS repeats
    FROM sightings GROUP BY run_date
"""
