"""DuckDB reference queries for ``classification.py``."""

from postsift.plans.shared_sql import (
    DECODED_CTE,
    confidence,
    is_blank,
    letter_runs,
    scored_subquery,
)

_HASHTAGS = r"list_distinct(regexp_extract_all(lower(text), '#([\p{L}\p{Nd}_]+)', 1))"

_LABELLED_MARGINS_CTE = f"""
    models (model) AS (VALUES ('live'), ('candidate')),
    judged AS (
        FROM (
            SELECT 'live' AS model, is_disaster, holdout, z FROM {scored_subquery("post_labels")}
            UNION ALL
            SELECT 'candidate', is_disaster, holdout, z FROM {scored_subquery("post_labels", "next_weight")}
        ) WHERE is_disaster IN (0, 1) AND z IS NOT NULL
    )"""

LINEAR_PREDICTIONS = f"""
    SELECT id, text, run_date, prediction, score AS confidence,
           CASE WHEN z IS NULL THEN 'blank' ELSE 'ok' END AS status
    FROM {scored_subquery("daily_posts")}
"""


def network_predictions_sql(source: str) -> str:
    """Return SQL that adds the adapter network's ``prediction``, ``confidence`` and ``status`` to ``source``."""
    return f"""
    WITH cells AS (
        SELECT layer, n // n_cols AS r, n % n_cols AS c, cell
        FROM (SELECT layer, n_cols, unnest(cells) AS cell, unnest(range(len(cells))) AS n FROM model_layers)
    ), merged AS (
        SELECT r, c, sum(cell) AS cell FROM (
            SELECT r, c, cell FROM cells WHERE layer = 'base'
            UNION ALL
            SELECT u.r, d.c, 4 * u.cell * d.cell
            FROM cells u JOIN cells d ON u.c = d.r WHERE u.layer = 'up' AND d.layer = 'down'
        ) GROUP BY r, c
    ), tokens AS (
        SELECT text, unnest(['[CLS]'] || {letter_runs("text")}[1:510] || ['[SEP]']) AS token
        FROM (SELECT DISTINCT text FROM {source} WHERE NOT {is_blank("text")})
    ), embedded AS (
        SELECT text, coalesce(embedding, (SELECT embedding FROM model_vocab WHERE token = '[UNK]')) AS e
        FROM tokens LEFT JOIN model_vocab USING (token)
    ), means AS (
        SELECT text, c, avg(x) AS x
        FROM (SELECT text, unnest(e) AS x, unnest(range(len(e))) AS c FROM embedded) GROUP BY text, c
    ), hidden AS (
        SELECT text, r AS c, greatest(sum(cell * x), 0) AS x FROM means JOIN merged USING (c) GROUP BY text, r
    ), margins AS (
        SELECT text, sum(cell * x) FILTER (r = 1) - sum(cell * x) FILTER (r = 0) AS z
        FROM hidden JOIN cells USING (c) WHERE layer = 'head' GROUP BY text
    )
    SELECT s.*, coalesce(z > 0, false)::INT AS prediction, {confidence("z")} AS confidence,
           CASE WHEN z IS NULL THEN 'blank' ELSE 'ok' END AS status
    FROM {source} s LEFT JOIN margins USING (text)
    """


NETWORK_PREDICTIONS = network_predictions_sql("daily_posts")

NETWORK_PREDICTIONS_WITH_ERRORS = f"""
    SELECT id, text, run_date, if(fails, 0, prediction) AS prediction, if(fails, 0, confidence) AS confidence,
           if(fails, 'error', status) AS status
    FROM (SELECT *, contains(text, chr(65532)) AS fails FROM ({NETWORK_PREDICTIONS}))
"""

CLASSIFIER_METRICS = f"""
    WITH {_LABELLED_MARGINS_CTE}, counts AS (
        SELECT model,
               count(*) FILTER (z > 0 AND is_disaster = 1) AS tp, count(*) FILTER (z > 0 AND is_disaster = 0) AS fp,
               count(*) FILTER (z <= 0 AND is_disaster = 1) AS fn, count(*) FILTER (z <= 0 AND is_disaster = 0) AS tn
        FROM models LEFT JOIN judged USING (model) GROUP BY model
    ), grouped AS (
        SELECT model, is_disaster, z, count(*)::DOUBLE AS n FROM judged GROUP BY ALL
    ), pairs AS (
        SELECT model, sum(a.n * b.n * (sign(a.z - b.z) + 1) / 2) / sum(a.n * b.n) AS auc
        FROM grouped a JOIN grouped b USING (model) WHERE a.is_disaster = 1 AND b.is_disaster = 0 GROUP BY model
    )
    SELECT model, tp, fp, fn, tn, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
           2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, auc
    FROM counts LEFT JOIN pairs USING (model)
"""

THRESHOLD_SWEEP = f"""
    WITH flagged AS (
        SELECT (score * 10000)::INT AS level, is_disaster
        FROM {scored_subquery("post_labels")} WHERE is_disaster IN (0, 1) AND prediction = 1
    )
    SELECT threshold, count(*) AS kept, sum(is_disaster)::BIGINT AS true_kept, true_kept / kept AS "precision",
           true_kept / nullif((SELECT count(*) FROM post_labels WHERE is_disaster = 1), 0) AS recall
    FROM (SELECT DISTINCT level AS threshold FROM flagged) JOIN flagged ON level >= threshold
    GROUP BY threshold
"""

CALIBRATION = f"""
    WITH RECURSIVE {_LABELLED_MARGINS_CTE}, agreements AS (
        SELECT model, holdout, (2 * is_disaster - 1) * z AS a, count(*) AS n FROM judged GROUP BY ALL
    ), bisection (model, scale, step) AS (
        SELECT model, 1::DOUBLE, 512::DOUBLE FROM models
        UNION ALL
        SELECT b.model, scale - step * sign(scale - 1 - coalesce(sum(n * a * (1 - tanh(scale * a / 2)) / 2), 0)),
               step / 2
        FROM bisection b LEFT JOIN agreements t ON t.model = b.model AND NOT holdout
        WHERE step > 1e-14 GROUP BY b.model, scale, step
    ), fitted AS (
        SELECT model, arg_min(scale, step) AS scale FROM bisection GROUP BY model
    )
    SELECT model, coalesce(sum(n) FILTER (NOT holdout), 0)::BIGINT AS training_rows, scale,
           sum(n * ln(1 + exp(-a))) FILTER (holdout) / sum(n) FILTER (holdout) AS loss_before,
           sum(n * ln(1 + exp(-scale * a))) FILTER (holdout) / sum(n) FILTER (holdout) AS loss_after
    FROM fitted LEFT JOIN agreements USING (model) GROUP BY model, scale
"""

DISAGREEMENTS = f"""
    WITH {DECODED_CTE}, texts AS (SELECT text, count(*) AS messages FROM decoded GROUP BY text)
    SELECT text, l.prediction AS live_prediction, l.score AS live_confidence,
           c.prediction AS candidate_prediction, c.score AS candidate_confidence, l.messages
    FROM {scored_subquery("texts")} l JOIN {scored_subquery("texts", "next_weight")} c USING (text)
    WHERE l.prediction <> c.prediction
"""

DRIFT = f"""
    WITH posts AS (
        SELECT *, {letter_runs("text")} AS runs, least(greatest(floor(z), -5), 4) AS bin
        FROM {scored_subquery("daily_posts")} WHERE z IS NOT NULL
    ), days AS (
        SELECT run_date, count(*) AS posts, avg(prediction) AS positive_share,
               count(*) FILTER (len(runs) > 510) AS truncated
        FROM posts GROUP BY run_date
    ), coverage AS (
        SELECT run_date, avg((weight IS NULL)::INT) AS unknown_share
        FROM (SELECT run_date, unnest(runs[1:510]) AS token FROM posts) LEFT JOIN model_vocab USING (token)
        GROUP BY run_date
    ), shares AS (
        SELECT d.run_date,
               ((SELECT count(*) FROM posts p WHERE p.run_date = d.run_date AND p.bin = b) + 1) / (posts + 10) AS p,
               (SELECT (count(*) FILTER (p.bin = b) + 1) / (count(*) + 10) FROM posts p) AS q
        FROM (SELECT *, unnest(range(-5, 5)) AS b FROM days) d
    )
    SELECT days.*, unknown_share, psi
    FROM days LEFT JOIN coverage USING (run_date)
    JOIN (SELECT run_date, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY run_date) USING (run_date)
"""

PREDICTIVE_HASHTAGS = f"""
    WITH texts AS (SELECT DISTINCT text FROM daily_posts), tags AS (
        SELECT tag, count(*) FILTER (prediction = 1) AS positives, count(*) FILTER (prediction = 0) AS negatives,
               (positives + 1) / (negatives + 1) AS ratio
        FROM (SELECT unnest({_HASHTAGS}) AS tag, prediction FROM {scored_subquery("texts")}) GROUP BY tag
    )
    SELECT (row_number() OVER (ORDER BY ratio DESC, positives DESC, tag))::INT AS tag_rank, *
    FROM tags WHERE positives > 0 QUALIFY tag_rank <= 100
"""

FREQUENT_HASHTAGS = f"""
    WITH {DECODED_CTE}, flagged AS (SELECT text, count(*) OVER () AS total FROM {scored_subquery("decoded")} WHERE prediction = 1)
    SELECT tag, count(*) AS messages, total
    FROM (SELECT unnest({_HASHTAGS}) AS tag, total FROM flagged)
    GROUP BY tag, total HAVING 100 * messages >= total
"""
