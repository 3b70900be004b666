"""DuckDB SQL fragments shared by several queries.

Upper-case names are common table expressions, to be listed after ``WITH``.
"""

# Unicode whitespace and U+001C to U+001F.
_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def is_blank(text: str) -> str:
    return f"coalesce(regexp_full_match({text}, '{_WHITESPACE_PATTERN}*'), true)"


def is_known(field: str) -> str:
    return f"coalesce({field} NOT IN ('', 'None'), false)"


def normalize_text(text: str) -> str:
    return f"trim(lower({text}), ' ')"


def first_location_part(location: str) -> str:
    return normalize_text(f"string_split({location}, ',')[1]")


def letter_runs(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '[a-z]+')"


def confidence(margin: str) -> str:
    return f"coalesce(printf('%.4f', 1 / (1 + exp(-abs({margin}))))::DOUBLE, 0)"


def scored_subquery(
    source: str, weight_col: str = "weight", text_col: str = "text"
) -> str:
    """Build a subquery that adds the linear model's ``z``, ``prediction`` and ``score`` to the source rows."""
    return f"""(
        WITH tokens AS (
            SELECT DISTINCT t, unnest({letter_runs("t")}[1:510]) AS token
            FROM (SELECT DISTINCT {text_col} AS t FROM {source})
        ), sums AS (
            SELECT t, sum({weight_col}) AS total FROM tokens JOIN model_vocab USING (token) GROUP BY t
        ), margins AS (
            SELECT s.*, CASE WHEN NOT {is_blank(text_col)} THEN coalesce(total, 0) - 0.5 END AS z
            FROM {source} s LEFT JOIN sums ON t = {text_col}
        )
        SELECT *, coalesce(z > 0, false)::INT AS prediction, {confidence("z")} AS score FROM margins
    )"""


def typed(source: str, output_col: str = "disaster_type") -> str:
    """Build a subquery that adds the canonical type for each source row's ``disaster``."""
    return f"""(
        SELECT s.*, CASE WHEN coalesce({normalize_text("disaster")}, '') IN ('', 'none') THEN 'unknown'
                         ELSE coalesce(t.disaster_type, 'other') END AS {output_col}
        FROM {source} s LEFT JOIN disaster_terms t ON t.term = {normalize_text("disaster")}
    )"""


def resolved_subquery(source: str) -> str:
    """Build a subquery that resolves each distinct source location to a place. Requires ``LINEAGE_CTE``."""
    return f"""(
        WITH locations AS (
            SELECT location, [{normalize_text("piece")} FOR piece IN string_split(location, ',')] AS pieces
            FROM (SELECT DISTINCT location FROM {source} WHERE location IS NOT NULL)
        ), described AS (
            SELECT l.place_id, arg_max(a.place_name, levels_up) AS country,
                   coalesce(list(lower(a.place_name)) FILTER (levels_up > 0), []) AS ancestors
            FROM lineage l JOIN places a ON a.place_id = l.above GROUP BY l.place_id
        )
        SELECT location, count(place_id) OVER (PARTITION BY location) AS candidates,
               place_id, place_name, kind, country, latitude, longitude
        FROM locations LEFT JOIN (SELECT * FROM places JOIN described USING (place_id))
            ON lower(place_name) = nullif(nullif(pieces[1], ''), 'none')
        QUALIFY 1 = row_number() OVER (
            PARTITION BY location
            ORDER BY len(list_intersect(pieces[2:], ancestors)) DESC, population DESC NULLS LAST, place_id
        )
    )"""


def _is_strict_json(text: str) -> str:
    """Build a strict JSON check, since DuckDB's ``json_valid`` accepts trailing commas, NaN and infinity."""
    without_string_literals = (
        rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    )
    return rf"(json_valid({text}) AND NOT regexp_matches({without_string_literals}, '(?i),\s*[\]}}]|nan|inf'))"


LINEAGE_CTE = """
    lineage AS (
        WITH RECURSIVE walk (place_id, above, levels_up) AS (
            SELECT place_id, place_id, 0 FROM places
            UNION ALL
            SELECT w.place_id, p.parent_id, levels_up + 1
            FROM walk w JOIN places p ON p.place_id = w.above WHERE p.parent_id IS NOT NULL
        )
        FROM walk
    )"""

# DuckDB cannot parse single-quoted strings, invalid UTF-8 or text after the JSON object; unit tests cover those cases.
DECODED_CTE = f"""
    inspected AS (
        SELECT *, object ->> 'id' AS id, object ->> 'text' AS text
        FROM (
            SELECT msg_partition, msg_offset, {to_utc("msg_timestamp")} AS msg_timestamp, msg_value,
                   try(decode(msg_value)) AS document,
                   CASE WHEN try(json_type(document)) = 'OBJECT' THEN document END AS object
            FROM topic_messages WHERE topic = 'disaster-posts'
        )
    ), decoded AS (
        SELECT msg_partition, msg_offset, id, text, msg_timestamp FROM inspected WHERE text <> ''
    )"""

PARSED_REPLIES_CTE = f"""
    responses AS (
        SELECT *, CASE WHEN {_is_strict_json("body")} AND try(json_type(body, '$.response')) = 'VARCHAR'
                       THEN regexp_replace(body ->> 'response', '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') END AS response
        FROM extractor_replies
    ), outcomes AS (
        SELECT *,
               CASE WHEN contains(response, '```') THEN regexp_replace(split_part(response, '```', 2), '^json', '')
                    ELSE response END AS answer,
               CASE WHEN status IS NULL THEN 'no_answer'
                    WHEN status <> 200 THEN 'http_error'
                    WHEN response IS NULL THEN 'bad_body'
                    WHEN NOT {_is_strict_json("answer")} THEN 'invalid_json'
                    ELSE 'ok' END AS outcome
        FROM responses
    ), parsed AS (
        SELECT reply_id, sentence, requested_at, latency_ms, outcome, status, answer,
               CASE WHEN outcome = 'ok' THEN answer ->> '$.location' ELSE 'None' END AS location,
               CASE WHEN outcome = 'ok' THEN answer ->> '$.disaster' ELSE 'None' END AS disaster
        FROM outcomes
    )"""


def extracted_subquery(source: str) -> str:
    """Build a subquery that joins each source row to the first reply for its ``text``. Requires ``PARSED_REPLIES_CTE``."""
    return f"""(
        SELECT s.*, coalesce(r.outcome, 'no_answer') AS outcome, r.status AS reply_status, r.answer,
               CASE WHEN reply_id IS NULL THEN 'None' ELSE r.location END AS location,
               CASE WHEN reply_id IS NULL THEN 'None' ELSE r.disaster END AS disaster
        FROM {source} s
        LEFT JOIN (FROM parsed QUALIFY reply_id = min(reply_id) OVER (PARTITION BY sentence)) r
            ON r.sentence = s.text
    )"""


REPORTS = f"""{DECODED_CTE}, {PARSED_REPLIES_CTE},
    positioned_reports AS (
        SELECT msg_partition, msg_offset, id AS "ID", text AS "TWEET", disaster AS "DISASTER",
               location AS "LOCATION", score::FLOAT AS "CONFIDENCE", msg_timestamp AS "PROCESSING_TIMESTAMP"
        FROM {extracted_subquery(scored_subquery("decoded"))} WHERE prediction = 1
    ), reports AS (
        SELECT * EXCLUDE (msg_partition, msg_offset) FROM positioned_reports
    )"""

HISTORY_CTE = f"""
    history AS (
        SELECT id AS "ID", tweet AS "TWEET", disaster AS "DISASTER", location AS "LOCATION",
               confidence AS "CONFIDENCE", {to_utc("processing_timestamp")} AS "PROCESSING_TIMESTAMP"
        FROM report_history
    )"""
