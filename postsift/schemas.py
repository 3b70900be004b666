"""Explicit table schemas. This package never relies on schema inference."""

SEARCH_PAGES = "page_id bigint, url string, fetched_at timestamp, html string"
DAILY_POSTS = "id string, text string, run_date date"
MESSAGES = (
    "msg_offset bigint, msg_partition int, topic string, msg_key binary, msg_value binary, "
    "msg_timestamp timestamp, timestamp_type int"
)
REPLIES = "reply_id bigint, sentence string, requested_at timestamp, status int, latency_ms int, body string"
REPORTS = (
    "ID string, TWEET string, DISASTER string, LOCATION string, CONFIDENCE float, "
    "PROCESSING_TIMESTAMP timestamp"
)
REPORT_COLUMNS = (
    "ID",
    "TWEET",
    "DISASTER",
    "LOCATION",
    "CONFIDENCE",
    "PROCESSING_TIMESTAMP",
)
FAILURES = (
    "msg_partition int, msg_offset bigint, id string, text string, "
    "stage string, reason string, http_status int, answer string, detail string"
)
MODEL_LAYERS = "layer string, n_rows int, n_cols int, cells array<double>"

TABLES = {
    "search_pages": SEARCH_PAGES,
    "pages": "page_id bigint, url string, html string",
    "daily_files": "file_path string, content string",
    "daily_posts": DAILY_POSTS,
    "topic_messages": MESSAGES,
    "extractor_replies": REPLIES,
    "report_history": REPORTS.lower(),
    "post_labels": (
        "label_id bigint, id string, text string, is_disaster int, disaster_type string, "
        "place_name string, holdout boolean"
    ),
    "model_vocab": "token string, weight double, next_weight double, embedding array<double>",
    "model_layers": MODEL_LAYERS,
    "places": (
        "place_id bigint, place_name string, kind string, parent_id bigint, latitude double, "
        "longitude double, population bigint"
    ),
    "disaster_terms": "term string, disaster_type string",
}
