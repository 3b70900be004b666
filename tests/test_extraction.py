"""Tests for request rendering, reply parsing and extractors. The model responses are synthetic."""

import http.client
import json
import socket
import threading
import time
from collections import Counter, defaultdict
from contextlib import suppress
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F

from postsift import schemas
from postsift.functions.strict_json import is_single_json_value
from postsift.models.recorded import RecordedReplies
from postsift.models.service import HttpTransport, LiveService
from postsift.operators.extraction_quality import sample_per_type
from postsift.operators.replies import RequestSettings, parse_replies, render_request
from postsift.operators.reports import build_reports
from postsift.plans import extraction, extraction_sql
from postsift.plans.inputs import Inputs
from postsift.sources.tables import FileTable
from tests.helpers import (
    FakeLLMService,
    assert_rows,
    may_timestamp,
    make_flood_model,
    make_df,
    make_message_rows,
    read_table,
    make_reply_body,
    collect_rows,
    run_sql,
)

VALID_ANSWER = '{"location": "A", "disaster": "b"}'
FOUND = ("ok", "A", "b")
NOTHING = ("ok", None, None)
INVALID = ("invalid_json", "None", "None")
ANSWERS = {
    VALID_ANSWER: FOUND,
    f"\xa0\x1f{VALID_ANSWER}\u3000\n": FOUND,
    f"```json\n{VALID_ANSWER}\n```": FOUND,
    f"```json{VALID_ANSWER}": FOUND,
    f"Sure: ```{VALID_ANSWER}``` or ```{{}}```": FOUND,
    '{"location": "X", "location": "A", "disaster": "b", "broken": 1}': FOUND,
    '{"location": " A "}': ("ok", " A ", None),
    '{"location": null, "disaster": "None"}': ("ok", None, "None"),
    '{"location": ["A", {"b": 1}], "disaster": 3}': ("ok", '["A",{"b":1}]', "3"),
    **dict.fromkeys(
        [
            '{"Location": "A"}',
            f"[{VALID_ANSWER}]",
            json.dumps(VALID_ANSWER),
            "null",
            "7",
            "[]",
        ],
        NOTHING,
    ),
    **dict.fromkeys(
        [
            f"```JSON{VALID_ANSWER}```",
            f"``` json{VALID_ANSWER}```",
            f"```\xa0{VALID_ANSWER}```",
            '{"location": "```"}',
        ],
        INVALID,
    ),
    **dict.fromkeys(
        [
            f"Here: {VALID_ANSWER}",
            f"{VALID_ANSWER} thanks",
            f"{VALID_ANSWER},{VALID_ANSWER}",
            f"{VALID_ANSWER}]}} x",
            VALID_ANSWER[:-1],
            "",
        ],
        INVALID,
    ),
    **dict.fromkeys(
        [
            "{'location': 'A'}",
            '{"location": "A",}',
            '{"location": NaN}',
            '{"location": "a\nb"}',
        ],
        INVALID,
    ),
}


def test_parse_replies_handles_valid_and_malformed_answers(spark):
    replies = [(answer, 200, json.dumps({"response": answer})) for answer in ANSWERS]
    parsed = parse_replies(
        make_df(spark, "answer string, status int, body string", replies)
    )
    assert_rows(
        parsed.drop("status", "body"),
        [(answer, *fields) for answer, fields in ANSWERS.items()],
    )


def test_parse_replies_categorizes_failed_calls(spark):
    valid_body = make_reply_body("A", "b")
    invalid_bodies = [
        None,
        "",
        "{}",
        valid_body[:-1],
        valid_body + "x",
        f"[{valid_body}]",
        f'{{"response": {VALID_ANSWER}}}',
        '{"response": null}',
    ]
    calls = [
        (None, valid_body, "no_answer"),
        (500, valid_body, "http_error"),
        *((200, body, "bad_body") for body in invalid_bodies),
    ]
    parsed = parse_replies(
        make_df(spark, "status int, body string", [call[:2] for call in calls])
    )
    assert_rows(parsed, [(*call, "None", "None") for call in calls])


def test_json_validation_matches_json_module(spark):
    def is_valid(text):
        with suppress(ValueError):
            json.loads(text, parse_constant=int)
            return True
        return False

    rng = Random(0)
    fragments = [
        *"{}[],:\"'-e \n\\\xa0\x00",
        "01",
        "1.",
        "NaN",
        '"\\x"',
        "null",
        "1",
        '"a"',
        '{"a":1}',
        "[1]",
    ]
    fuzz_inputs = {
        "".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(10_000)
    }
    texts = [
        template % text
        for text in fuzz_inputs
        for template in ("%s", "[%s]", '{"a":%s}', '{"a":"%s"}')
    ]
    df = make_df(spark, "text string", [(text,) for text in texts])
    assert_rows(
        df.select("text", is_single_json_value(df.text)),
        [(text, is_valid(text)) for text in texts],
    )


def test_request_prompt_contains_full_unescaped_text(spark):
    text = 'He said "{text}" \\ {0} %s\n🌊' * 2000
    settings = RequestSettings(
        template='Read {this}: "{text}"', model="other", temperature=0, num_predict=7
    )
    (body,) = (
        make_df(spark, "text string", [(text,)])
        .select(render_request(F.col("text"), settings))
        .first()
    )
    prompt = f'Read {{this}}: "{text}"'
    options = {"temperature": 0, "num_predict": 7}
    assert json.loads(body) == {
        "model": "other",
        "prompt": prompt,
        "stream": False,
        "options": options,
    }


def test_template_requires_text_placeholder():
    with pytest.raises(ValueError, match="exactly once"):
        RequestSettings(template="No slot")


def test_renders_one_request_per_positive_post(spark, each_dir):
    requests = collect_rows(extraction.render_requests(spark, each_dir))
    positive_posts = collect_rows(run_sql(extraction_sql.EXTRACTED_FIELDS, each_dir))
    assert_rows([row[:2] for row in requests], [row[:2] for row in positive_posts])
    for _, text, body, prompt, *settings in requests:
        assert f'"{text}"' in prompt == json.loads(body)["prompt"]
        assert settings == ["gemma3:1b", False, 1, 100]


def test_replay_uses_first_recorded_call_even_if_it_failed(spark, either_join):
    calls = [
        (3, "a", 200, "late"),
        (2, "a", 503, "down"),
        (5, "b", 200, "other"),
        (4, "b", 200, None),
    ]
    replies = [
        (
            reply_id,
            text,
            may_timestamp(1),
            status,
            1,
            make_reply_body(location, "flood"),
        )
        for reply_id, text, status, location in calls
    ]
    posts = make_df(spark, "text string", [("a",), ("b",), ("b",), ("B",), (None,)])
    assert_rows(
        RecordedReplies.from_calls(
            make_df(spark, "extractor_replies", replies)
        ).extract(posts),
        [
            ("a", "http_error", "None", "None"),
            ("B", "no_answer", "None", "None"),
            (None, "no_answer", "None", "None"),
        ]
        + [("b", "ok", None, "flood")] * 2,
    )


def test_calls_service_once_per_positive_row_and_keeps_failed_rows(spark, tmp_path):
    fake_llm = FakeLLMService(tmp_path)
    texts = [
        "flood Ash",
        "flood Ash",
        "flood timeout",
        "flood overloaded",
        "picnic",
        " ",
    ]
    messages = make_df(
        spark,
        "topic_messages",
        make_message_rows(("1", text, may_timestamp(1)) for text in texts),
    )
    reports = build_reports(messages, make_flood_model(spark), fake_llm.service())

    assert reports.filter("LOCATION = 'Ash'").count() == 2
    assert_rows(
        reports.select("TWEET", "LOCATION"), zip(texts, ["Ash", "Ash", "None", "None"])
    )
    assert fake_llm.texts() == sorted(texts[:4])


def test_replaying_call_log_matches_live_service(spark, tmp_path):
    call_log = FileTable(spark, str(tmp_path / "calls"), schemas.REPLIES)
    service = replace(FakeLLMService(tmp_path).service(), call_log=call_log)
    posts = make_df(
        spark,
        "text string",
        [("flood Ash",), ("flood timeout",), ("flood overloaded",), (None,)] * 10,
    )
    live_results = [collect_rows(service.extract(posts)) for _ in range(2)]

    logged_calls = collect_rows(call_log.read().select("reply_id", "latency_ms"))
    assert len(logged_calls) == len(dict(logged_calls)) == 60
    assert all(latency >= 0 for _, latency in logged_calls)
    assert_rows(
        RecordedReplies.from_calls(call_log.read()).extract(posts), live_results[0]
    )


def test_calls_run_concurrently_within_task(spark):
    def transport(request):
        time.sleep(0.2)
        return 200, json.dumps(
            {"response": json.dumps({"location": threading.current_thread().name})}
        )

    posts = make_df(spark, "text string", [("a",)] * 12)
    assert (
        LiveService(transport, concurrency=3, tasks=1)
        .extract(posts)
        .select("location")
        .distinct()
        .count()
        == 3
    )


def test_unreachable_service_marks_all_rows_no_answer(spark, odd_dir):
    spark.conf.set(extraction.SERVICE_URL_CONF, "http://localhost:0/")
    try:
        actual = extraction.extract_fields_live(spark, odd_dir)
    finally:
        spark.conf.unset(extraction.SERVICE_URL_CONF)
    positive_posts = collect_rows(run_sql(extraction_sql.EXTRACTED_FIELDS, odd_dir))
    assert_rows(
        actual, [(*row[:3], "no_answer", "None", "None") for row in positive_posts]
    )


@pytest.fixture
def far_end(monkeypatch):
    """Route HTTP connections through an in-process socket pair and yield the server socket."""
    client_socket, server_socket = socket.socketpair()
    monkeypatch.setattr(
        http.client.HTTPConnection,
        "connect",
        lambda connection: setattr(connection, "sock", client_socket),
    )
    with client_socket, server_socket:
        yield server_socket


def test_transport_posts_json(far_end):
    far_end.sendall("HTTP/1.1 503 Busy\r\nContent-Length: 2\r\n\r\né".encode())
    assert HttpTransport("http://models.example/api?x=1")('{"prompt":"🌊"}') == (
        503,
        "é",
    )
    raw_request = far_end.recv(4096).decode()
    assert raw_request.startswith("POST /api?x=1 HTTP/1.1")
    assert raw_request.endswith('Content-Type: application/json\r\n\r\n{"prompt":"🌊"}')


def test_timeout_applies_to_entire_call(far_end):
    far_end.sendall(b"HTTP/1.1 200 OK\r\n\r\n{")
    start = time.monotonic()
    with pytest.raises(TimeoutError):
        HttpTransport(timeout=0.3)("{}")
    assert time.monotonic() - start < 3


def test_latency_quantile_rank_error_is_within_half_percent(spark, each_dir):
    latencies_by_day = defaultdict(list)
    for _, _, requested_at, _, latency, _ in read_table(each_dir, "extractor_replies"):
        if latency is not None:
            latencies_by_day[requested_at.date()].append(latency)
    actual = collect_rows(extraction.approx_reply_latency(spark, each_dir))
    assert_rows(
        [(*row[:2], row[-1]) for row in actual],
        [
            (day, len(latencies), max(latencies))
            for day, latencies in latencies_by_day.items()
        ],
    )
    for day, call_count, *estimates, _ in actual:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in latencies_by_day[day]
            assert (
                sum(ms < estimate for ms in latencies_by_day[day]) / call_count
                <= quantile + 0.005
            )
            assert (
                sum(ms <= estimate for ms in latencies_by_day[day]) / call_count
                >= quantile - 0.005
            )


def test_stratified_sample_has_exact_sizes_and_weights(spark, each_dir):
    sampling_units = set(collect_rows(run_sql(extraction_sql.SAMPLING_UNITS, each_dir)))
    sample = collect_rows(extraction.review_sample(spark, each_dir))
    assert len(set(sample)) == len(sample)
    assert Counter(row[0] for row in sample) == {
        disaster_type: min(50, population)
        for disaster_type, _, _, population in sampling_units
    }
    assert all(
        row[:4] in sampling_units and row[4] == row[3] / min(50, row[3])
        for row in sample
    )


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    history = inputs.table("report_history")
    types = inputs.disaster_types()
    shuffled = history.unionByName(history.filter("confidence > 0.8")).repartition(5)
    sample = set(collect_rows(sample_per_type(history, types, size=5, seed=1)))
    assert sample == set(collect_rows(sample_per_type(shuffled, types, size=5, seed=1)))
    assert sample != set(collect_rows(sample_per_type(history, types, size=5, seed=2)))
