"""Tests for decoding, auditing and repairing the message log. The corrupt messages are synthetic."""

import json
from datetime import date

import pytest

from postsift.jobs.publish import publish_posts, republish_missing_posts
from postsift.jobs.summaries import quarantine_messages, store_post_sketches
from postsift.operators import history
from postsift.operators.messages import decode_messages
from postsift.plans import topic, topic_sql
from postsift.sources.dataset import Dataset
from postsift.sources.topics import FileTopic
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    may_timestamp,
    make_df,
    make_message_rows,
    read_table,
    collect_rows,
    run_sql,
    make_topic,
)

ACCEPTED = [
    (b'{"id": 7, "text": "x", "z": 1}', "7", "x"),
    (b"{'id': 'a', 'text': 'x'} and more", "a", "x"),
    (b'{"text": "first", "meta": {"id": "inner"}, "text": "\\u00e9\\n"}', None, "é\n"),
    (b'{"id": true, "text": ["flood", {"a": 3}]}', "true", '["flood",{"a":3}]'),
    (b' {"id": "", "text": " "}', "", " "),
    (b'{"text": "x", "unreadable": "yes", "_corrupt_record": "yes"}', None, "x"),
    (b'{"text": "a\xffb"}', None, "a\ufffdb"),
    (b'{"id": "a", "text": "ok"}\xff', "a", "ok"),
]
REJECTED = [
    (None, "no_value"),
    (b"", "no_value"),
    (b" ", "not_an_object"),
    (b"null", "not_an_object"),
    (b'[{"id": "a", "text": "x"}]', "not_an_object"),
    (b'{"id": "a", "text": "x"', "not_an_object"),
    (b'{"text": "x", "id": oops}', "not_an_object"),
    (b'{"text": "x",}', "not_an_object"),
    (b'{"text"\xff: "x"}', "not_an_object"),
    (b'{"ID": "a", "Text": "x"}', "no_text"),
    (b'{"text": "x", "text": null}', "no_text"),
    (b'{"text": ""}', "empty_text"),
]


def test_every_message_is_either_accepted_or_quarantined(spark, tmp_path):
    messages = make_df(
        spark,
        "topic_messages",
        [
            (0, 0, "t", None, case[0], may_timestamp(1), 0)
            for case in ACCEPTED + REJECTED
        ],
    )
    accepted, quarantined = quarantine_messages(messages, str(tmp_path))
    assert_rows(accepted.read().select("id", "text"), [case[1:] for case in ACCEPTED])
    assert_rows(accepted.read(), collect_rows(decode_messages(messages)))
    assert_rows(quarantined.read().select("msg_value", "reason"), REJECTED)


def test_quarantine_rerun_appends_only_new_messages(spark, tmp_path):
    messages = [
        (None, None, "t", None, case[0], may_timestamp(1), 0)
        for case in ACCEPTED + REJECTED
    ]
    for copies in (1, 1, 2):
        tables = quarantine_messages(
            make_df(spark, "topic_messages", messages * copies), str(tmp_path)
        )
        assert [table.read().count() for table in tables] == [
            copies * len(ACCEPTED),
            copies * len(REJECTED),
        ]


def test_offset_audit_counts_messages_with_null_offsets(spark, tmp_path):
    file_topic = FileTopic(spark, str(tmp_path))
    publish_posts(
        make_df(spark, "daily_posts", [("a", "x", date(2025, 5, 1))] * 3), file_topic
    )
    assert_rows(
        history.audit_offsets(file_topic.read()),
        [(file_topic.name, None, 3, *[None] * 6)],
    )


def test_published_posts_round_trip_unchanged(spark, each_dir):
    messages = collect_rows(topic.publish_posts(spark, each_dir))
    assert all(
        json.loads(payload) == {"id": post_id, "text": text}
        for _, _, payload, _, post_id, text in messages
    )
    assert_rows(
        [
            (post_id, text, timestamp.date())
            for _, timestamp, _, _, post_id, text in messages
        ],
        read_table(each_dir, "daily_posts"),
    )


def test_missing_posts_are_republished_once(spark, tmp_path):
    day = date(2025, 5, 1)
    posts = make_df(
        spark,
        "daily_posts",
        [(None, "é", day)] * 3 + [("", "é", day), ("a", "x", day), ("b", "", day)],
    )
    source_topic = make_topic(
        spark,
        [
            (None, "é", may_timestamp(1)),
            ("", "é", may_timestamp(1, 23)),
            ("a", "x", may_timestamp(2)),
        ],
    )
    republish_topic = FileTopic(spark, str(tmp_path / "resent"))

    assert_rows(
        republish_missing_posts(posts, source_topic, republish_topic),
        [(day, None, "é", 3, 1, 2), (day, "a", "x", 1, 0, 1)],
    )
    assert republish_missing_posts(posts, source_topic, republish_topic).isEmpty()
    expected_values = ['{"id":null,"text":"é"}'] * 2 + ['{"id":"a","text":"x"}']
    republished = republish_topic.read().select("msg_key", "msg_value", "msg_timestamp")
    assert_rows(
        republished,
        [(None, value.encode(), may_timestamp(1, 6)) for value in expected_values],
    )


@pytest.mark.parametrize("chunks", [2, 37, 400])
def test_text_versions_are_independent_of_chunk_boundaries(spark, each_dir, chunks):
    posts = decode_messages(Dataset(spark, each_dir).topic().read())
    assert_matches_sql(
        history.build_text_versions(posts, chunks), topic_sql.TEXT_VERSIONS, each_dir
    )


@pytest.mark.parametrize("block_size", [1, 7])
def test_offset_audit_is_independent_of_block_size(spark, each_dir, block_size):
    messages = Dataset(spark, each_dir).table("topic_messages")
    assert_matches_sql(
        history.audit_offsets(messages, block_size), topic_sql.OFFSET_AUDIT, each_dir
    )


def test_distinct_post_estimates_are_within_five_percent(spark, each_dir):
    exact = sorted(collect_rows(run_sql(topic_sql.EXACT_DISTINCT_POSTS, each_dir)))
    expected = [
        (day, message_count, *(pytest.approx(n, rel=0.05, abs=2) for n in post_counts))
        for day, message_count, *post_counts in exact
    ]
    assert (
        sorted(collect_rows(topic.approx_distinct_posts(spark, each_dir))) == expected
    )


def test_daily_sketch_stays_small_and_accurate(spark, tmp_path):
    messages = make_df(
        spark,
        "topic_messages",
        make_message_rows((str(i), "x", may_timestamp(1)) for i in range(60_000)),
    )
    sketches = store_post_sketches(messages, str(tmp_path)).read()
    assert [len(sketch) < 17_000 for _, _, sketch in collect_rows(sketches)] == [True]
    assert history.estimate_distinct_posts(
        sketches
    ).first().posts_week == pytest.approx(60_000, rel=0.05)
