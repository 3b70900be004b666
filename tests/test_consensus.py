"""Tests for consensus voting over model replies. All sentences and replies, including malformed ones, are synthetic."""

import pytest

from postsift.operators import replies
from tests.helpers import (
    assert_rows,
    may_timestamp,
    make_df,
    get_query_plan,
    make_reply_body,
)
from tests.test_plan_shapes import count


def make_replies_df(spark, calls):
    return make_df(
        spark,
        "extractor_replies",
        [(1, text, may_timestamp(1), status, 1, body) for text, status, body in calls],
    )


def test_low_frequency_sentences_are_shuffled_once(spark):
    texts = [f"post {i}" for i in range(200)]
    consensus = replies.compute_consensus(
        make_replies_df(
            spark, [(text, 200, make_reply_body("Ash", "flood")) for text in texts * 2]
        )
    )
    assert_rows(consensus, [(text, 2, 2, "ash", 2, "flood", 2) for text in texts])
    assert count("ShuffleQueryStage", get_query_plan(consensus)) == 1


def test_replies_are_parsed_once_with_hot_keys_processed_separately(spark, monkeypatch):
    parse_inputs = []
    original_parse = replies.parse_replies
    monkeypatch.setattr(
        replies,
        "parse_replies",
        lambda calls: parse_inputs.append(calls) or original_parse(calls),
    )
    rare_keys = [f"post {i}" for i in range(300)]
    hot_keys = ["hot", None] * 100
    replies.compute_consensus(
        make_replies_df(spark, [(text, 200, None) for text in rare_keys + hot_keys])
    )
    for calls, expected in zip(parse_inputs, (rare_keys, hot_keys), strict=True):
        assert_rows(calls.select("sentence"), zip(expected))


@pytest.mark.parametrize("other_sentences", [0, 70, 500])
def test_edge_case_consensus_is_independent_of_skew(
    spark, either_join, other_sentences
):
    filler_texts = [f"post {i}" for i in range(other_sentences)]
    calls = [
        ("split", 200, make_reply_body("Elm", "fire")),
        ("split", 200, make_reply_body(" ELM ", "flood")),
        ("split", 200, make_reply_body("Ash", "Flood")),
        ("split", 503, make_reply_body("Ash", "fire")),
        ("tie", 200, make_reply_body("é", "None")),
        ("tie", 200, make_reply_body("z", "")),
        *[(None, 200, make_reply_body(None, "storm"))] * 3,
        ("", 200, '{"response": "{"}'),
        ("", None, None),
        *((text, 200, "") for text in filler_texts),
    ]
    assert_rows(
        replies.compute_consensus(make_replies_df(spark, calls)),
        [
            ("split", 4, 3, "elm", 2, "flood", 2),
            ("tie", 2, 2, "z", 1, None, 0),
            (None, 3, 3, None, 0, "storm", 3),
            ("", 2, 0, None, 0, None, 0),
            *((text, 1, 0, None, 0, None, 0) for text in filler_texts),
        ],
    )


def test_consensus_of_empty_input_is_empty(spark):
    assert_rows(replies.compute_consensus(make_replies_df(spark, [])), [])
