"""Serialize and deserialize posts as keyless UTF-8 JSON messages. No function here causes a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.times import scheduled_time
from postsift.operators.columns import with_column_once

_POST_SCHEMA = "id string, text string, unreadable string"


def post_record() -> Column:
    """Build the message payload map from the ``id`` and ``text`` columns."""
    return F.create_map(F.lit("id"), "id", F.lit("text"), "text")


def encode_messages(records: DataFrame) -> DataFrame:
    """Serialize the ``record`` map to ``msg_value`` and derive ``msg_timestamp`` from ``run_date``.

    Field order is preserved, nulls are written and non-ASCII characters are not escaped.
    """
    return records.select(
        F.to_json("record", {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
        scheduled_time(F.col("run_date")).alias("msg_timestamp"),
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's ``id`` and ``text``, and add a rejection ``reason`` if it is invalid.

    Invalid messages have a null text. A missing id, whitespace-only text and malformed UTF-8 are all
    accepted. Malformed bytes are decoded as U+FFFD.
    """
    value, post = F.col("msg_value"), F.col("_post")
    parsed = F.from_json(
        F.make_valid_utf8(value.cast("string")),
        _POST_SCHEMA,
        {"columnNameOfCorruptRecord": "unreadable"},
    )
    reason = (
        F.when(F.zeroifnull(F.octet_length(value)) == 0, "no_value")
        .when(post.isNull() | post.unreadable.isNotNull(), "not_an_object")
        .when(post.text.isNull(), "no_text")
        .when(post.text == "", "empty_text")
    )
    valid_text = F.when(post.unreadable.isNull() & (post.text != ""), post.text)
    parsed_messages = with_column_once(messages, "_post", parsed)
    return parsed_messages.withColumns(
        {"id": post.id, "text": valid_text, "reason": reason}
    ).drop("_post")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode valid messages into posts, keeping each message's partition, offset and timestamp."""
    valid_messages = validate_messages(messages).filter(F.col("text").isNotNull())
    return valid_messages.select(
        "msg_partition", "msg_offset", "id", "text", "msg_timestamp"
    )


def describe_messages(messages: DataFrame) -> DataFrame:
    """Return every message's raw JSON, top-level keys, ``id`` and ``text`` for inspection."""
    payload = F.col("msg_value").cast("string")
    return messages.select(
        "topic",
        "msg_timestamp",
        payload.alias("msg_json"),
        F.array_join(F.json_object_keys(payload), ",").alias("member_names"),
        F.json_tuple(payload, "id", "text").alias("id", "text"),
    )
