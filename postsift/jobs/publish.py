"""Jobs that publish daily files and undelivered posts to the topic as JSON messages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.text import is_non_empty
from postsift.functions.times import DateRange, utc_date
from postsift.operators.bags import repeat_rows, count_missing_rows
from postsift.operators.csv_files import FILE_PREFIX
from postsift.operators.messages import decode_messages, encode_messages, post_record
from postsift.sources.daily_csv import DailyCsv
from postsift.sources.feed_files import FeedFiles, small_file_settings
from postsift.sources.storage import require_existing_path, materialize
from postsift.sources.topics import Topic


class MissingDayError(FileNotFoundError):
    """Raised when no file exists for the requested day."""


def publish(
    spark: SparkSession,
    input_dir: str,
    topic: Topic,
    day: date | None = None,
    prefix: str = FILE_PREFIX,
) -> int:
    """Publish one message per record in ``input_dir``, optionally limited to ``day``, and return the number sent.

    The directory may contain crawl job output, files named ``<prefix>YYYY-MM-DD.csv``, or both.
    Records are not filtered, and the job is not idempotent: a rerun republishes everything.
    """
    days = DateRange.of(day) if day else None
    daily_csv = DailyCsv(spark, require_existing_path(spark, input_dir))
    feed_files = FeedFiles(spark, input_dir, prefix)
    feed_records = feed_files.records(days).select("run_date", "record")
    if not day:
        # Each task reads small files across all dates. Rebalance to avoid writing as many small files to the log.
        feed_records = feed_records.hint("rebalance", "run_date")
    with small_file_settings(spark):
        sent_count = topic.append(
            encode_messages(daily_csv.records(days)).union(
                encode_messages(feed_records)
            )
        )
    if (
        day
        and not sent_count
        and not (daily_csv.has_day(day) or feed_files.has_day(day))
    ):
        raise MissingDayError(f"{input_dir} has no file for {day}.")
    return sent_count


def publish_posts(posts: DataFrame, topic: Topic) -> int:
    """Publish one message per row of ``id``, ``text`` and ``run_date``, and return the number sent."""
    return topic.append(encode_messages(posts.withColumn("record", post_record())))


def republish_missing_posts(
    posts: DataFrame, topic: Topic, retry_topic: Topic
) -> DataFrame:
    """Republish crawled posts that are missing from the topic for their run date.

    ``retry_topic`` is a separate log whose messages also count as delivered, so a rerun sends
    nothing. Returns each missing post with its ``crawled``, ``delivered`` and ``missing`` counts.
    """
    crawled = posts.filter(is_non_empty(F.col("text"))).select("run_date", "id", "text")
    delivered = decode_messages(topic.read().unionByName(retry_topic.read()))
    missing_posts = materialize(
        count_missing_rows(
            crawled, delivered.withColumn("run_date", utc_date(F.col("msg_timestamp")))
        )
    )
    publish_posts(repeat_rows(missing_posts, "missing"), retry_topic)
    return missing_posts.withColumnsRenamed(
        {"wanted": "crawled", "present": "delivered"}
    )
