"""Queries over the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.jobs import publish, summaries
from postsift.operators import history, messages
from postsift.plans.inputs import Inputs
from postsift.sources.storage import new_folder_path
from postsift.sources.topics import FileTopic


def publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed posts in the ``daily_posts`` table to a new topic and return its messages."""
    topic = FileTopic(spark, new_folder_path(spark, "log"))
    publish.publish_posts(Inputs(spark, data_dir).table("daily_posts"), topic)
    return messages.describe_messages(topic.read())


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages into posts, skipping those that are malformed or have no text."""
    return messages.decode_messages(Inputs(spark, data_dir).topic().read())


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into accepted posts and a quarantine table, and return the quarantined messages."""
    raw_messages = Inputs(spark, data_dir).topic().read()
    _, quarantine_table = summaries.quarantine_messages(
        raw_messages, new_folder_path(spark, "checked")
    )
    return (
        quarantine_table.read()
        .withColumn("value_bytes", F.octet_length("msg_value"))
        .drop("msg_value")
    )


def republish_lost_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish crawled posts missing from the original topic to a new topic, and return them."""
    data = Inputs(spark, data_dir)
    retry_topic = FileTopic(spark, new_folder_path(spark, "resent"))
    return publish.republish_missing_posts(
        data.table("daily_posts"), data.topic(), retry_topic
    )


def post_text_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each version of a post's text with its validity interval (SCD Type 2)."""
    return summaries.store_text_versions(
        Inputs(spark, data_dir).topic().read(), new_folder_path(spark, "versions")
    ).read()


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing offsets and late messages in each topic partition."""
    return history.audit_offsets(Inputs(spark, data_dir).table("topic_messages"))


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of post ids and use them to estimate distinct posts per day and week."""
    sketches = summaries.store_post_sketches(
        Inputs(spark, data_dir).topic().read(), new_folder_path(spark, "sketches")
    )
    return history.estimate_distinct_posts(sketches.read())
