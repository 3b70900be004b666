"""Queries over daily files and the posts in them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.urls import percent_decode
from postsift.jobs.publish import publish
from postsift.operators import csv_files, history
from postsift.operators.messages import describe_messages
from postsift.plans.inputs import Inputs
from postsift.sources.daily_csv import DailyCsv
from postsift.sources.feed_files import FeedFiles
from postsift.sources.storage import new_folder_path
from postsift.sources.topics import FileTopic


def _unpack_feeds(spark: SparkSession, data_dir: str) -> FeedFiles:
    feeds = FeedFiles(spark, new_folder_path(spark, "feeds"))
    feeds.unpack(Inputs(spark, data_dir).archived_files())
    return feeds


def read_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived daily files into a folder and read the posts from there."""
    return (
        _unpack_feeds(spark, data_dir)
        .read()
        .withColumn("file_path", percent_decode(F.col("file_path")))
    )


def publish_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every record in the daily files to a new topic and return its messages."""
    topic = FileTopic(spark, new_folder_path(spark, "log"))
    publish(spark, _unpack_feeds(spark, data_dir).folder, topic)
    return describe_messages(topic.read())


def validate_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each daily file to catch broken crawls before they are published."""
    return csv_files.validate_files(Inputs(spark, data_dir).texts("daily_files"))


def missing_crawl_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges for which a feed has no files and needs a backfill."""
    return csv_files.find_missing_days(Inputs(spark, data_dir).table("daily_files"))


def replace_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export posts as daily CSV files, overwrite the latest day with deduplicated rows, and read the files back."""
    posts = Inputs(spark, data_dir).table("daily_posts").fillna("")
    files = DailyCsv(spark, new_folder_path(spark, "daily-files"))
    files.write(posts.hint("rebalance", "run_date"))
    files.write(
        posts.filter(
            F.col("run_date") == posts.select(F.max("run_date")).scalar()
        ).distinct()
    )
    return files.read()


def new_and_repeated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new posts, previously seen posts and same-day duplicates for each crawl date."""
    return history.count_new_and_repeated_posts(
        Inputs(spark, data_dir).table("daily_posts")
    )
