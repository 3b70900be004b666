"""Queries that replay a stored table through a streaming job, restarting the job between batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift import schemas
from postsift.functions.text import has_embedded_object
from postsift.functions.times import DateRange
from postsift.operators.bags import find_missing_rows
from postsift.operators.classify import RejectingClassifier
from postsift.operators.messages import describe_messages
from postsift.plans.inputs import Inputs
from postsift.sources.feed_files import FeedFiles
from postsift.sources.storage import new_folder_path, stage
from postsift.sources.tables import REPORT_TIME_COLUMN, FileTable
from postsift.sources.topics import FileTopic
from postsift.streaming.live_tables import DisasterAlerts, HourlyCounts, LatestPosts
from postsift.streaming.publish import publish_new_files
from postsift.streaming.reports import (
    PAGE_REPORTS_SCHEMA,
    report_distinct_posts,
    report_new_messages,
    report_new_pages,
)
from postsift.streaming.runs import RunSummary, replay


def _replay_topic(data: Inputs, job: Callable[[FileTopic], RunSummary]) -> None:
    message_log = FileTable(
        data.spark, new_folder_path(data.spark, "log"), schemas.MESSAGES
    )
    replay(
        data.texts("topic_messages"),
        message_log.append,
        lambda: job(FileTopic(data.spark, message_log.path)),
    )


def incremental_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report table incrementally, processing only new messages on each run."""
    data = Inputs(spark, data_dir)
    table = FileTable(spark, new_folder_path(spark, "reports"))
    classifier = data.live_model()
    extractor = data.recorded_replies()
    _replay_topic(
        data, lambda topic: report_new_messages(topic, classifier, extractor, table)
    )
    return table.read()


def stream_recover_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to a catalog table with a simulated classifier outage on the latest day, then recover the missed reports."""
    data = Inputs(spark, data_dir)
    checkpoint_dir = new_folder_path(spark, "progress")
    table = data.new_report_table()
    message_log = FileTable(spark, new_folder_path(spark, "log"), schemas.MESSAGES)
    table.append(data.reports())
    # Recovery only adds reports delayed by an outage, so limit the snapshot and comparison to those rows.
    in_outage = F.lit(False)
    pre_recovery_snapshot = table.read().filter(in_outage)
    if date_range := data.days("topic_messages", "msg_timestamp"):
        topic = FileTopic(spark, message_log.path)
        classifier = data.live_model()
        extractor = data.recorded_replies()
        for run_dates, should_fail in (
            (date_range.without_last(), has_embedded_object),
            (DateRange.of(date_range.last), F.isnotnull),
        ):
            message_log.append(
                data.texts("topic_messages").filter(
                    run_dates.hold_instant(F.col("msg_timestamp"))
                )
            )
            report_new_messages(
                topic,
                RejectingClassifier(classifier, should_fail),
                extractor,
                table,
                checkpoint_dir,
            )
            in_outage |= run_dates.hold_instant(
                F.col(REPORT_TIME_COLUMN)
            ) & should_fail(F.col("TWEET"))
        pre_recovery_snapshot = stage(table.read().filter(in_outage))
        report_new_messages(topic, classifier, extractor, table, checkpoint_dir)
    recovered_reports = find_missing_rows(
        table.read().filter(in_outage), pre_recovery_snapshot
    ).withColumn("RECOVERED", F.lit(True))
    existing_reports = (
        table.read()
        .filter(~in_outage.eqNullSafe(True))
        .unionByName(pre_recovery_snapshot)
    )
    return existing_reports.withColumn("RECOVERED", F.lit(False)).unionByName(
        recovered_reports
    )


def stream_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each version of a post once, deduplicating recrawled and resent posts."""
    data = Inputs(spark, data_dir)
    table = FileTable(spark, new_folder_path(spark, "reports"))
    classifier = data.live_model()
    extractor = data.recorded_replies()
    _replay_topic(
        data, lambda topic: report_distinct_posts(topic, classifier, extractor, table)
    )
    return table.read()


def stream_pages_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reports directly from pages as they are stored, with no intermediate files or topic."""
    data = Inputs(spark, data_dir)
    table = FileTable(spark, new_folder_path(spark, "reports"), PAGE_REPORTS_SCHEMA)
    pages_table = FileTable(
        spark, new_folder_path(spark, "pages"), schemas.SEARCH_PAGES
    )
    classifier = data.live_model()
    extractor = data.recorded_replies()
    replay(
        data.pages(),
        pages_table.append,
        lambda: report_new_pages(pages_table.path, classifier, extractor, table),
    )
    return table.read()


def stream_publish_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each daily file once as it arrives in a watched folder, and return the topic's messages."""
    feeds = FeedFiles(spark, new_folder_path(spark, "feeds"))
    topic = FileTopic(spark, new_folder_path(spark, "log"))
    checkpoint_dir = new_folder_path(spark, "progress")
    replay(
        Inputs(spark, data_dir).archived_files(),
        feeds.unpack,
        lambda: publish_new_files(feeds, topic, checkpoint_dir),
    )
    return describe_messages(topic.read())


def stream_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table with the latest text and prediction for each post."""
    data = Inputs(spark, data_dir)
    job = LatestPosts(spark, new_folder_path(spark, "latest-posts"), data.live_model())
    _replay_topic(data, job.update)
    return job.table.read()


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running report counts per hour and disaster type."""
    data = Inputs(spark, data_dir)
    path = new_folder_path(spark, "hourly-counts")
    job = HourlyCounts(
        spark, path, data.live_model(), data.recorded_replies(), data.disaster_types()
    )
    _replay_topic(data, job.update)
    return job.table.read()


def stream_disaster_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert as soon as three distinct posts mention the same disaster type and place on the same day."""
    data = Inputs(spark, data_dir)
    path = new_folder_path(spark, "alerts")
    job = DisasterAlerts(
        spark,
        path,
        data.live_model(),
        data.recorded_replies(),
        data.disaster_types(),
        data.gazetteer(),
    )
    _replay_topic(data, job.update)
    return job.table.read()
