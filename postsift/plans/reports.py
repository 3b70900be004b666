"""Queries that populate and maintain the report table. Most return the updated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift import schemas
from postsift.functions.text import has_embedded_object
from postsift.jobs import report, upkeep
from postsift.jobs.daily import DailyRun
from postsift.operators import reports
from postsift.operators.classify import RejectingClassifier
from postsift.plans.inputs import Inputs
from postsift.sources.storage import new_folder_path, stage
from postsift.sources.tables import DatePartitionedTable, FileTable
from postsift.sources.topics import FileTopic
from postsift.sources.versioned import VersionedTable


def disaster_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report with disaster type and location to a new table for each message classified as a disaster."""
    data = Inputs(spark, data_dir)
    table = data.new_report_table()
    report.append_reports(
        data.topic(), data.live_model(), data.recorded_replies(), table
    )
    return table.read()


def adapter_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job with a frozen base model and an adapter that is stored separately so it can be swapped."""
    data = Inputs(spark, data_dir)
    table = data.new_report_table()
    report.append_reports(
        data.topic(), data.adapter_model(), data.recorded_replies(), table
    )
    return table.read()


def report_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job with a classifier that fails on embedded objects, and return all model failures."""
    data = Inputs(spark, data_dir)
    failures = FileTable(spark, new_folder_path(spark, "failures"), schemas.FAILURES)
    classifier = RejectingClassifier(data.live_model(), has_embedded_object)
    report.append_reports(
        data.topic(),
        classifier,
        data.recorded_replies(),
        data.new_report_table(),
        failures=failures,
    )
    return failures.read()


def append_reports_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append reports to the history twice, first excluding and then including the topic's last day. Duplicates accumulate."""
    data = Inputs(spark, data_dir)
    table = data.new_report_table()
    table.append(data.reports())
    if date_range := data.days("topic_messages", "msg_timestamp"):
        classifier = data.live_model()
        extractor = data.recorded_replies()
        for run_dates in (date_range.without_last(), date_range):
            report.append_reports(data.topic(), classifier, extractor, table, run_dates)
    return table.read()


def append_new_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append reports for posts not yet in the history, running the job twice to show that it is idempotent."""
    data = Inputs(spark, data_dir)
    table = data.new_report_table()
    table.append(data.reports())
    missing_id_table = FileTable(spark, new_folder_path(spark, "reports-without-id"))
    classifier = data.live_model()
    extractor = data.recorded_replies()
    for _ in range(2):
        report.append_new_reports(
            data.topic(), classifier, extractor, table, missing_id_table
        )
    return table.read()


def upsert_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest report for each post: load the history, then merge the topic's reports twice."""
    data = Inputs(spark, data_dir)
    table = VersionedTable(spark, new_folder_path(spark, "current-reports"), key=["ID"])
    incoming_reports = stage(
        reports.build_reports(
            data.topic().read(), data.live_model(), data.recorded_replies()
        )
    )
    for batch in (data.reports(), incoming_reports, incoming_reports):
        report.merge_reports(batch, table)
    return table.read()


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from pages to reports: backfill earlier days, run the latest day, then retry that day."""
    data = Inputs(spark, data_dir)
    output_dir = new_folder_path(spark, "daily-run")
    table = DatePartitionedTable(spark, f"{output_dir}/reports")
    topic = FileTopic(spark, f"{output_dir}/log")
    if date_range := data.days("search_pages", "fetched_at"):
        pages = data.pages()
        job = DailyRun(
            f"{output_dir}/daily-files",
            topic,
            data.live_model(),
            data.recorded_replies(),
            table,
        )
        for run_dates in (date_range.without_last(), date_range.last, date_range.last):
            job.run(pages, run_dates)
    return table.read()


def compact_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to one row per message, keeping the most complete extraction."""
    table = VersionedTable(
        spark,
        new_folder_path(spark, "compacted-reports"),
        upkeep.COMPACTED_REPORTS_SCHEMA,
    )
    upkeep.compact_reports(Inputs(spark, data_dir).reports(), table)
    return table.read()


def retry_failed_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair failed extractions in the history using other extractor replies for the same text."""
    data = Inputs(spark, data_dir)
    table = VersionedTable(
        spark, new_folder_path(spark, "reports"), upkeep.REPAIRABLE_REPORTS_SCHEMA
    )
    table.replace(data.reports().withColumn("REPAIRED", F.lit(False)))
    upkeep.repair_reports(table, data.texts("extractor_replies"))
    return table.read()


def rescore_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the history with the candidate model and withdraw reports it classifies as non-disasters."""
    data = Inputs(spark, data_dir)
    table = VersionedTable(spark, new_folder_path(spark, "reports"))
    table.replace(data.reports())
    upkeep.rescore_reports(
        table,
        data.candidate_model(),
        FileTable(spark, new_folder_path(spark, "withdrawn-reports")),
    )
    return table.read()


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that pass each stage of the report job, per day."""
    data = Inputs(spark, data_dir)
    return reports.compute_stage_counts(
        data.topic().read(), data.live_model(), data.recorded_replies()
    )
