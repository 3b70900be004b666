"""Daily pipeline that runs the crawl, publish and report steps in order."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import astuple, dataclass
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import digest
from postsift.functions.times import DateRange
from postsift.jobs.crawl import crawl
from postsift.jobs.report import append_classified
from postsift.operators.bags import find_missing_rows
from postsift.operators.classify import Classifier, classify
from postsift.operators.markup import Layout
from postsift.operators.messages import decode_messages, encode_messages
from postsift.operators.outcomes import ReportCounts, is_positive, is_unscored
from postsift.operators.pages import SEARCH_RESULTS_LAYOUT
from postsift.operators.reports import Extractor, reports_to_posts
from postsift.sources.daily_csv import DailyCsv
from postsift.sources.storage import ScratchScope, ObservedMetrics, stage
from postsift.sources.tables import DatePartitionedTable, Table
from postsift.sources.topics import Topic

log = logging.getLogger(__name__)
Result = TypeVar("Result")

_NEGATIVES_SCHEMA = "id string, text_key binary, msg_timestamp timestamp"


@dataclass(frozen=True)
class DailyCounts:
    """Row counts per step. Sent and appended counts exclude rows written by earlier runs or attempts."""

    wrappers: int
    posts: int
    messages_sent: int
    reports_appended: int
    classifier_failures: int = 0
    extractor_failures: int = 0


@dataclass(frozen=True)
class DailyRun:
    """Crawls pages into CSV files in ``folder``, publishes the posts to ``topic`` and appends reports to ``table``.

    The publish and report steps are idempotent: each writes only the multiset difference between the
    expected and existing rows for the date range. A run can be repeated, resumed after a partial write, or
    rerun with late-arriving pages without writing anything twice. Posts classified as negative are
    recorded in ``folder``, so a rerun reclassifies only those on which the classifier failed.
    With a ``DatePartitionedTable``, a run accesses no partitions outside the date range.
    """

    folder: str
    topic: Topic
    classifier: Classifier
    extractor: Extractor
    table: Table
    layout: Layout = SEARCH_RESULTS_LAYOUT
    retry_delay_seconds: float = 5

    def run(self, pages: DataFrame, days: date | DateRange) -> DailyCounts:
        """Process the pages fetched on one day or a range of days."""
        days = DateRange.of(days)
        daily_csv = DailyCsv(pages.sparkSession, self.folder)
        with ScratchScope(pages.sparkSession):
            crawl_counts = self._with_one_retry(
                "crawl", lambda: crawl(pages, self.folder, days, self.layout)
            )
            sent_count = self._with_one_retry(
                "publish", lambda: self._publish(daily_csv, days)
            )
            report_counts = self._with_one_retry("report", lambda: self._report(days))
        counts = DailyCounts(
            crawl_counts.wrappers,
            crawl_counts.posts,
            sent_count,
            *astuple(report_counts),
        )
        log.info("%s to %s: %s", days.first, days.last, counts)
        return counts

    def _publish(self, daily_csv: DailyCsv, days: DateRange) -> int:
        unsent_messages = find_missing_rows(
            encode_messages(daily_csv.records(days)), self.topic.read(days)
        )
        return self.topic.append(unsent_messages)

    def _report(self, days: DateRange) -> ReportCounts:
        text_key = digest(F.col("text")).alias("text_key")
        posts = decode_messages(self.topic.read(days)).select(
            "id", text_key, "msg_timestamp", "text"
        )
        negatives_table = DatePartitionedTable(
            posts.sparkSession,
            f"{self.folder}/_negatives",
            _NEGATIVES_SCHEMA,
            "msg_timestamp",
        )
        existing_reports = (
            self.table.read_days(days.dates())
            if isinstance(self.table, DatePartitionedTable)
            else self.table.read()
        )
        reported_posts = reports_to_posts(existing_reports).filter(
            days.hold_instant(F.col("msg_timestamp"))
        )
        processed_posts = reported_posts.select("id", text_key, "msg_timestamp").union(
            negatives_table.read_days(days.dates())
        )

        is_negative = ~is_positive() & ~is_unscored()
        metrics = ObservedMetrics(posts=F.count("*"))
        classified = classify(
            find_missing_rows(posts, processed_posts), self.classifier
        )
        classified = stage(
            metrics.over(
                classified.withColumn("text", F.when(~is_negative, F.col("text")))
            )
        )
        if not metrics["posts"]:
            return ReportCounts()
        negatives_table.append(
            classified.filter(is_negative).select(processed_posts.columns)
        )
        return append_classified(classified, self.extractor, self.table)

    def _with_one_retry(self, step_name: str, step: Callable[[], Result]) -> Result:
        try:
            return step()
        except Exception:
            log.warning(
                "The %s step failed and will be tried once more.",
                step_name,
                exc_info=True,
            )
        time.sleep(self.retry_delay_seconds)
        return step()
