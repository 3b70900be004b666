"""Jobs that write disaster reports to a table by append, deduplicated append or upsert."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import is_non_empty
from postsift.functions.times import DateRange
from postsift.operators.bags import find_missing_rows
from postsift.operators.classify import Classifier, classify
from postsift.operators.lookup import LookupTable
from postsift.operators.messages import decode_messages
from postsift.operators.outcomes import (
    OutcomeMetrics,
    ReportCounts,
    build_failure_records,
    is_positive,
    is_unscored,
    build_outcomes,
)
from postsift.operators.ranking import first_per_group
from postsift.operators.reports import (
    Extractor,
    get_latest_reports,
    latest_first_order,
    reports_to_posts,
    to_reports,
)
from postsift.sources.storage import ScratchScope, ObservedMetrics, stage
from postsift.sources.tables import Table
from postsift.sources.topics import Topic
from postsift.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def append_reports(
    topic: Topic,
    classifier: Classifier,
    extractor: Extractor,
    table: Table,
    days: DateRange | None = None,
    failures: Table | None = None,
) -> ReportCounts:
    """Append a report for every disaster message in the topic, optionally limited to ``days``.

    The table has no key, so reprocessing a message creates a duplicate report. Messages on which either
    model failed are counted and, if ``failures`` is given, appended to it with the ``schemas.FAILURES`` schema.
    """
    with ScratchScope(table.spark):
        return append_classified(
            classify(decode_messages(topic.read(days)), classifier),
            extractor,
            table,
            failures,
        )


def append_classified(
    posts: DataFrame, extractor: Extractor, table: Table, failures: Table | None = None
) -> ReportCounts:
    """Append reports for posts classified as positive. Reports, failures and counts come from the same model calls."""
    metrics = OutcomeMetrics()
    with ScratchScope(posts.sparkSession):
        outcomes = metrics.over(
            build_outcomes(posts, extractor, with_faults=failures is not None)
        )
        if failures is not None:
            outcomes = stage(outcomes)
            failures.append(build_failure_records(outcomes))
        table.append(to_reports(outcomes.filter(is_positive())))
    if metrics.counts.classifier_failures:
        log.warning(
            "The classifier failed on %d posts, which are not reported.",
            metrics.counts.classifier_failures,
        )
    return metrics.counts


def append_new_reports(
    topic: Topic,
    classifier: Classifier,
    extractor: Extractor,
    table: Table,
    without_id: Table,
) -> tuple[ReportCounts, ReportCounts]:
    """Append the earliest report for each post not yet in ``table``, and return the counts for both tables.

    Reports without an id have no join key and go to ``without_id``, once per message. Posts already
    in either table are filtered out before extraction, so a rerun makes no extractor calls for them.
    Posts on which the classifier previously failed are retried.
    """
    has_id = is_non_empty(F.col("id"))
    unscored_counts = ObservedMetrics(
        with_id=F.count_if(is_unscored() & has_id),
        without_id=F.count_if(is_unscored() & ~has_id),
    )
    with ScratchScope(table.spark):
        posts = stage(
            unscored_counts.over(
                classify(decode_messages(topic.read()), classifier)
            ).filter(is_positive())
        )

        earliest_posts = first_per_group(
            posts.filter(has_id),
            ["id"],
            ["msg_timestamp", "msg_partition", "msg_offset"],
        )
        new_posts = earliest_posts.join(
            reports_to_posts(table.read()).select("id").distinct(), "id", "anti"
        )
        posts_without_id = posts.filter(~has_id).drop("msg_partition", "msg_offset")
        posts_without_id = find_missing_rows(
            posts_without_id, reports_to_posts(without_id.read())
        )
        return (
            replace(
                append_classified(new_posts, extractor, table),
                classifier_failures=unscored_counts["with_id"],
            ),
            replace(
                append_classified(posts_without_id, extractor, without_id),
                classifier_failures=unscored_counts["without_id"],
            ),
        )


def merge_reports(reports: DataFrame, table: VersionedTable) -> None:
    """Upsert reports by ``ID``, writing only rows that are new or more recent than the existing row."""
    incoming = LookupTable(get_latest_reports(reports), "ID")
    existing = incoming.prefilter(table.read()).select(
        "ID", F.struct(latest_first_order()).alias("_stored")
    )
    should_upsert = F.col("_stored").isNull() | (
        F.struct(latest_first_order()) < F.col("_stored")
    )
    table.upsert(
        incoming.table.join(existing, "ID", "left")
        .filter(should_upsert)
        .drop("_stored")
    )
