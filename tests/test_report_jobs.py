"""Tests for idempotency and failure recovery of the jobs that populate and maintain the report table."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from postsift import schemas
from postsift.functions.times import DateRange
from postsift.jobs import upkeep
from postsift.jobs.daily import DailyCounts, DailyRun
from postsift.jobs.report import append_new_reports, append_reports, merge_reports
from postsift.jobs.summaries import store_daily_counts
from postsift.models.batched import BatchModel
from postsift.operators.classify import RejectingClassifier
from postsift.operators.outcomes import ReportCounts
from postsift.operators.reports import build_reports
from postsift.plans import reports, streams
from postsift.plans.inputs import Inputs
from postsift.sources.tables import CatalogTable, DatePartitionedTable, FileTable
from postsift.sources.topics import FileTopic
from postsift.sources.versioned import VersionedTable
from tests import brute_force
from tests.helpers import (
    FakeLLMService,
    PartialWriteTarget,
    assert_rows,
    may_timestamp,
    make_flood_model,
    make_df,
    make_message_rows,
    make_spy_model,
    read_table,
    make_recorded_extractor,
    make_reply_body,
    collect_rows,
    make_topic,
)
from tests.odd_tables import post_markup

MAY_1, MAY_2 = date(2025, 5, 1), date(2025, 5, 2)
PAGES = [
    (
        1,
        "",
        may_timestamp(1, 23, 59),
        post_markup("a", "flood Ash") * 3
        + post_markup("b", "picnic")
        + post_markup("c", ""),
    ),
    (2, "", may_timestamp(2), post_markup(None, "flood Elm") * 2),
]


@pytest.fixture
def calls(tmp_path):
    return FakeLLMService(tmp_path)


@pytest.fixture
def daily(spark, tmp_path, calls):
    topic = FileTopic(spark, str(tmp_path / "log"))
    table = DatePartitionedTable(spark, str(tmp_path / "reports"))
    return DailyRun(
        str(tmp_path / "files"),
        topic,
        make_flood_model(spark),
        calls.service(),
        table,
        retry_delay_seconds=0,
    )


def test_report_job_appends_to_catalog_table(spark, calls):
    topic = make_topic(
        spark,
        [(None, "flood Ash", may_timestamp(1, 7)), ("b", "picnic", may_timestamp(1))],
    )
    table = CatalogTable(spark, "appended_reports")
    assert table.read().isEmpty()
    assert [
        append_reports(topic, make_flood_model(spark), calls.service(), table).reports
        for _ in range(2)
    ] == [1, 1]
    assert spark.table("appended_reports").columns == list(schemas.REPORT_COLUMNS)
    assert_rows(
        table.read(),
        [(None, "flood Ash", "flood", "Ash", 0.8176, may_timestamp(1, 7))] * 2,
    )


def test_task_retries_do_not_affect_rows_or_counts(spark, tmp_path):
    def load_flaky_model():
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is gone.")
        return lambda texts: [[0, 1]] * len(texts)

    topic = make_topic(spark, [(str(i), "flood", may_timestamp(1)) for i in range(100)])
    table = FileTable(spark, str(tmp_path))
    assert append_reports(
        topic, BatchModel(load_flaky_model), make_recorded_extractor(spark, {}), table
    ) == ReportCounts(100, 0, 100)
    assert_rows(table.read().select("ID"), [(str(i),) for i in range(100)])


def test_daily_run_is_idempotent_and_processes_late_pages(spark, daily, calls):
    pages_df = make_df(spark, "search_pages", PAGES)
    assert daily.run(pages_df, MAY_1) == DailyCounts(
        wrappers=5, posts=4, messages_sent=4, reports_appended=3
    )
    assert daily.run(pages_df, DateRange(MAY_1, MAY_2)) == DailyCounts(7, 6, 2, 2)
    assert daily.run(pages_df, MAY_2) == DailyCounts(2, 2, 0, 0)
    assert daily.run(pages_df, date(2025, 5, 3)) == DailyCounts(0, 0, 0, 0)

    with_late_page_df = make_df(
        spark,
        "search_pages",
        [*PAGES, (3, "", may_timestamp(1), post_markup("a", "flood Ash"))],
    )
    assert daily.run(with_late_page_df, MAY_1) == DailyCounts(6, 5, 1, 1)
    assert calls.texts() == ["flood Ash"] * 4 + ["flood Elm"] * 2
    assert_rows(
        daily.table.read().select("ID", "PROCESSING_TIMESTAMP"),
        [("a", may_timestamp(1, 6))] * 4 + [("", may_timestamp(2, 6))] * 2,
    )


def test_daily_rerun_reclassifies_only_failed_posts(spark, daily, tmp_path):
    pages_df, (model, get_scored_texts) = make_df(
        spark, "search_pages", PAGES
    ), make_spy_model(tmp_path)
    rejecting_job = replace(
        daily,
        classifier=RejectingClassifier(
            daily.classifier, lambda text: text.contains("Elm")
        ),
    )
    assert rejecting_job.run(pages_df, DateRange(MAY_1, MAY_2)) == DailyCounts(
        7, 6, 6, 3, classifier_failures=2
    )
    assert replace(daily, classifier=model).run(
        pages_df, DateRange(MAY_1, MAY_2)
    ) == DailyCounts(7, 6, 0, 2)
    assert replace(daily, classifier=model).run(
        pages_df, DateRange(MAY_1, MAY_2)
    ) == DailyCounts(7, 6, 0, 0)
    assert get_scored_texts() == ["flood Elm"]


def test_step_retry_completes_partial_write(spark, daily):
    flaky_job = replace(
        daily,
        topic=PartialWriteTarget(daily.topic),
        table=PartialWriteTarget(daily.table),
    )
    flaky_job.run(make_df(spark, "search_pages", PAGES), MAY_1)
    assert (daily.topic.read().count(), daily.table.read().count()) == (4, 3)


def test_daily_run_aborts_after_two_step_failures_and_can_resume(spark, daily):
    pages_df = make_df(spark, "search_pages", PAGES)
    with pytest.raises(OSError):
        replace(daily, topic=PartialWriteTarget(daily.topic, failures=2)).run(
            pages_df, MAY_1
        )
    assert daily.table.read().isEmpty()
    assert daily.run(pages_df, MAY_1) == DailyCounts(5, 4, 2, 3)


def test_reports_from_pages_match_reports_from_equivalent_messages(spark, each_dir):
    inputs = Inputs(spark, each_dir)
    classifier = inputs.live_model()
    extractor = inputs.recorded_replies()
    pages = read_table(each_dir, "search_pages")
    posts = [
        (page_id, *post, fetched_at)
        for page_id, _, fetched_at, html in pages
        for post in brute_force.posts(html)
    ]

    def collect_reports(messages):
        return collect_rows(
            build_reports(
                make_df(spark, "topic_messages", make_message_rows(messages)),
                classifier,
                extractor,
            )
        )

    def get_scheduled_time(timestamp):
        return timestamp.replace(hour=6, minute=0, second=0, microsecond=0)

    expected_daily = collect_reports(
        (key or "", text, get_scheduled_time(timestamp))
        for _, _, key, text, timestamp in posts
    )
    assert_rows(reports.daily_run(spark, each_dir), expected_daily)
    indexed_reports = collect_reports(
        (str(index), text, timestamp)
        for index, (*_, text, timestamp) in enumerate(posts)
    )
    expected_streamed = [
        (*posts[int(index)][:3], *report) for index, *report in indexed_reports
    ]
    assert_rows(streams.stream_pages_to_reports(spark, each_dir), expected_streamed)


def test_only_new_posts_are_extracted_and_appended(spark, tmp_path, calls):
    table = FileTable(spark, str(tmp_path / "reports"))
    missing_id_table = FileTable(spark, str(tmp_path / "side"))
    table.append(
        make_df(
            spark,
            schemas.REPORTS,
            [("old", "flood", None, "Oak", 0.5, may_timestamp(1))],
        )
    )
    posts = [
        ("old", "flood Oak", may_timestamp(2)),
        ("new", "flood Later", may_timestamp(3)),
        ("new", "flood Ash", may_timestamp(2)),
    ]
    posts += [
        (None, "flood Elm", may_timestamp(2)),
        (None, "flood Elm", may_timestamp(2)),
        ("", "flood Elm", may_timestamp(2)),
    ]
    job_args = (
        make_topic(spark, posts),
        make_flood_model(spark),
        calls.service(),
        table,
        missing_id_table,
    )

    assert [
        counts.reports for _ in range(2) for counts in append_new_reports(*job_args)
    ] == [1, 3, 0, 0]
    assert calls.texts() == ["flood Ash"] + ["flood Elm"] * 3
    assert_rows(table.read().select("ID", "LOCATION"), [("old", "Oak"), ("new", "Ash")])
    assert_rows(
        missing_id_table.read().select("ID", "CONFIDENCE"),
        [(None, 0.8176), (None, 0.8176), ("", 0.8176)],
    )


def test_merge_is_order_independent(spark, odd_dir, tmp_path):
    history_df = Inputs(spark, odd_dir).reports()
    splits = history_df.randomSplit([1.0, 1.0, 1.0], seed=0)
    tables = [VersionedTable(spark, str(tmp_path / name), key=["ID"]) for name in "abc"]
    for table, batches in zip(
        tables, ([history_df], splits, [*reversed(splits), history_df])
    ):
        for batch_df in batches:
            merge_reports(batch_df, table)
        assert_rows(table.read(), collect_rows(tables[0].read()))


def test_repair_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), upkeep.REPAIRABLE_REPORTS_SCHEMA)
    initial_rows = [
        ("1", "a", "None", "None"),
        ("2", "a", None, "None"),
        ("3", "b", "None", "None"),
    ]
    table.replace(
        make_df(
            spark,
            table.schema,
            [(*row, 0.5, may_timestamp(1), False) for row in initial_rows],
        )
    )
    bodies = [
        make_reply_body("Oak", "storm"),
        make_reply_body("Ash", None),
        make_reply_body("None", ""),
    ]
    replies_df = make_df(
        spark,
        "extractor_replies",
        [(n, "a", may_timestamp(1), 200, 1, body) for n, body in enumerate(bodies)],
    )

    assert [
        upkeep.repair_reports(table, replies_df),
        upkeep.repair_reports(table, replies_df),
    ] == [True, False]
    expected = [
        ("1", None, "Ash", True),
        ("2", None, "None", False),
        ("3", "None", "None", False),
    ]
    assert_rows(table.read().select("ID", "DISASTER", "LOCATION", "REPAIRED"), expected)


def test_table_supports_appends_before_and_after_repair(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), upkeep.REPAIRABLE_REPORTS_SCHEMA)
    job_args = (
        make_topic(spark, [("1", "flood", may_timestamp(1))]),
        make_flood_model(spark),
        make_recorded_extractor(spark, {}),
        table,
    )
    replies_df = make_df(
        spark,
        "extractor_replies",
        [(1, "flood", may_timestamp(2), 200, 1, make_reply_body("Ash", "flood"))],
    )
    assert [append_reports(*job_args).reports for _ in range(2)] == [1, 1]
    upkeep.repair_reports(table, replies_df)
    append_reports(*job_args)
    assert_rows(table.read().select("LOCATION"), [("Ash",), ("Ash",), ("None",)])


def test_rescoring_recovers_from_failure_between_writes(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path / "reports"))
    withdrawn_table = FileTable(spark, str(tmp_path / "withdrawn"))
    texts = ["1", "-1", "-1", " ", "?"]
    table.replace(
        make_df(
            spark,
            table.schema,
            [(None, text, "x", "y", 0.5, may_timestamp(1)) for text in texts],
        )
    )
    model = BatchModel(lambda: lambda texts: [[0, float(text)] for text in texts])

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "replace", lambda *_: 1 / 0)
        upkeep.rescore_reports(table, model, withdrawn_table)
    assert [
        upkeep.rescore_reports(table, model, withdrawn_table) for _ in range(2)
    ] == [3, 0]

    assert table.next_version() == 2
    assert_rows(table.read().select("TWEET", "CONFIDENCE"), [("1", 0.7311), ("?", 0.5)])
    assert_rows(
        withdrawn_table.read().select("TWEET", "CONFIDENCE"),
        [("-1", 0.5), ("-1", 0.5), (" ", 0.5)],
    )


def test_summary_rerun_overwrites_only_days_in_input(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    disaster_types = inputs.disaster_types()
    gazetteer = inputs.gazetteer()
    for days in ([1, 1, 2, 2], [2]):
        reports_df = make_df(
            spark,
            "report_history",
            [("a", "text", "flood", "Ash", 0.5, may_timestamp(day)) for day in days],
        )
        table = store_daily_counts(reports_df, disaster_types, gazetteer, str(tmp_path))
    assert_rows(
        table.read().groupBy("day").agg(F.sum("reports")), [(MAY_1, 2), (MAY_2, 1)]
    )
