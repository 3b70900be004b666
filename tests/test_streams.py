"""Tests for stream restarts, including recovery from a failure between writing and committing a batch."""

import os
from collections import defaultdict
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from postsift import schemas
from postsift.plans import reports_sql, streams, streams_sql
from postsift.plans.inputs import Inputs
from postsift.session import default_settings
from postsift.sources.feed_files import FeedFiles
from postsift.sources.storage import MAX_BATCH_BYTES_CONF, get_max_batch_bytes
from postsift.sources.tables import DatePartitionedTable, FileTable
from postsift.sources.topics import FileTopic
from postsift.sources.versioned import VersionedTable
from postsift.streaming.live_tables import DisasterAlerts, HourlyCounts, LatestPosts
from postsift.streaming.publish import publish_new_files
from postsift.streaming.reports import (
    PAGE_REPORTS_SCHEMA,
    report_distinct_posts,
    report_new_messages,
    report_new_pages,
)
from postsift.streaming.runs import RunSummary, replay
from tests.helpers import (
    FakeLLMService,
    assert_matches_sql,
    assert_rows,
    may_timestamp,
    make_flood_model,
    make_df,
    make_message_rows,
    make_recorded_extractor,
    collect_rows,
    run_sql,
)
from tests.odd_tables import post_markup

EMPTY_RUN_SUMMARY = RunSummary(batches=0, rows_read=0)


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, str(tmp_path / "log"))


@pytest.fixture
def deliver(spark, topic):
    sent_posts = []

    def append_posts(*posts):
        FileTable(spark, topic.path).append(
            make_df(spark, schemas.MESSAGES, make_message_rows(posts, len(sent_posts)))
        )
        sent_posts.extend(posts)

    return append_posts


@pytest.fixture
def interrupted(monkeypatch):
    """Return a function that runs a job and injects a failure immediately after a table write."""

    def run_with_failure(job, table_class, method_name):
        original_write = getattr(table_class, method_name)

        def write_then_fail(*args):
            original_write(*args)
            raise OSError("The machine is gone.")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="machine is gone"
        ):
            patch.setattr(table_class, method_name, write_then_fail)
            job()

    return run_with_failure


@pytest.fixture
def models(spark):
    return make_flood_model(spark), make_recorded_extractor(
        spark, {"flood": ("Ash", "flood")}
    )


def test_each_message_is_reported_exactly_once(
    spark, tmp_path, topic, deliver, interrupted, models
):
    table = FileTable(spark, str(tmp_path / "reports"))

    def run_job():
        return report_new_messages(topic, *models, table)

    deliver(
        ("a", "flood", may_timestamp(20)),
        ("a", "flood", may_timestamp(20)),
        ("b", "picnic", may_timestamp(20)),
    )
    assert run_job() == RunSummary(batches=1, rows_read=3)
    deliver((None, "flood", may_timestamp(1)))
    interrupted(run_job, FileTable, "append_batch")
    assert [run_job(), run_job()] == [RunSummary(1, 1), EMPTY_RUN_SUMMARY]
    assert_rows(
        table.read().select("ID", "PROCESSING_TIMESTAMP"),
        [("a", may_timestamp(20)), ("a", may_timestamp(20)), (None, may_timestamp(1))],
    )


def test_stream_appends_to_table_written_by_batch_job(
    spark, tmp_path, topic, deliver, models
):
    table = FileTable(spark, str(tmp_path / "reports"))
    table.append(
        make_df(
            spark, table.schema, [("old", "flood", None, None, 0.5, may_timestamp(1))]
        )
    )
    deliver(("new", "flood", may_timestamp(2)))
    report_new_messages(topic, *models, table)
    assert_rows(table.read().select("ID"), [("old",), ("new",)])


def test_rejects_writes_that_would_hide_existing_messages(
    spark, tmp_path, topic, deliver
):
    deliver(("a", "flood", may_timestamp(1)))
    with pytest.raises(ValueError, match="would hide"):
        topic.append(topic.read())
    with pytest.raises(ValueError, match="would hide"):
        publish_new_files(
            FeedFiles(spark, str(tmp_path)), topic, str(tmp_path / "progress")
        )
    assert topic.read().count() == 1


def test_streams_drain_backlog_in_bounded_batches(
    spark, tmp_path, topic, deliver, models
):
    pages_table = FileTable(spark, str(tmp_path / "pages"), schemas.SEARCH_PAGES)
    feed_dir = tmp_path / "feeds" / "feed"
    feed_dir.mkdir(parents=True)
    for day in (1, 2, 3):
        deliver(("a", "flood", may_timestamp(day)))
        pages_table.append(
            make_df(
                spark,
                pages_table.schema,
                [(day, "", may_timestamp(day), post_markup("a", "flood"))],
            )
        )
        (feed_dir / f"posts_2025-05-0{day}.csv").write_text("id,text\na,flood\n")
    table = FileTable(spark, str(tmp_path / "a"))
    page_reports_table = FileTable(spark, str(tmp_path / "b"), PAGE_REPORTS_SCHEMA)
    output_topic = FileTopic(spark, str(tmp_path / "published"))

    assert 0 < get_max_batch_bytes(spark) <= 1 << 30
    with default_settings(spark, {MAX_BATCH_BYTES_CONF: "1"}):
        assert report_new_messages(topic, *models, table) == RunSummary(3, 3)
        assert report_new_pages(
            pages_table.path, *models, page_reports_table
        ) == RunSummary(3, 3)
        assert publish_new_files(
            FeedFiles(spark, str(feed_dir.parent)), output_topic, str(tmp_path / "c")
        ) == RunSummary(3, 3)
    assert [
        sink.read().count() for sink in (table, page_reports_table, output_topic)
    ] == [3, 3, 3]


def test_posts_are_deduplicated_before_extraction(spark, tmp_path, topic, deliver):
    fake_llm = FakeLLMService(tmp_path)
    table = FileTable(spark, str(tmp_path / "reports"))
    batches = [
        [("a", "flood Ash", may_timestamp(1))] * 20
        + [(None, "flood Elm", may_timestamp(1))],
        [("a", "flood Ash", may_timestamp(30)), (None, "flood Elm", may_timestamp(30))],
        [("a", "flood Oak", may_timestamp(1)), ("", "flood Elm", may_timestamp(1))],
    ]
    for posts in batches:
        deliver(*posts)
        report_distinct_posts(topic, make_flood_model(spark), fake_llm.service(), table)
    assert fake_llm.texts() == ["flood Ash", "flood Elm", "flood Elm", "flood Oak"]
    assert_rows(
        table.read().select("ID", "LOCATION"),
        [("a", "Ash"), ("a", "Oak"), (None, "Elm"), ("", "Elm")],
    )


def test_replayed_batch_rows_are_not_dropped_as_duplicates(
    spark, tmp_path, topic, deliver, interrupted, models
):
    table = FileTable(spark, str(tmp_path / "reports"))
    deliver(("a", "flood", may_timestamp(1)), ("b", "flood", may_timestamp(1)))
    interrupted(
        lambda: report_distinct_posts(topic, *models, table), FileTable, "append_batch"
    )
    deliver(("a", "flood", may_timestamp(2)))
    report_distinct_posts(topic, *models, table)
    assert_rows(table.read().select("ID"), [("a",), ("b",)])


def test_streamed_distinct_reports_match_batch_results(spark, each_dir):
    result_df = streams.stream_distinct_reports(spark, each_dir)
    assert_matches_sql(
        result_df.drop("PROCESSING_TIMESTAMP"),
        streams_sql.DISTINCT_REPORTS_WITHOUT_TIME,
        each_dir,
    )
    timestamps_by_post = defaultdict(set)
    for key, text, *_, timestamp in collect_rows(
        run_sql(reports_sql.DISASTER_REPORTS, each_dir)
    ):
        timestamps_by_post[key, text].add(timestamp)
    assert all(
        timestamp in timestamps_by_post[key, text]
        for key, text, *_, timestamp in collect_rows(result_df)
    )


def test_late_message_is_counted_without_overwriting_newer_text(
    spark, tmp_path, topic, deliver, interrupted
):
    job = LatestPosts(spark, str(tmp_path / "latest"), make_flood_model(spark))
    deliver(
        ("a", "flood", may_timestamp(5)),
        ("b", "flood", may_timestamp(5)),
        ("c", "picnic", may_timestamp(5)),
    )
    job.update(topic)
    deliver(("a", "picnic", may_timestamp(1)), ("b", " ", may_timestamp(5)))
    interrupted(lambda: job.update(topic), VersionedTable, "upsert")
    assert [job.update(topic), job.update(topic)] == [
        RunSummary(1, 2),
        EMPTY_RUN_SUMMARY,
    ]
    expected = [
        ("a", "flood", 1, 0.8176, may_timestamp(1), may_timestamp(5), 2),
        ("b", " ", 0, 0.0, may_timestamp(5), may_timestamp(5), 2),
        ("c", "picnic", 0, 0.6225, may_timestamp(5), may_timestamp(5), 1),
    ]
    assert_rows(job.table.read(), expected)


def test_hourly_counts_do_not_double_count_replayed_batch(
    spark, odd_dir, tmp_path, topic, deliver, interrupted, models
):
    job = HourlyCounts(
        spark,
        str(tmp_path / "counts"),
        *models,
        Inputs(spark, odd_dir).disaster_types(),
    )
    deliver(
        ("a", "flood", may_timestamp(1, 6)), ("a", "flood?", may_timestamp(20, 6, 59))
    )
    job.update(topic)
    deliver((None, "flood", may_timestamp(1, 6, 59, 59, 999_999)))
    interrupted(lambda: job.update(topic), VersionedTable, "upsert")
    job.update(topic)
    assert_rows(
        job.table.read(),
        [
            (may_timestamp(1, 6), "flood", 2, 0.8176),
            (may_timestamp(20, 6), "unknown", 1, 0.8176),
        ],
    )


def test_alert_triggers_on_third_distinct_post_and_is_then_updated(
    spark, odd_dir, tmp_path, topic, deliver, interrupted, models
):
    inputs = Inputs(spark, odd_dir)
    job = DisasterAlerts(
        spark,
        str(tmp_path / "alerts"),
        *models,
        inputs.disaster_types(),
        inputs.gazetteer(),
    )

    def get_alerts_after(*posts):
        deliver(*((key, "flood", timestamp) for key, timestamp in posts))
        job.update(topic)
        return collect_rows(job.table.read())

    assert (
        get_alerts_after(
            ("a", may_timestamp(1, 5)),
            ("a", may_timestamp(1, 6)),
            ("b", may_timestamp(1, 7)),
            ("", may_timestamp(1, 7)),
            ("c", may_timestamp(2)),
        )
        == []
    )
    assert get_alerts_after(("c", may_timestamp(1, 9))) == [
        (date(2025, 5, 1), "flood", 4, may_timestamp(1, 9), 3)
    ]
    deliver(("d", "flood", may_timestamp(1, 1)))
    interrupted(lambda: job.update(topic), DatePartitionedTable, "append_batch")
    assert get_alerts_after(("e", may_timestamp(3))) == [
        (date(2025, 5, 1), "flood", 4, may_timestamp(1, 7), 4)
    ]


def test_feed_files_are_published_once_and_streamable_even_when_late(
    spark, tmp_path, topic, models
):
    feed_dir = tmp_path / "feeds" / "feed"
    feed_dir.mkdir(parents=True)
    feed_files = FeedFiles(spark, str(feed_dir.parent))
    table = FileTable(spark, str(tmp_path / "reports"))

    def publish():
        return publish_new_files(feed_files, topic, str(tmp_path / "progress"))

    (feed_dir / "posts_2025-05-20.csv").write_text("id,text\na,flood\n")
    (feed_dir / "posts_2025-05-21.csv.tmp").write_text("id,text\nb,flood\n")
    publish()
    late_file = feed_dir / "posts_2025-05-01.csv"
    late_file.write_text("id,text\nc,flood\n")
    os.utime(late_file, (may_timestamp(1).timestamp(),) * 2)
    assert [publish(), publish()] == [RunSummary(1, 1), EMPTY_RUN_SUMMARY]

    report_new_messages(topic, *models, table)
    assert_rows(
        table.read().select("ID", "PROCESSING_TIMESTAMP"),
        [("a", may_timestamp(20, 6)), ("c", may_timestamp(1, 6))],
    )


def test_replay_delivers_each_row_once_when_input_splits_change(spark, data_root):
    messages_df = (
        Inputs(spark, str(data_root / "sf0.1"))
        .table("topic_messages")
        .drop("msg_value")
    )
    delivered_rows = []
    split_sizes = iter(["64k", "1g", "1m"])

    def collect_batch(batch_df):
        with default_settings(
            spark, {"spark.sql.files.maxPartitionBytes": next(split_sizes)}
        ):
            delivered_rows.extend(collect_rows(batch_df))

    assert (
        replay(messages_df, collect_batch, lambda: EMPTY_RUN_SUMMARY, deliveries=3)
        == [EMPTY_RUN_SUMMARY] * 3
    )
    assert_rows(messages_df, delivered_rows)


def test_stream_preserves_session_config(spark, tmp_path, topic, deliver):
    original_conf = spark.conf.getAll
    deliver(("a", "flood", may_timestamp(1)))
    LatestPosts(spark, str(tmp_path / "latest"), make_flood_model(spark)).update(topic)
    assert spark.conf.getAll == original_conf
