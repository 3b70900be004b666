"""Tests for writing, reading, validating and publishing CSV files. The malformed files are synthetic."""

import json
from datetime import UTC, date, datetime, time
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from postsift.functions.times import DateRange
from postsift.jobs.publish import MissingDayError, publish
from postsift.operators.csv_files import file_records, validate_files
from postsift.plans import files, streams
from postsift.sources.daily_csv import DailyCsv
from postsift.sources.feed_files import FeedFiles
from postsift.sources.topics import FileTopic
from tests import brute_force
from tests.helpers import assert_rows, may_timestamp, make_df, read_table, collect_rows

MAY_1, MAY_2, MAY_3 = (date(2025, 5, day) for day in (1, 2, 3))


def random_strings(fragments, count, max_fragments):
    rng = Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


@pytest.fixture
def feeds(spark, tmp_path):
    feeds = FeedFiles(spark, str(tmp_path / "feeds"))
    contents = {
        "a/posts_2025-05-01.csv": "text,id,lang\r\né 🌊,1\r\n",
        "a/posts_2025-05-02.csv": "",
    }
    feeds.unpack(
        make_df(
            spark,
            "daily_files",
            [*contents.items(), ("b/posts_2025-05-04.csv", "id,text\n2,x\n")],
        )
    )
    return feeds


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    values = [
        None,
        *random_strings(
            [*'a,"\n\r \\#é🌊\x00\ufeff\t\u2028', "\r\n", "null", '""'], 3000, 5
        ),
        "long," * 20_000,
    ]
    posts = [
        (post_id, text, MAY_1) for post_id, text in zip(values, reversed(values))
    ] + [(None, None, MAY_2)]
    daily_csv = DailyCsv(spark, str(tmp_path), records_per_file=100)
    daily_csv.write(make_df(spark, "daily_posts", posts))

    assert_rows(
        daily_csv.read(),
        [(day, post_id or "", text or "") for post_id, text, day in posts],
    )
    rows_per_file = [
        brute_force.parse_csv_rows(file.read_bytes().decode())
        for file in tmp_path.glob("*/*.csv")
    ]
    assert all(rows[0] == ["id", "text"] and len(rows) <= 101 for rows in rows_per_file)
    records = [tuple(row) for rows in rows_per_file for row in rows[1:]]
    assert_rows(records, [(post_id or "", text or "") for post_id, text, _ in posts])


def test_parsing_random_content_matches_csv_module(spark):
    contents = random_strings(
        ["id", "text", "id,text\n", ",", ",", '"', '"', "\n", "\r\n", " ", "\\", "é"],
        3000,
        12,
    )
    contents += [content[:-1] for content in contents if content.endswith("\r\n")]
    raw_files = [
        (f"{i}/posts_2025-05-01.csv", content) for i, content in enumerate(contents)
    ]
    files_df = make_df(spark, "daily_files", raw_files)
    expected_records = [
        (path, day, tuple(record.items()))
        for path, day, record in brute_force.parse_file_records(raw_files)
    ]
    assert_rows(file_records(files_df), expected_records)
    expected_validation = [
        (path, MAY_1, *brute_force.validate_file(path, content))
        for path, content in raw_files
    ]
    assert_rows(validate_files(files_df), expected_validation)


def test_large_file_does_not_overflow_stack(spark):
    content = 'id,text\r\n0,"' + 'a""\n' * 100_000 + '"\r\n' + "1,x\r\n" * 100_000
    files_df = make_df(spark, "daily_files", [("a/posts_2025-05-01.csv", content)])
    assert collect_rows(validate_files(files_df).select("status", "records")) == [
        ("ok", 100_001)
    ]
    assert file_records(files_df).count() == 100_001


def test_read_and_validate_match_csv_module(spark, each_dir):
    raw_files = read_table(each_dir, "daily_files")
    records = brute_force.parse_file_records(raw_files)
    expected_posts = [
        (path, day, record.get("id"), record.get("text"))
        for path, day, record in records
    ]
    expected_validation = [
        (
            path,
            brute_force.parse_file_date(path),
            *brute_force.validate_file(path, text),
        )
        for path, text in raw_files
    ]
    assert_rows(files.read_daily_files(spark, each_dir), expected_posts)
    assert_rows(files.validate_daily_files(spark, each_dir), expected_validation)


@pytest.mark.parametrize(
    "query", [files.publish_daily_files, streams.stream_publish_files]
)
def test_publishes_one_message_per_record(spark, each_dir, query):
    expected = [
        (
            "disaster-posts",
            datetime.combine(day, time(6), UTC),
            json.dumps(record, ensure_ascii=False, separators=(",", ":")).replace(
                "\\u001f", "\\u001F"
            ),
            ",".join(record),
            record.get("id"),
            record.get("text"),
        )
        for _, day, record in brute_force.parse_file_records(
            read_table(each_dir, "daily_files")
        )
    ]
    assert_rows(query(spark, each_dir), expected)


def test_single_day_read_prunes_other_files(spark, tmp_path, feeds):
    daily_csv = DailyCsv(spark, str(tmp_path / "crawled"))
    daily_csv.write(
        make_df(spark, "daily_posts", [("1", "a", MAY_1), ("2", "b", MAY_2)])
    )
    for source in (daily_csv, feeds):
        day_df = source.read(DateRange.of(MAY_1))
        assert ["2025-05-01" in file for file in day_df.inputFiles()] == [True]
        assert collect_rows(day_df.select("run_date", "id")) == [(MAY_1, "1")]


def test_publish_single_day(spark, tmp_path, feeds):
    topic = FileTopic(spark, str(tmp_path / "log"))
    assert publish(spark, feeds.folder, topic, MAY_1) == 1
    assert publish(spark, feeds.folder, topic, MAY_2) == 0
    with pytest.raises(MissingDayError):
        publish(spark, feeds.folder, topic, MAY_3)
    messages = collect_rows(
        topic.read().select("msg_key", "msg_value", "msg_timestamp")
    )
    assert messages == [
        (None, '{"text":"é 🌊","id":"1","lang":null}'.encode(), may_timestamp(1, 6))
    ]


def test_publish_accepts_crawl_output_directory(spark, tmp_path):
    daily_csv = DailyCsv(spark, str(tmp_path / "crawled"))
    topic = FileTopic(spark, str(tmp_path / "log"))
    daily_csv.write(
        make_df(spark, "daily_posts", [("1", "a", MAY_1), ("2", "b", MAY_2)])
    )
    assert publish(spark, daily_csv.folder, topic) == 2
    assert collect_rows(topic.read(DateRange.of(MAY_2)).select("msg_value")) == [
        (b'{"id":"2","text":"b"}',)
    ]
    with pytest.raises(MissingDayError):
        publish(spark, daily_csv.folder, topic, MAY_3)


def test_reads_custom_prefix_without_feed_directory(spark, tmp_path):
    (tmp_path / "site_posts_2025-05-01.csv").write_text("id,text\n1,a\n")
    assert collect_rows(
        FeedFiles(spark, str(tmp_path), "site_posts_").read().drop("file_path")
    ) == [(MAY_1, "1", "a")]


def test_write_error_fails_job(spark, tmp_path, feeds):
    (tmp_path / "blocked").write_text("")
    with pytest.raises(Py4JJavaError):
        publish(
            spark, feeds.folder, FileTopic(spark, str(tmp_path / "blocked" / "log"))
        )


def test_unpack_rejects_path_traversal(spark, feeds):
    with pytest.raises(PythonException, match="would leave the folder"):
        feeds.unpack(make_df(spark, "daily_files", [("../posts_2025-05-01.csv", "")]))


@pytest.mark.parametrize("day", [None, MAY_1])
def test_publish_reads_both_layouts_in_mixed_directory(spark, tmp_path, day):
    input_dir = tmp_path / "files"
    DailyCsv(spark, str(input_dir)).write(
        make_df(spark, "daily_posts", [("a", "crawled", MAY_1)])
    )
    for feed in ("feed", "_hidden"):
        (input_dir / feed).mkdir()
        (input_dir / feed / "posts_2025-05-01.csv").write_text(
            "id,text\nb,left\nc,here\n"
        )
    with pytest.warns(UserWarning, match="_hidden"):
        assert (
            publish(spark, str(input_dir), FileTopic(spark, str(tmp_path / "log")), day)
            == 3
        )
