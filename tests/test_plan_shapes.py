"""Tests for physical plan properties that affect job scalability."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from postsift.functions.times import DateRange
from postsift.jobs.publish import publish_posts
from postsift.operators import csv_files, history, pages, replies, trends
from postsift.operators.messages import decode_messages
from postsift.operators.reports import build_reports, find_repairs, compute_stage_counts
from postsift.plans import extraction
from postsift.plans.inputs import Inputs
from postsift.sources.storage import repartition_small_scan
from postsift.sources.tables import DatePartitionedTable, FileTable
from postsift.sources.topics import FileTopic
from tests.helpers import may_timestamp, make_df, get_query_plan


@pytest.fixture(scope="module")
def data(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.001"))


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_reports_parse_and_score_each_message_once_without_shuffle(data):
    reports = build_reports(
        data.table("topic_messages"), data.live_model(), data.recorded_replies()
    )
    plan = get_query_plan(
        reports.filter(
            DateRange.of(date(2025, 5, 1)).hold_instant(F.col("PROCESSING_TIMESTAMP"))
        )
    )
    assert (
        count("Exchange", plan),
        count("ArrowEvalPython", plan),
        plan.count("from_json("),
    ) == (0, 1, 1)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(msg_timestamp", plan)
    assert "ReadSchema: struct<msg_value:binary,msg_timestamp:timestamp>" in plan


def test_all_stages_are_counted_in_one_scan(data):
    plan = get_query_plan(
        compute_stage_counts(
            data.table("topic_messages"), data.live_model(), data.recorded_replies()
        )
    )
    assert (
        count("Scan parquet", plan),
        count("ArrowEvalPython", plan),
        count("Exchange", plan),
    ) == (1, 1, 1)


@pytest.mark.parametrize("operator", [pages.extract_posts, pages.page_yield])
def test_pages_are_parsed_once_without_shuffle(data, operator):
    plan = get_query_plan(operator(data.table("search_pages")))
    assert (count("ArrowEvalPython", plan), count("Exchange", plan)) == (1, 0)


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (replies.parse_replies, "extractor_replies"),
        (csv_files.file_records, "daily_files"),
        (csv_files.validate_files, "daily_files"),
    ],
)
def test_replies_and_files_are_parsed_without_shuffle_or_python_udfs(
    data, operator, table
):
    plan = get_query_plan(operator(data.table(table)))
    assert "Python" not in plan and count("Exchange", plan) == 0


def test_heatmap_prunes_text_column(data):
    plan = get_query_plan(
        trends.build_heatmap(
            data.table("report_history"), data.disaster_types(), data.gazetteer()
        )
    )
    assert count("Scan parquet", plan) == 1
    assert "ReadSchema: struct<id:string,disaster:string,location:string>" in plan


def test_review_sample_applies_partial_group_limit_before_shuffle(data):
    assert "row_number(), 50, Partial" in get_query_plan(
        extraction.review_sample(data.spark, data.folder)
    )


def test_file_topic_date_filter_prunes_partitions(data, tmp_path):
    topic = FileTopic(data.spark, str(tmp_path))
    publish_posts(data.table("daily_posts"), topic)
    assert re.search(
        r"PartitionFilters: .*msg_date",
        get_query_plan(topic.read(DateRange.of(date(2025, 5, 1)))),
    )


def test_read_days_prunes_partitions_and_rejects_unpartitioned_files(data, tmp_path):
    table = DatePartitionedTable(data.spark, str(tmp_path))
    table.append(data.reports())
    table.append_batch(data.reports(), 0)
    daily_reports = table.read_days([date(2025, 4, 1)])
    assert re.search(r"PartitionFilters: .*filed_under", get_query_plan(daily_reports))
    assert [file.count("=2025-04-01/") for file in daily_reports.inputFiles()] == [1, 1]

    FileTable(data.spark, table.path).append(data.reports())
    with pytest.raises(ValueError, match="not filed by day"):
        table.read_days([date(2025, 4, 1)])


def test_text_versions_shuffle_once_and_reshuffle_only_chunk_boundary_rows(
    data, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        history, "materialize", lambda df: materialized.append(df) or df
    )
    history.build_text_versions(decode_messages(data.table("topic_messages")), chunks=4)
    assert count("Exchange", get_query_plan(materialized[0])) == 1
    assert materialized[0].filter("is_cut").select("id").distinct().count() <= 2 * 4


def test_join_with_large_reply_table_shuffles_only_positive_rows(data, no_broadcasts):
    plan = get_query_plan(
        compute_stage_counts(
            data.table("topic_messages"), data.live_model(), data.recorded_replies()
        )
    )
    assert count("SortMergeJoin", plan) == 1
    assert sorted(re.findall(r"PushedFilters: \[(\w+)\(_text_key\)", plan)) == [
        "IsNotNull",
        "IsNull",
    ]


def test_find_repairs_parses_only_required_replies(spark, either_join, monkeypatch):
    parser_inputs = []
    monkeypatch.setattr(
        "postsift.operators.reports.parse_replies",
        lambda df: parser_inputs.append(df) or replies.parse_replies(df),
    )
    extractor_replies = make_df(
        spark,
        "extractor_replies",
        [(i, f"text {i}", may_timestamp(1), 200, 1, "") for i in range(9)],
    )
    find_repairs(
        make_df(
            spark,
            "report_history",
            [("a", "text 3", "None", "None", 0.5, may_timestamp(1))],
        ),
        extractor_replies,
    )
    assert parser_inputs[0].count() == 1


def test_scan_is_repartitioned_only_within_size_thresholds(spark, tmp_path):
    scan = spark.range(100, numPartitions=1)
    cores = spark.sparkContext.defaultParallelism
    (tmp_path / "tiny").write_bytes(bytes(100))
    (tmp_path / "small").write_bytes(bytes(cores * 200_000))
    assert repartition_small_scan(scan, str(tmp_path / "tiny")) is scan
    assert (
        repartition_small_scan(scan, str(tmp_path / "small")).rdd.getNumPartitions()
        == cores
    )
    assert (
        repartition_small_scan(scan, str(tmp_path / "small"), bytes_per_core=100_000)
        is scan
    )
