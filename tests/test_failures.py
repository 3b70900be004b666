"""Tests that model failures are surfaced and never cause permanent loss of reports."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import PythonException, StreamingQueryException
from pyspark.sql import functions as F

from postsift import schemas
from postsift.jobs.report import append_new_reports, append_reports
from postsift.models.batched import BatchModel, score_texts
from postsift.operators.classify import RejectingClassifier, classify
from postsift.operators.lookup import LookupTable
from postsift.operators.outcomes import ReportCounts
from postsift.plans import reports, reports_sql
from postsift.plans.inputs import Inputs
from postsift.sources.tables import CatalogTable, FileTable
from postsift.streaming.live_tables import HourlyCounts
from postsift.streaming.reports import report_new_messages
from postsift.streaming.runs import RunSummary
from tests.helpers import (
    FakeLLMService,
    PartialWriteTarget,
    assert_matches_sql,
    assert_rows,
    may_timestamp,
    make_flood_model,
    make_df,
    make_spy_model,
    make_recorded_extractor,
    make_topic,
)


def make_failing_model():
    return BatchModel(lambda: lambda texts: 1 / 0)


def test_failures_are_counted_and_recorded_without_extra_calls(
    spark, tmp_path, either_join
):
    fake_llm = FakeLLMService(tmp_path)
    texts = ["flood Ash", "flood overloaded", "flood timeout", "flood ?", "picnic", " "]
    table = FileTable(spark, str(tmp_path / "a"))
    failures = FileTable(spark, str(tmp_path / "b"), schemas.FAILURES)
    classifier = RejectingClassifier(
        make_flood_model(spark), lambda text: text.contains("?")
    )
    topic = make_topic(spark, [(None, text, may_timestamp(1)) for text in texts])
    assert append_reports(
        topic, classifier, fake_llm.service(), table, failures=failures
    ) == ReportCounts(3, 1, 2)
    assert fake_llm.texts() == texts[:3]
    assert_rows(table.read().select("TWEET"), zip(texts[:3]))
    assert_rows(
        failures.read().select("msg_offset", "text", "stage", "reason", "http_status"),
        [
            (1, texts[1], "extract", "http_error", 503),
            (2, texts[2], "extract", "no_answer", None),
            (3, texts[3], "classify", "error", None),
        ],
    )


def test_all_batch_jobs_count_classifier_failures(spark, tmp_path, either_join):
    topic = make_topic(
        spark,
        [
            ("a", "flood", may_timestamp(1)),
            ("b", "flood", may_timestamp(1)),
            (None, "flood", may_timestamp(1)),
        ],
    )
    job_args = (
        topic,
        make_failing_model(),
        make_recorded_extractor(spark, {}),
        FileTable(spark, str(tmp_path / "reports")),
    )
    assert append_reports(*job_args) == ReportCounts(0, 3, 0)
    assert append_new_reports(*job_args, FileTable(spark, str(tmp_path / "side"))) == (
        ReportCounts(0, 2),
        ReportCounts(0, 1),
    )


def test_failure_table_matches_sql(spark, each_dir):
    failures = reports.report_failures(spark, each_dir)
    assert assert_matches_sql(
        failures.filter("detail != ''").drop("detail"),
        reports_sql.MODEL_FAILURES,
        each_dir,
    )


@pytest.mark.parametrize(
    "error",
    [MemoryError(), OSError("No space left"), RuntimeError("CUDA out of memory")],
)
def test_resource_exhaustion_errors_propagate(error):
    def predict(texts):
        raise error

    with pytest.raises(type(error)):
        score_texts(predict, ["a"], batch_size=1)


def test_stream_retries_classifier_failures_without_duplicate_scoring(spark, tmp_path):
    topic = make_topic(
        spark,
        [("a", "flood", may_timestamp(1))] * 2
        + [(None, "picnic", may_timestamp(1)), ("b", "flood ￼", may_timestamp(2))],
    )
    table = FileTable(spark, str(tmp_path / "reports"))
    extractor = make_recorded_extractor(spark, {"flood": ("Ash", "flood")})
    model, get_scored_texts = make_spy_model(tmp_path)
    rejecting_model = RejectingClassifier(model, lambda text: text.contains("￼"))
    assert [
        report_new_messages(topic, classifier, extractor, table)
        for classifier in (make_failing_model(), rejecting_model, model, model)
    ] == [
        RunSummary(1, 4, classifier_failures=4),
        RunSummary(0, 0, classifier_failures=1, recovered=3),
        RunSummary(0, 0, extractor_failures=1, recovered=1),
        RunSummary(0, 0),
    ]
    assert (
        get_scored_texts().count("picnic") == get_scored_texts().count("flood ￼") == 1
    )
    assert_rows(
        table.read().select("ID", "PROCESSING_TIMESTAMP"),
        [("a", may_timestamp(1)), ("a", may_timestamp(1)), ("b", may_timestamp(2))],
    )


def test_live_tables_recover_from_classifier_failures(spark, odd_dir, tmp_path):
    topic = make_topic(spark, [("a", "flood", may_timestamp(1))] * 2)
    types = Inputs(spark, odd_dir).disaster_types()
    job = HourlyCounts(
        spark,
        str(tmp_path),
        make_failing_model(),
        make_recorded_extractor(spark, {"flood": ("Ash", "flood")}),
        types,
    )
    job.update(topic)
    assert replace(job, classifier=make_flood_model(spark)).update(topic).recovered == 2
    assert_rows(job.table.read(), [(may_timestamp(1), "flood", 2, 0.8176)])


@pytest.mark.parametrize("in_recovery", [False, True])
def test_catalog_table_appends_are_idempotent_after_partial_writes(
    spark, tmp_path, in_recovery
):
    fake_llm = FakeLLMService(tmp_path)
    table = CatalogTable(spark, f"interrupted_reports_{in_recovery}")
    report = ("a", "flood Ash", "flood", "Ash", 0.8176, may_timestamp(1))
    table.append(make_df(spark, schemas.REPORTS, [report] * 2))
    topic = make_topic(
        spark,
        [("a", "flood Ash", may_timestamp(1))] * 3
        + [(None, "flood Ash", may_timestamp(1))],
    )

    def run_stream(target, classifier):
        return report_new_messages(
            topic, classifier, fake_llm.service(), target, str(tmp_path / "progress")
        )

    if in_recovery:
        run_stream(table, make_failing_model())
    for _ in range(2):
        with pytest.raises(
            (StreamingQueryException, OSError), match="connection broke"
        ):
            run_stream(PartialWriteTarget(table), make_flood_model(spark))
    run_stream(table, make_flood_model(spark))
    assert run_stream(table, make_flood_model(spark)) == RunSummary(0, 0)
    assert_rows(table.read(), [report] * 5 + [(None, *report[1:])])
    assert len(fake_llm.texts()) == 4


def test_catalog_table_requires_progress_directory(spark):
    with pytest.raises(ValueError, match="progress"):
        report_new_messages(
            make_topic(spark, []),
            make_failing_model(),
            None,
            CatalogTable(spark, "unused"),
        )


def test_resumed_extraction_repeats_only_in_flight_batch(spark, tmp_path):
    fake_llm = FakeLLMService(tmp_path)
    failure_marker = tmp_path / "fuse"
    service = replace(
        fake_llm.service(),
        concurrency=1,
        tasks=1,
        rows_per_task=10,
        progress=str(tmp_path / "progress"),
    )
    transport = service.transport
    call_log_path = fake_llm.path

    def fail_after_call_limit(request):
        if len(call_log_path.read_text().splitlines()) >= 35:
            failure_marker.touch()
            raise MemoryError
        return transport(request)

    texts = [(f"flood {i // 2}",) for i in range(64)]
    with pytest.raises(PythonException, match="MemoryError"):
        replace(service, transport=fail_after_call_limit).extract(
            make_df(spark, "text string", texts[:60])
        )
    extracted = service.extract(make_df(spark, "text string", texts))
    assert_rows(extracted.select(F.concat_ws(" ", "disaster", "location")), texts)
    call_count = len(fake_llm.texts())
    assert failure_marker.exists() and 64 <= call_count < 64 + 20

    service.extract(make_df(spark, "text string", texts[:3]))
    assert len(fake_llm.texts()) == call_count + 3


def test_each_model_is_loaded_once_per_worker_and_cached_separately(spark, tmp_path):
    def make_model(logit):
        def load():
            with (tmp_path / "loads").open("a") as load_log:
                load_log.write(f"{logit} {os.getpid()}\n")
            return lambda texts: [[0, logit]] * len(texts)

        return BatchModel(load)

    cores, (positive_model, negative_model) = (
        spark.sparkContext.defaultParallelism,
        map(make_model, (1, -1)),
    )
    posts = spark.range(0, 6 * cores, 1, 6 * cores).select(F.lit("text").alias("text"))
    for classifier, prediction in (
        (positive_model, 1),
        (negative_model, 0),
        (positive_model, 1),
    ):
        assert {row.prediction for row in classify(posts, classifier).collect()} == {
            prediction
        }
    loads = (tmp_path / "loads").read_text().splitlines()
    assert len(loads) == len(set(loads)) < 9 * cores


def test_operators_that_may_materialize_input_reject_streams_at_any_size(
    spark, either_join
):
    stream = spark.readStream.format("rate").load().selectExpr("string(value) as text")
    with pytest.raises(ValueError, match="foreachBatch"):
        classify(stream, make_flood_model(spark))
    with pytest.raises(ValueError, match="foreachBatch"):
        LookupTable(make_df(spark, "text string", [("a",)]), "text").attach(stream)
