"""Tests that jobs clean up only their own intermediate results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from postsift import schemas
from postsift.jobs.report import append_new_reports, append_reports
from postsift.sources import storage
from postsift.sources.storage import ScratchScope, new_folder_path, stage
from postsift.sources.tables import FileTable
from postsift.sources.topics import FileTopic
from postsift.streaming.reports import report_new_messages
from tests.helpers import (
    may_timestamp,
    make_flood_model,
    make_df,
    make_message_rows,
    make_recorded_extractor,
)


@pytest.fixture
def staged(tmp_path, monkeypatch):
    """Isolate the shared folder for this test and return a function that counts its staged results."""
    monkeypatch.setattr(
        storage, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    return lambda: len(list(tmp_path.glob("shared/stage-*")))


def test_scope_deletes_only_its_own_staged_results(spark, staged):
    preexisting_df = stage(spark.range(1))
    with ScratchScope(spark), ThreadPoolExecutor(1) as pool:
        stage(spark.range(2))
        other_thread_df = pool.submit(stage, spark.range(3)).result()
        output_path = new_folder_path(spark, "output")
        spark.range(4).write.parquet(output_path)
        assert staged() == 3
    assert staged() == 2
    assert [
        df.count()
        for df in (preexisting_df, other_thread_df, spark.read.parquet(output_path))
    ] == [1, 3, 4]


def test_scope_cleans_up_on_exception(spark, staged):
    with pytest.raises(KeyError), ScratchScope(spark):
        stage(spark.range(1))
        raise KeyError
    assert staged() == 0


def test_retained_result_transfers_to_outer_scope(spark, staged):
    with ScratchScope(spark):
        with ScratchScope(spark) as inner_scope:
            df = spark.range(1)
            for _ in range(2):
                df = stage(df.union(stage(df)))
                inner_scope.keep_only_latest()
                assert staged() == 1
        assert df.count() == 4
    assert staged() == 0


@pytest.mark.parametrize(
    "job", [append_reports, append_new_reports, report_new_messages]
)
def test_report_jobs_clean_up_staged_posts(spark, tmp_path, staged, no_broadcasts, job):
    # The post is synthetic test data.
    messages_df = make_df(
        spark, schemas.MESSAGES, make_message_rows([("a", "flood", may_timestamp(1))])
    )
    FileTable(spark, str(tmp_path / "log")).append(messages_df)
    table = FileTable(spark, str(tmp_path / "reports"))
    extra_args = (
        [FileTable(spark, str(tmp_path / "without-id"))]
        if job is append_new_reports
        else []
    )
    job(
        FileTopic(spark, str(tmp_path / "log")),
        make_flood_model(spark),
        make_recorded_extractor(spark, {}),
        table,
        *extra_args
    )
    assert (table.read().count(), staged()) == (1, 0)
