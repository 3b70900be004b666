"""Tests that streaming into a catalog table compares only rows that could differ. All posts are synthetic."""

import pyarrow.parquet as pq
import pytest

from postsift import schemas
from postsift.plans import streams
from postsift.session import PARQUET_TIMESTAMP_SETTINGS
from postsift.sources import tables
from postsift.sources.storage import stage
from postsift.sources.tables import REPORT_TIME_COLUMN, CatalogTable, append_idempotent
from tests.helpers import (
    PartialWriteTarget,
    assert_rows,
    may_timestamp,
    make_df,
    make_message_rows,
    get_query_plan,
    write_tables,
)

TEXT_WITH_IMAGE_PLACEHOLDER = "flood \N{OBJECT REPLACEMENT CHARACTER}"


def make_report_row(post_id, text, timestamp):
    return (post_id, text, "None", "None", 0.8176, timestamp)


def create_table(spark, base_dir, posts):
    table = CatalogTable(
        spark, base_dir.name, options={"path": str(base_dir / "reports")}
    )
    table.append(
        make_df(
            spark, schemas.REPORTS, [make_report_row(*post) for post in posts]
        ).coalesce(1)
    )
    return table


def run_recovery(spark, base_dir, history, posts):
    data = {
        "report_history": [make_report_row(*post) for post in history],
        "topic_messages": make_message_rows(posts),
        "model_vocab": [("flood", 2.0, 2.0, [0.0])],
    }
    return streams.stream_recover_reports(spark, write_tables(base_dir, data))


@pytest.fixture
def default_timestamps(spark):
    [(name, value)] = PARQUET_TIMESTAMP_SETTINGS.items()
    spark.conf.unset(name)
    yield
    spark.conf.set(name, value)


def test_recovery_stages_only_outage_reports_and_flags_edge_cases_correctly(
    spark, tmp_path, monkeypatch
):
    staged = []
    monkeypatch.setattr(
        streams, "stage", lambda df: staged.append(stage(df)) or staged[-1]
    )
    on_time = [("a", "flood", may_timestamp(2))] * 2
    delayed = [
        (None, TEXT_WITH_IMAGE_PLACEHOLDER, may_timestamp(2)),
        ("b", "flood", may_timestamp(3)),
        ("b", "flood", may_timestamp(3)),
    ]
    unreported = [
        ("c", "picnic", may_timestamp(3)),
        ("d", None, may_timestamp(3)),
        ("e", "", may_timestamp(2)),
        ("f", "flood", None),
    ]
    history = [
        ("g", TEXT_WITH_IMAGE_PLACEHOLDER, may_timestamp(1)),
        ("h", None, may_timestamp(2)),
        ("i", TEXT_WITH_IMAGE_PLACEHOLDER, None),
        on_time[0],
        *delayed[:2],
    ]
    assert_rows(
        run_recovery(spark, tmp_path, history, on_time + delayed + unreported),
        [(*make_report_row(*post), False) for post in history + on_time]
        + [(*make_report_row(*post), True) for post in delayed],
    )
    assert_rows(staged[0], [make_report_row(*post) for post in delayed[:2]])


def test_empty_topic_leaves_history_unchanged(spark, tmp_path):
    history = [("a", TEXT_WITH_IMAGE_PLACEHOLDER, may_timestamp(1))] * 2 + [
        (None, None, None)
    ]
    assert_rows(
        run_recovery(spark, tmp_path, history, []),
        [(*make_report_row(*post), False) for post in history],
    )


@pytest.mark.parametrize("stored_on", [1, 3])
def test_append_skips_text_comparison_for_new_messages(
    spark, tmp_path, monkeypatch, stored_on
):
    comparisons, original_held = [], tables._held
    monkeypatch.setattr(
        tables,
        "_held",
        lambda *args: comparisons.append(original_held(*args)) or comparisons[-1],
    )
    existing = [("a", "flood", may_timestamp(stored_on))]
    batch = [("a", "flood", may_timestamp(2)), ("b", "flood", may_timestamp(4))]
    table = create_table(spark, tmp_path, existing)
    append_idempotent(
        table,
        make_df(spark, schemas.REPORTS, [make_report_row(*post) for post in batch]),
        0,
        str(tmp_path / "notes"),
    )
    assert [df.columns for df in comparisons if "Exchange" in get_query_plan(df)] == (
        [["ID", REPORT_TIME_COLUMN, "_earlier"]] if stored_on == 3 else []
    )
    assert_rows(table.read(), [make_report_row(*post) for post in existing + batch])


@pytest.mark.parametrize(
    "shared",
    [
        [],
        [(None, None, None)],
        [(None, "flood", may_timestamp(2)), ("b", None, may_timestamp(3))],
    ],
)
def test_retry_completes_partial_batch_regardless_of_existing_rows(
    spark, tmp_path, shared
):
    existing = shared * 2 + [("x", "flood", may_timestamp(2)), ("y", "flood", None)]
    batch = shared * 3 + [
        ("a", "flood", may_timestamp(1)),
        ("c", "flood", may_timestamp(4)),
    ]
    table = create_table(spark, tmp_path, existing)
    state_dir = str(tmp_path / "notes")
    reports = make_df(
        spark, schemas.REPORTS, [make_report_row(*post) for post in batch]
    )
    with pytest.raises(OSError, match="connection broke"):
        append_idempotent(PartialWriteTarget(table), reports, 0, state_dir)
    for _ in range(2):
        append_idempotent(table, reports, 0, state_dir)
    assert_rows(table.read(), [make_report_row(*post) for post in existing + batch])


def test_catalog_table_writes_parquet_timestamp_statistics_with_default_config(
    spark, tmp_path, default_timestamps
):
    create_table(
        spark,
        tmp_path,
        [("a", "flood", may_timestamp(1)), ("b", "flood", may_timestamp(2))],
    )
    [file] = tmp_path.glob("reports/*.parquet")
    timestamp_stats = (
        pq.read_metadata(file)
        .row_group(0)
        .column(schemas.REPORT_COLUMNS.index(REPORT_TIME_COLUMN))
        .statistics
    )
    assert (timestamp_stats.min, timestamp_stats.max) == (
        may_timestamp(1),
        may_timestamp(2),
    )
