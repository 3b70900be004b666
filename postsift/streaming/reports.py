"""Streaming jobs that append to a report table with exactly-once semantics.

Each job keeps a journal, so restarts do not duplicate reports and classifier failures do not lose them.
There is no watermark, so late data is never dropped. A ``FileTable`` stores the checkpoint in its own
directory by default; other tables require an explicit ``progress`` directory.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift import schemas
from postsift.functions.text import digest
from postsift.operators.classify import Classifier
from postsift.operators.markup import Layout
from postsift.operators.messages import decode_messages
from postsift.operators.pages import SEARCH_RESULTS_LAYOUT, extract_posts
from postsift.operators.reports import Extractor, to_reports
from postsift.sources.storage import file_stream_options
from postsift.sources.tables import FileTable, Table, append_idempotent
from postsift.sources.topics import Topic
from postsift.streaming.journal import ReportStream
from postsift.streaming.runs import RunSummary, get_checkpoint_path

PAGE_REPORTS_SCHEMA = f"page_id bigint, pos int, {schemas.REPORTS}"


def report_new_messages(
    topic: Topic,
    classifier: Classifier,
    extractor: Extractor,
    table: Table,
    progress: str | None = None,
) -> RunSummary:
    """Append reports for messages received since the last run, and retry previously unscored messages."""
    return _append_reports(
        decode_messages(topic.read_stream()), classifier, extractor, table, progress
    )


def report_distinct_posts(
    topic: Topic,
    classifier: Classifier,
    extractor: Extractor,
    table: Table,
    progress: str | None = None,
) -> RunSummary:
    """Append reports for new posts, deduplicating on ``(id, text)`` before either model runs.

    The stream keeps a 32-byte key per pair in state indefinitely, since a duplicate can arrive at any time.
    """
    posts = decode_messages(topic.read_stream()).withColumn(
        "post_key", digest(F.to_json(F.struct("id", "text")))
    )
    deduplicated_df = posts.filter(
        _is_first_local_occurrence(F.col("post_key"))
    ).dropDuplicates(["post_key"])
    return _append_reports(deduplicated_df, classifier, extractor, table, progress)


def report_new_pages(
    pages_dir: str,
    classifier: Classifier,
    extractor: Extractor,
    table: Table,
    layout: Layout = SEARCH_RESULTS_LAYOUT,
    progress: str | None = None,
) -> RunSummary:
    """Append reports for the posts on new pages in a Parquet directory to a ``PAGE_REPORTS_SCHEMA`` table."""
    reader = table.spark.readStream.schema(schemas.SEARCH_PAGES).options(
        **file_stream_options(table.spark)
    )
    posts = extract_posts(reader.parquet(pages_dir).drop("url"), layout)
    project = partial(to_reports, time_column="fetched_at", keep=["page_id", "pos"])
    return _append_reports(posts, classifier, extractor, table, progress, project)


def _append_reports(
    posts: DataFrame,
    classifier: Classifier,
    extractor: Extractor,
    table: Table,
    progress: str | None,
    project: Callable[[DataFrame], DataFrame] = to_reports,
) -> RunSummary:
    if progress is None and not isinstance(table, FileTable):
        raise ValueError(
            "Name a folder in which the stream into this table can keep its progress."
        )
    checkpoint_path = progress or get_checkpoint_path(table.path)

    def write_batch(positives: DataFrame, batch_id: int) -> None:
        append_idempotent(
            table, project(positives), batch_id, f"{checkpoint_path}/held-before"
        )

    return ReportStream(
        posts.sparkSession, checkpoint_path, classifier, extractor, write_batch
    ).run(posts)


def _is_first_local_occurrence(key: Column) -> Column:
    """Flag the first occurrence of each key within an Arrow batch.

    Streaming ``dropDuplicates`` does no map-side deduplication, so without this filter every copy of
    a heavily duplicated post would be shuffled to the same task.
    """

    @F.arrow_udf("boolean")
    def first_in_batch(keys: pa.Array) -> pa.Array:
        _, first_indices = np.unique(
            keys.dictionary_encode().indices.to_numpy(), return_index=True
        )
        is_first = np.zeros(len(keys), dtype=bool)
        is_first[first_indices] = True
        return pa.array(is_first)

    return first_in_batch.asNondeterministic()(key)
