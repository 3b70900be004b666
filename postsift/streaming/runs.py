"""Run streaming queries with the ``availableNow`` trigger, and replay stored tables through them."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postsift.session import SHUFFLE_PARTITIONS_CONF, default_settings, get_task_count

log = logging.getLogger(__name__)

_STREAM_SETTINGS = {
    # Use RocksDB because the state has one entry per post and is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The run summary aggregates the progress updates of every micro-batch, so all must be retained.
    "spark.sql.streaming.numRecentProgressUpdates": "100000",
}


@dataclass(frozen=True)
class RunSummary:
    """Metrics for one streaming run. ``rows_read`` counts messages, pages or files, depending on the source.

    Report streams also count the posts each model failed on, and the posts recovered after a
    classifier failure in an earlier run.
    """

    batches: int
    rows_read: int
    classifier_failures: int = 0
    extractor_failures: int = 0
    recovered: int = 0


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> RunSummary:
    """Process all data that has arrived since the last run with this checkpoint, then stop."""
    with default_settings(
        spark, {**_STREAM_SETTINGS, SHUFFLE_PARTITIONS_CONF: str(get_task_count(spark))}
    ):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    batch_sizes = [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    log.info(
        "%s: read %d rows in %d batches",
        checkpoint_path,
        sum(batch_sizes),
        len(batch_sizes),
    )
    return RunSummary(len(batch_sizes), sum(batch_sizes))


def get_checkpoint_path(table_path: str) -> str:
    """Return the checkpoint location for the stream that writes to a table.

    Batch IDs are only meaningful for the checkpoint that assigned them, so the checkpoint is stored
    inside the table directory, hidden from readers, to keep the two together.
    """
    return f"{table_path}/_progress"


def replay(
    df: DataFrame,
    write_chunk: Callable[[DataFrame], object],
    run_job: Callable[[], RunSummary],
    deliveries: int = 2,
) -> list[RunSummary]:
    """Replay ``df`` through a streaming job in ``deliveries`` chunks, running the job after each.

    Rows are bucketed by a hash of all columns, so each is in exactly one chunk regardless of how the
    table is partitioned on each read. As a result, later chunks contain a lot of late data.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), deliveries)
    summaries = []
    for chunk_index in range(deliveries):
        write_chunk(df.filter(bucket == chunk_index))
        summaries.append(run_job())
    return summaries
