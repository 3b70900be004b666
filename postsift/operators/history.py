"""Post and message log history: text versions, duplicates, offset gaps and distinct counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.text import null_if_empty, is_non_empty
from postsift.functions.times import utc_date
from postsift.session import get_task_count
from postsift.sources.storage import materialize

OFFSETS_PER_BLOCK = 100_000
# 2**14 registers: at most 16 KB per day, and a standard error of 0.8 percent.
SKETCH_PRECISION = 14
WEEK_DAYS = 7

# Text is the final tiebreaker, for logs whose messages have no partition or offset.
_MESSAGE_ORDER = ("msg_timestamp", "msg_partition", "msg_offset", "text")
_RUNS_SCHEMA = (
    "id string, text string, valid_from timestamp, valid_to timestamp, "
    "messages bigint, chunk bigint, run bigint, is_cut boolean"
)


def build_text_versions(posts: DataFrame, chunks: int | None = None) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a post's consecutive messages with equal text.

    Messages can be heavily skewed toward one post, so this avoids a window over all of a post's
    messages. They are shuffled once into ``chunks`` evenly sized ranges, and runs are detected per
    chunk. Only a chunk's first and last posts can cross a chunk boundary, and only through their first
    and last runs. These boundary runs are merged, while interior runs only need renumbering.
    """
    chunks = chunks or get_task_count(posts.sparkSession)
    runs = materialize(
        _find_runs_within_chunks(posts.filter(is_non_empty(F.col("id"))), chunks)
    )
    run = F.col("run")
    is_edge = (run == 1) | F.col("valid_to").isNull()
    complete_runs = runs.filter(~F.col("is_cut")).withColumn("version_no", run)
    runs = runs.filter("is_cut")

    edge_runs = _number_edge_runs(runs.filter(is_edge))
    is_closed = F.bool_and(F.col("valid_to").isNotNull())
    merged_runs = edge_runs.groupBy("id", "version_no", "text").agg(
        F.min("valid_from").alias("valid_from"),
        F.when(is_closed, F.max("valid_to")).alias("valid_to"),
        F.sum("messages").alias("messages"),
    )
    offsets = edge_runs.filter(run > 2).select(
        "id", "chunk", (F.col("version_no") - run).alias("offset")
    )
    interior_runs = (
        runs.filter(~is_edge)
        .join(offsets, ["id", "chunk"])
        .withColumn("version_no", F.col("offset") + run)
    )
    versions = merged_runs.union(interior_runs.select(merged_runs.columns)).union(
        complete_runs.select(merged_runs.columns)
    )
    return versions.withColumn("version_no", F.col("version_no").cast("int"))


def _number_edge_runs(edges: DataFrame) -> DataFrame:
    """Assign ``version_no`` to chunk boundary runs and fill a null ``valid_to`` from the next run."""
    run_window = Window.partitionBy("id").orderBy("chunk", "run")
    # A chunk's first run continues the previous version if the text is unchanged. Its last run is
    # ``run - 1`` versions after the first.
    text_changed = ~F.col("text").eqNullSafe(F.lag("text").over(run_window))
    version_increment = F.when(F.col("run") == 1, text_changed.cast("int")).otherwise(
        F.col("run") - 1
    )
    valid_to = F.coalesce("valid_to", F.lead("valid_from").over(run_window))
    with_increments = edges.withColumns(
        {"advance": version_increment, "valid_to": valid_to}
    )
    return with_increments.withColumn("version_no", F.sum("advance").over(run_window))


def _find_runs_within_chunks(posts: DataFrame, chunks: int) -> DataFrame:
    """Find runs of equal text per post and chunk, numbered from 1. The last has a null ``valid_to``.

    Each Arrow batch is treated as a chunk, which avoids the second shuffle that a window would need.
    """

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
            yield _build_runs_batch(batch, chunk)

    sorted_posts = posts.repartitionByRange(
        chunks, "id", *_MESSAGE_ORDER
    ).sortWithinPartitions("id", *_MESSAGE_ORDER)
    return sorted_posts.select("id", "text", "msg_timestamp").mapInArrow(
        find_runs, _RUNS_SCHEMA
    )


def _build_runs_batch(messages: pa.RecordBatch, chunk: int) -> pa.RecordBatch:
    def detect_changes(name: str) -> np.ndarray:
        return np.append(
            True,
            pc.not_equal(messages[name][1:], messages[name][:-1]).to_numpy(
                zero_copy_only=False
            ),
        )

    is_new_post = detect_changes("id")
    run_starts = np.flatnonzero(is_new_post | detect_changes("text"))
    runs = messages.take(run_starts)
    is_first_run = is_new_post[run_starts]
    run_index = np.arange(len(run_starts))
    post_index = np.cumsum(is_first_run) - 1
    return pa.record_batch(
        {
            "id": runs["id"],
            "text": runs["text"],
            "valid_from": runs["msg_timestamp"],
            "valid_to": runs["msg_timestamp"].take(
                pa.array(run_index + 1, mask=np.append(is_first_run[1:], True))
            ),
            "messages": np.diff(run_starts, append=len(messages)),
            "chunk": np.full(len(run_starts), chunk),
            "run": run_index - np.flatnonzero(is_first_run)[post_index] + 1,
            "is_cut": (post_index == 0) | (post_index == post_index[-1]),
        }
    )


def audit_offsets(log: DataFrame, block_size: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Count missing offsets and late messages per topic and partition.

    A message is late if one at a lower offset has a later timestamp. Partitions are split into blocks
    of ``block_size`` offsets, so even the largest is spread over many tasks. One extra row per block
    carries over the maximum offset and timestamp of the preceding blocks. Messages without an offset,
    as in a file-based log, cannot be audited and are reported in a separate row with only a count.
    """
    keys = ["topic", "msg_partition"]
    offset = F.col("msg_offset")
    micros = F.col("micros")
    messages = log.filter(offset.isNotNull()).select(
        *keys,
        (offset - F.pmod(offset, block_size)).alias("block"),
        offset,
        F.unix_micros("msg_timestamp").alias("micros"),
        F.lit(True).alias("is_message"),
    )
    block_window = Window.partitionBy(*keys).orderBy("block")
    carryover_rows = (
        messages.groupBy(*keys, "block")
        .agg(F.max(offset).alias("msg_offset"), F.max(micros).alias("micros"))
        .withColumns(
            {
                "micros": F.max(micros).over(block_window),
                "block": F.lead("block").over(block_window),
            }
        )
        .dropna(subset="block")
        .withColumn("is_message", F.lit(False))
    )
    offset_window = Window.partitionBy(*keys, "block").orderBy(offset)
    delta = offset - F.lag(offset).over(offset_window)
    null_offset_counts = (
        log.filter(offset.isNull()).groupBy(*keys).agg(F.count("*").alias("messages"))
    )
    return (
        messages.unionByName(carryover_rows)
        .withColumns(
            {
                "skipped": F.greatest(delta - 1, F.lit(0)),
                "lateness": F.max(micros).over(offset_window) - micros,
            }
        )
        .filter("is_message")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("messages"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.sum("skipped").alias("missing_offsets"),
            F.count_if(F.col("skipped") > 0).alias("gaps"),
            F.count_if(F.col("lateness") > 0).alias("late_messages"),
            F.expr("max(lateness) div 1000").alias("max_lateness_ms"),
        )
        .unionByName(null_offset_counts, allowMissingColumns=True)
    )


def count_new_and_repeated_posts(posts: DataFrame) -> DataFrame:
    """Count rows without an id, new posts, returning posts and same-day duplicates per crawl day."""
    has_id = F.col("id").isNotNull()
    row_count = F.col("count")
    is_first_day = F.col("run_date") == F.col("first_day")
    # Aggregating first leaves at most one row per post and day, which bounds the window partition size.
    return (
        posts.groupBy(null_if_empty(F.col("id")).alias("id"), "run_date")
        .count()
        .withColumn("first_day", F.min("run_date").over(Window.partitionBy("id")))
        .groupBy("run_date")
        .agg(
            F.sum(row_count).alias("records"),
            F.sum(F.when(has_id, 0).otherwise(row_count)).alias("without_id"),
            F.count_if(has_id & is_first_day).alias("new_posts"),
            F.count_if(has_id & ~is_first_day).alias("returning_posts"),
            F.sum(F.when(has_id, row_count - 1).otherwise(0)).alias("repeats"),
        )
    )


def build_daily_id_sketches(posts: DataFrame) -> DataFrame:
    """Count messages with an id and build a HyperLogLog sketch of those ids per UTC day."""
    return (
        posts.filter(is_non_empty(F.col("id")))
        .groupBy(utc_date(F.col("msg_timestamp")).alias("day"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg("id", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_posts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct posts per day and per trailing week using only the daily sketches."""
    is_same_day = F.col("age") == 0
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(WEEK_DAYS - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("messages"))).alias("messages"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "posts_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("posts_week"),
        )
        .dropna(subset="messages")
    )
