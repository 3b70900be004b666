"""Extractor that calls a live LLM service."""

from __future__ import annotations

import http.client
import logging
import math
import socket
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, suppress
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators.bags import find_missing_rows, count_missing_rows
from postsift.operators.replies import RequestSettings, parse_replies, render_request
from postsift.session import get_task_count
from postsift.sources.storage import (
    SUCCESS_MARKER_OPTIONS,
    ObservedMetrics,
    exists,
    glob_paths,
    make_folder,
    new_folder_path,
    scratch_folder,
    stage,
)
from postsift.sources.tables import Table

# Each executor calls the service on its own host, so capacity scales with the cluster.
DEFAULT_URL = "http://localhost:11434/api/generate"
TIMEOUT_SECONDS = 120

Transport = Callable[[str], tuple[int, str]]
_CALL_RESULT_TYPE = pa.struct(
    {
        "requested_micros": pa.int64(),
        "status": pa.int32(),
        "latency_ms": pa.int32(),
        "body": pa.string(),
    }
)
_FINISHED_MARKER = "_FINISHED"
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_IDS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class HttpTransport:
    """Sends a JSON POST request without retries and returns the response status and body.

    ``timeout`` is a deadline for the whole call and applies even if the service keeps streaming bytes slowly.
    """

    url: str = DEFAULT_URL
    timeout: float = TIMEOUT_SECONDS

    def __post_init__(self) -> None:
        if urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError(f"Not an HTTP address: {self.url}")

    def __call__(self, request: str) -> tuple[int, str]:
        parsed_url = urlsplit(self.url)
        target = parsed_url._replace(scheme="", netloc="", fragment="").geturl()
        connection_type = (
            http.client.HTTPSConnection
            if parsed_url.scheme == "https"
            else http.client.HTTPConnection
        )
        deadline = time.monotonic() + self.timeout
        with closing(
            connection_type(parsed_url.netloc, timeout=self.timeout)
        ) as connection:
            connection.connect()
            deadline_timer = threading.Timer(
                deadline - time.monotonic(), _shutdown_socket, [connection.sock]
            )
            deadline_timer.start()
            try:
                connection.request(
                    "POST",
                    target,
                    request.encode(),
                    {"Content-Type": "application/json"},
                )
                response = connection.getresponse()
                body = response.read()
            finally:
                deadline_timer.cancel()
        if time.monotonic() >= deadline:
            raise TimeoutError(f"No complete answer within {self.timeout} seconds.")
        return response.status, body.decode(errors="replace")


def _shutdown_socket(line: socket.socket) -> None:
    with suppress(OSError):
        line.shutdown(socket.SHUT_RDWR)


def _send_request(transport: Transport, request: str | None) -> dict | None:
    if request is None:
        return None
    result = {"requested_micros": time.time_ns() // 1000}
    start = time.monotonic()
    try:
        result["status"], result["body"] = transport(request)
    except MemoryError:
        raise
    except Exception as error:
        logging.getLogger(__name__).info("The service gave no answer: %r", error)
        if not isinstance(error, TimeoutError):
            return result
    return {**result, "latency_ms": int((time.monotonic() - start) * 1000)}


@dataclass(frozen=True)
class LiveService:
    """Sends one request per row through ``transport``. Calls that raise are not retried.

    Each task makes ``concurrency`` calls at a time; set ``tasks`` to limit the load on a service shared
    by the whole cluster. If ``call_log`` is set, every call is appended to that table with the
    ``schemas.REPLIES`` schema, for jobs that monitor the service or replay its responses.

    ``extract`` makes the calls eagerly, in batches of about ``rows_per_task`` rows per task, and
    checkpoints each completed batch. A task retry therefore repeats only that many calls, and later
    actions repeat none. With a ``progress`` checkpoint folder, an interrupted job repeats only the
    in-flight batch, even if its input has grown since. Each job needs its own checkpoint folder.
    For streaming, use ``foreachBatch``.
    """

    transport: Transport = HttpTransport()
    settings: RequestSettings = RequestSettings()
    concurrency: int = 4
    tasks: int | None = None
    call_log: Table | None = None
    rows_per_task: int = 2000
    progress: str | None = None

    def extract(self, posts: DataFrame, with_faults: bool = False) -> DataFrame:
        spark = posts.sparkSession
        num_tasks = self.tasks or get_task_count(posts.sparkSession)
        run_folder, pending_df = self._resume(posts)
        for batch_df in _split_into_batches(pending_df, num_tasks * self.rows_per_task):
            path = f"{run_folder}/{uuid.uuid4().hex}"
            batch_df.repartition(num_tasks).withColumn(
                "_call", self._calls()
            ).write.options(**SUCCESS_MARKER_OPTIONS).parquet(path)
            if self.call_log:
                self._record(
                    spark.read.parquet(path)
                    .filter(F.col("text").isNotNull())
                    .coalesce(num_tasks),
                    num_tasks,
                )
        make_folder(spark, f"{run_folder}/{_FINISHED_MARKER}")
        responses_df = spark.read.parquet(
            *_list_completed_batches(spark, run_folder)
        ).select(*posts.columns, "_call")
        return parse_replies(
            responses_df, "_call.status", "_call.body", with_faults
        ).drop("_call")

    def _resume(self, posts: DataFrame) -> tuple[str, DataFrame]:
        """Return the checkpoint folder for this run and the rows still to be processed.

        The latest run is resumed if it is unfinished and its processed rows are a subset of ``posts``.
        """
        spark = posts.sparkSession
        checkpoint_root = self.progress or new_folder_path(spark, "calls")
        run_folders = glob_paths(spark, checkpoint_root, "[0-9]*")
        if (
            run_folders
            and not exists(spark, f"{run_folders[-1]}/{_FINISHED_MARKER}")
            and (batch_paths := _list_completed_batches(spark, run_folders[-1]))
        ):
            posts = stage(posts)
            processed_df = spark.read.parquet(*batch_paths).drop("_call")
            if (
                set(processed_df.columns) == set(posts.columns)
                and count_missing_rows(processed_df, posts).isEmpty()
            ):
                return run_folders[-1], find_missing_rows(posts, processed_df)
        return f"{checkpoint_root}/{len(run_folders):010d}", posts

    def _calls(self) -> Column:
        send = partial(_send_request, self.transport)
        concurrency = self.concurrency

        @F.arrow_udf(
            "struct<requested_micros: bigint, status: int, latency_ms: int, body: string>"
        )
        def call_service(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with ThreadPoolExecutor(concurrency) as pool:
                for requests in batches:
                    yield pa.array(
                        list(pool.map(send, requests.to_pylist())), _CALL_RESULT_TYPE
                    )

        text = F.col("text")
        return call_service.asNondeterministic()(
            F.when(text.isNotNull(), render_request(text, self.settings))
        )

    def _record(self, responses_df: DataFrame, num_tasks: int) -> None:
        """Append the calls to the call log. New IDs are interleaved across tasks to avoid a global sort."""
        last_id = self.call_log.read().agg(F.max("reply_id")).first()[0] or 0
        row_in_task = F.monotonically_increasing_id() % _ROW_IDS_PER_TASK
        self.call_log.append(
            responses_df.select(
                (last_id + 1 + row_in_task * num_tasks + F.spark_partition_id()).alias(
                    "reply_id"
                ),
                F.col("text").alias("sentence"),
                F.timestamp_micros("_call.requested_micros").alias("requested_at"),
                "_call.status",
                "_call.latency_ms",
                "_call.body",
            )
        )


def _list_completed_batches(spark: SparkSession, folder: str) -> list[str]:
    return [
        marker_path.removesuffix("/_SUCCESS")
        for marker_path in glob_paths(spark, folder, "*/_SUCCESS")
    ]


def _split_into_batches(df: DataFrame, rows_per_batch: int) -> Iterator[DataFrame]:
    """Materialize ``df`` once and yield independently readable batches of about ``rows_per_batch`` rows."""
    spark = df.sparkSession
    metrics = ObservedMetrics(rows=F.count("*"))
    df = stage(metrics.over(df))
    num_batches = math.ceil(metrics["rows"] / rows_per_batch)
    if num_batches <= 1:
        yield df
        return
    folder = scratch_folder(spark, "waves")
    batch_id = F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), num_batches
    )
    batched_df = df.withColumn("wave_number", batch_id).hint("rebalance", "wave_number")
    batched_df.write.partitionBy("wave_number").parquet(folder)
    yield from (
        spark.read.schema(df.schema).parquet(path)
        for path in glob_paths(spark, folder, "wave_number=*")
    )
