"""File system helpers and storage for intermediate results in a folder shared by all executors.

Results stored there survive executor loss. Jobs clean up their own intermediate results, but files
backing a DataFrame returned to the caller must remain, so configure a retention policy on the folder.
"""

from __future__ import annotations

import logging
import math
import re
import tempfile
import threading
import uuid
from typing import Any

from py4j.protocol import Py4JError
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from postsift.session import is_local, get_task_count

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_BATCH_BYTES_CONF = "spark.postsift.maxBatchBytes"
# Makes the writer create a _SUCCESS marker once the output is committed.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Spark's minimum split size is MIN_SPLIT_BYTES, and it never splits a Parquet row group.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_BYTES_PER_TASK = 128 * 1024
# Maps each thread ID to the folders registered in its innermost active ``ScratchScope``.
_scratch_folders: dict[int, list[str]] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="postsift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a path from ``new_folder_path``, registered for cleanup by the enclosing ``ScratchScope``, if any."""
    folder = new_folder_path(spark, label)
    _scratch_folders.get(threading.get_ident(), []).append(folder)
    return folder


class ScratchScope:
    """Context manager that deletes the intermediate results created in its scope on exit, even after an error.

    Only folders registered by ``stage`` and ``scratch_folder`` on the current thread are deleted.
    DataFrames backed by those folders cannot be used after the scope exits. Scopes may be nested.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []
        self._kept: list[str] = []

    def __enter__(self) -> ScratchScope:
        self._outer = _scratch_folders.get(threading.get_ident())
        _scratch_folders[threading.get_ident()] = self._made
        return self

    def __exit__(self, *error: object) -> None:
        del _scratch_folders[threading.get_ident()]
        if self._outer is not None:
            self._outer.extend(self._kept)
            _scratch_folders[threading.get_ident()] = self._outer
        self._delete(self._made)

    def keep_only_latest(self) -> None:
        """Delete all results except the latest, which outlives the scope unless a later call replaces it."""
        folders = self._kept + self._made
        self._made.clear()
        self._kept = folders[-1:]
        self._delete(folders[:-1])

    def _delete(self, folders: list[str]) -> None:
        """Delete folders on a best-effort basis, so a cleanup error does not fail and rerun a completed job."""
        for folder in folders:
            try:
                path, file_system = _get_hadoop_path_and_fs(self._spark, folder)
                file_system.delete(path, True)
            except Py4JError:
                logging.getLogger(__name__).warning(
                    "Could not delete %s.", folder, exc_info=True
                )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame so downstream steps can reuse it without recomputation."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet, enabling column pruning and accurate size statistics."""
    folder = scratch_folder(rows.sparkSession, "stage")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch, which lets a backlog be committed incrementally."""
    return int(
        spark.conf.get(
            MAX_BATCH_BYTES_CONF, str(ROW_GROUP_BYTES * get_task_count(spark))
        )
    )


def file_stream_options(spark: SparkSession) -> dict[str, str]:
    # By default a file stream ignores files modified more than a week before the newest one.
    return {
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": str(get_max_batch_bytes(spark)),
    }


def require_batch_df(rows: DataFrame) -> None:
    """Reject streaming DataFrames, so steps that may materialize their input behave the same at any size."""
    if rows.isStreaming:
        raise ValueError(
            "This step takes a batch. In a stream, call it inside foreachBatch."
        )


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer detect the empty relation and prune it."""
    return spark.createDataFrame([], schema).limit(0)


class ObservedMetrics:
    """Aggregate metrics collected during an existing action, without an extra pass over the data.

    Attach it after the last shuffle, where each row is counted once regardless of retries.
    """

    def __init__(self, **aggregates: Column):
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._observation = Observation()

    def over(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self._observation, *self._aggregates)

    def __getitem__(self, name: str) -> Any:
        return self._observation.get[name]


def repartition_small_scan(
    df: DataFrame, location: str, bytes_per_core: int = MIN_SPLIT_BYTES // 2
) -> DataFrame:
    """Repartition a scan of ``location`` if it has too few files and bytes to use all cores.

    Spark sizes splits by bytes, not by per-row cost. Large tables are returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    path, file_system = _get_hadoop_path_and_fs(df.sparkSession, location)
    file_statuses = file_system.listFiles(path, True)
    num_files = 0
    total_bytes = 0
    while file_statuses.hasNext():
        num_files = num_files + 1
        total_bytes = total_bytes + file_statuses.next().getLen()
        if num_files >= num_cores or total_bytes >= num_cores * bytes_per_core:
            return df
    num_partitions = min(num_cores, math.ceil(total_bytes / _MIN_BYTES_PER_TASK))
    return df.repartition(num_partitions) if num_partitions > num_files else df


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob, on any Hadoop file system."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    path, file_system = _get_hadoop_path_and_fs(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def exists(spark: SparkSession, location: str) -> bool:
    path, file_system = _get_hadoop_path_and_fs(spark, location)
    return file_system.exists(path)


def require_existing_path(spark: SparkSession, location: str) -> str:
    """Return ``location``, or raise if it is missing so a mistyped path is not treated as empty input."""
    if not exists(spark, location):
        raise FileNotFoundError(location)
    return location


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, which resolves identically on every node."""
    path, file_system = _get_hadoop_path_and_fs(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def make_folder(spark: SparkSession, location: str) -> str:
    """Create the folder if it does not exist and return its fully qualified URI."""
    path, file_system = _get_hadoop_path_and_fs(spark, location)
    file_system.mkdirs(path)
    return qualify_uri(spark, location)


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or URI to a PyArrow file system and path, for use on executors."""
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", location))


def open_folder(location: str) -> FileSystem:
    """Return a PyArrow file system rooted at an absolute path or URI, for use on executors."""
    file_system, path = resolve_file_system(location)
    return SubTreeFileSystem(path, file_system)


def _get_hadoop_path_and_fs(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
