"""Raw crawler CSV files: one per feed and day, each with its own header."""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.times import DateRange
from postsift.functions.urls import percent_decode
from postsift.operators.csv_files import FILE_PREFIX, file_records, extract_post_fields
from postsift.session import default_settings, get_task_count
from postsift.sources.storage import (
    file_stream_options,
    glob_paths,
    make_folder,
    open_folder,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def small_file_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that tunes Spark for crawler files of a few kilobytes.

    By default Spark runs one listing task per path and packs only 32 files into each read task.
    """
    return default_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                get_task_count(spark)
            ),
            "spark.sql.files.openCostInBytes": "128k",
        },
    )


@dataclass(frozen=True)
class FeedFiles:
    """Feed files matching ``<folder>/<feed>/<prefix>YYYY-MM-DD.csv``. Files with other names are never opened.

    Spark treats folders whose names start with a dot or an underscore as hidden. Feeds
    with such names are skipped with a warning.
    """

    spark: SparkSession
    folder: str
    prefix: str = FILE_PREFIX

    def has_day(self, day: date) -> bool:
        """Return whether any feed has a file for ``day``, even an empty one."""
        return bool(self.files(DateRange.of(day)).inputFiles())

    def files(self, date_range: DateRange | None = None) -> DataFrame:
        """Return one row per non-empty file, with ``file_path`` (``<feed>/<filename>``) and ``content``."""
        self._warn_of_hidden_feeds()
        with small_file_settings(self.spark):
            return self._named(
                self.spark.read.format("binaryFile")
                .options(**self._options(date_range))
                .load(self.folder)
            )

    def records(self, date_range: DateRange | None = None) -> DataFrame:
        return file_records(self.files(date_range), self.prefix)

    def read(self, date_range: DateRange | None = None) -> DataFrame:
        """Read ``file_path``, ``run_date``, ``id`` and ``text`` for every record."""
        return extract_post_fields(self.records(date_range))

    def record_stream(self) -> DataFrame:
        """Stream records from new files, including late arrivals. Files must be written atomically."""
        self._warn_of_hidden_feeds()
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files = reader.options(
            **self._options(), **file_stream_options(self.spark)
        ).load(self.folder)
        return file_records(self._named(files), self.prefix)

    def unpack(self, files: DataFrame) -> None:
        """Extract archived ``file_path`` and ``content`` rows to files, writing from the executors.

        Task retries are idempotent: they write the same bytes to the same paths.
        """
        root_uri = make_folder(self.spark, self.folder)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system = open_folder(root_uri)
            for batch in batches:
                for file_path, content in zip(
                    batch["file_path"].to_pylist(), batch["content"]
                ):
                    relative_path = PurePosixPath(file_path)
                    if relative_path.is_absolute() or ".." in relative_path.parts:
                        raise ValueError(f"{file_path!r} would leave the folder.")
                    file_system.create_dir(str(relative_path.parent))
                    with file_system.open_output_stream(
                        file_path, compression=None
                    ) as stream:
                        stream.write(content.as_buffer())
                yield batch.select(["file_path"])

        written_paths_df = files.select("file_path", "content").mapInArrow(
            write_files, "file_path string"
        )
        written_paths_df.write.format("noop").mode("append").save()

    def _warn_of_hidden_feeds(self) -> None:
        if hidden_paths := glob_paths(
            self.spark, self.folder, f"[._]*/{self.prefix}????-??-??.csv"
        ):
            warnings.warn(
                f"Spark skips {len(hidden_paths)} files in hidden folders, such as {hidden_paths[0]}.",
                stacklevel=3,
            )

    def _options(self, date_range: DateRange | None = None) -> dict[str, str]:
        date_glob = (
            "{" + ",".join(day.isoformat() for day in date_range.dates()) + "}"
            if date_range
            else "????-??-??"
        )
        return {
            "recursiveFileLookup": "true",
            "pathGlobFilter": f"{self.prefix}{date_glob}.csv",
        }

    @staticmethod
    def _named(files: DataFrame) -> DataFrame:
        file_path = percent_decode(F.substring_index("_metadata.file_path", "/", -2))
        return files.select(
            file_path.alias("file_path"), F.col("content").cast("string")
        )
