"""Append targets for jobs: file-based tables, catalog tables and connector-backed tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsift import schemas
from postsift.functions.times import utc_date
from postsift.operators.bags import find_missing_rows, repeat_rows
from postsift.session import (
    PARQUET_TIMESTAMP_SETTINGS,
    default_settings,
    get_task_count,
)
from postsift.sources.storage import (
    SUCCESS_MARKER_OPTIONS,
    ObservedMetrics,
    exists,
    glob_paths,
    materialize,
    empty_df,
)

REPORT_TIME_COLUMN = "PROCESSING_TIMESTAMP"
_FILE_FORMATS = ("parquet", "orc", "json", "csv")
_DAY_BATCH_PARTITION_COLUMNS = ("filed_under", "batch")
_NO_BATCH = -1
# Each date partition gets its own file anyway, so coalescing small ones into one task saves nothing.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"
}


class Table(Protocol):
    """Interface for a job's target table."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Return the table's current rows."""

    def append(self, rows: DataFrame) -> int:
        """Append rows without modifying existing ones and return the number appended."""


def append_and_count(
    rows: DataFrame, target_format: str, save_fn: Callable[[DataFrameWriter], None]
) -> int:
    """Append rows using ``save_fn`` and return the row count, evaluating the DataFrame only once."""
    metrics = ObservedMetrics(rows=F.count("*"))
    observed_df = metrics.over(rows)
    if target_format not in _FILE_FORMATS:
        # A connector may use its own execution path, which Spark cannot observe.
        observed_df = materialize(observed_df)
    save_fn(observed_df.write.format(target_format).mode("append"))
    return metrics["rows"]


@dataclass(frozen=True)
class FileTable:
    """A folder of Parquet files, read recursively. Reads return no rows until the first write."""

    spark: SparkSession
    path: str
    schema: str = schemas.REPORTS

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def append(self, rows: DataFrame) -> int:
        return append_and_count(rows, "parquet", lambda writer: writer.save(self.path))

    def append_batch(self, rows: DataFrame, batch: int) -> None:
        """Append a batch idempotently: writing the same batch ID again overwrites its rows."""
        _overwrite_partitions(
            rows.withColumn("batch", F.lit(batch)), self.path, "batch"
        )


@dataclass(frozen=True)
class DatePartitionedTable(FileTable):
    """A ``FileTable`` partitioned by the UTC date of ``time_column`` to allow partition pruning."""

    time_column: str = REPORT_TIME_COLUMN

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for ``days`` without listing or scanning any others."""
        days, folders = list(days), glob_paths(self.spark, self.path, "[^._]*")
        partition_values = [
            folder.rpartition("/")[2].partition("filed_under=")[2] for folder in folders
        ]
        if not all(partition_values):
            raise ValueError(f"{self.path} also holds rows that are not filed by day.")
        selected_paths = [
            folder
            for folder, value in zip(folders, partition_values)
            if value in map(date.isoformat, days)
        ]
        if not selected_paths:
            return empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(
            f"{self.schema}, filed_under date, batch bigint"
        ).option("basePath", self.path)
        return (
            reader.parquet(*selected_paths)
            .filter(F.col("filed_under").isin(days))
            .drop(*_DAY_BATCH_PARTITION_COLUMNS)
        )

    def append(self, rows: DataFrame) -> int:
        partitioned_df = self._filed(rows, _NO_BATCH)
        with default_settings(rows.sparkSession, _PARALLEL_WRITE_SETTINGS):
            return append_and_count(
                partitioned_df,
                "parquet",
                lambda writer: writer.partitionBy(*_DAY_BATCH_PARTITION_COLUMNS).save(
                    self.path
                ),
            )

    def append_batch(self, rows: DataFrame, batch: int) -> None:
        with default_settings(rows.sparkSession, _PARALLEL_WRITE_SETTINGS):
            _overwrite_partitions(
                self._filed(rows, batch), self.path, *_DAY_BATCH_PARTITION_COLUMNS
            )

    def _filed(self, rows: DataFrame, batch: int) -> DataFrame:
        output_df = rows.withColumns(
            {"filed_under": utc_date(F.col(self.time_column)), "batch": F.lit(batch)}
        )
        # Without rebalancing, every task would write a small file to every date partition.
        return output_df.hint("rebalance", "filed_under")


def append_idempotent(
    table: Table, reports: DataFrame, batch: int, state_path: str
) -> None:
    """Append a batch of reports to any table, so that a retry with the same batch ID adds only missing rows.

    Tables that cannot overwrite a batch are reconciled against it instead. Before the first attempt, the number
    of existing copies of each batch row is saved under ``state_path`` as a baseline. Only the batch's time range
    is scanned for this. Concurrent writers are not supported.
    """
    if isinstance(table, FileTable):
        table.append_batch(reports, batch)
        return
    spark = reports.sparkSession
    state_path = f"{state_path}/{batch}"
    existing_df = (
        table.read().filter(_time_range_filter(reports)).select(reports.columns)
    )
    if success_markers := glob_paths(spark, state_path, "*/_SUCCESS"):
        baseline_df = repeat_rows(
            spark.read.parquet(success_markers[0].removesuffix("/_SUCCESS")), "_earlier"
        )
        table.append(
            materialize(
                find_missing_rows(reports.unionByName(baseline_df), existing_df)
            )
        )
        return
    # Compare text only within the time range where both sides have reports with the same ID and timestamp.
    overlap_filter = (
        F.lit(False)
        if existing_df.isEmpty()
        else _time_range_filter(
            _held(reports.select("ID", REPORT_TIME_COLUMN), existing_df)
        )
    )
    baseline_counts = _held(
        reports.filter(overlap_filter), existing_df.filter(overlap_filter)
    )
    baseline_counts.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
        f"{state_path}/{len(glob_paths(spark, state_path, '*'))}"
    )
    table.append(reports)


def _time_range_filter(reports: DataFrame) -> Column:
    """Build a predicate for the reports' inclusive time range, also matching null timestamps if they have any."""
    timestamp = F.col(REPORT_TIME_COLUMN)
    *bounds, has_nulls = reports.agg(
        F.unix_micros(F.min(timestamp)),
        F.unix_micros(F.max(timestamp)),
        F.some(timestamp.isNull()),
    ).first()
    in_range = timestamp.between(
        *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
    )
    return (in_range | timestamp.isNull()) if has_nulls else in_range


def _held(rows: DataFrame, present: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` that also occur in ``present``, with their count there as ``_earlier``."""
    is_new = F.col("_is_new")
    existing_df = present.select(rows.columns).withColumn("_is_new", F.lit(False))
    combined_df = rows.withColumn("_is_new", F.lit(True)).unionByName(existing_df)
    counts = combined_df.groupBy(rows.columns).agg(
        F.when(F.bool_or(is_new), F.count_if(~is_new)).alias("_earlier")
    )
    return counts.filter("_earlier > 0")


@dataclass(frozen=True)
class DailySummary:
    """A Parquet table partitioned by ``day``, for summaries whose size is independent of daily row volume."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(StructType.fromDDL(self.schema).names)
        )

    def replace_days(self, summary: DataFrame) -> None:
        """Overwrite only the date partitions present in ``summary``, writing one file per partition."""
        _overwrite_partitions(
            summary.repartition(get_task_count(self.spark), "day"), self.path, "day"
        )


def _overwrite_partitions(rows: DataFrame, path: str, *partition_cols: str) -> None:
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_cols).parquet(path)


@dataclass(frozen=True)
class CatalogTable:
    """A named table in the session's catalog, created by the first append."""

    spark: SparkSession
    name: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str = schemas.REPORTS

    def read(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            return empty_df(self.spark, self.schema)
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> int:
        with default_settings(rows.sparkSession, PARQUET_TIMESTAMP_SETTINGS):
            return append_and_count(
                rows,
                self.format,
                lambda writer: writer.options(**self.options).saveAsTable(self.name),
            )


@dataclass(frozen=True)
class ConnectorTable:
    """A database or warehouse table accessed through JDBC or the vendor's Spark connector.

    ``options`` holds connector-specific settings, such as the URL and credentials. The table must already
    exist for jobs that read it before appending. JDBC reads use a single connection by default, so they
    are range-partitioned on ``split_column`` across ``readers`` tasks.
    """

    spark: SparkSession
    name: str
    format: str = "jdbc"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_column: str = REPORT_TIME_COLUMN
    readers: int = 16

    def read(self) -> DataFrame:
        return self._load({**self._splits(), **self._settings})

    def append(self, rows: DataFrame) -> int:
        return append_and_count(
            rows, self.format, lambda writer: writer.options(**self._settings).save()
        )

    def _splits(self) -> dict[str, str]:
        if self.format != "jdbc" or "partitioncolumn" in map(str.lower, self.options):
            return {}
        bounds_query = f"(SELECT MIN({self.split_column}) AS lowest, MAX({self.split_column}) AS highest FROM {self.name}) ends"
        bounds_df = self._load({**self.options, "dbtable": bounds_query})
        lower_bound, upper_bound = bounds_df.select(
            *(bounds_df[index].cast("string") for index in (0, 1))
        ).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": self.split_column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": str(self.readers),
        }

    def _load(self, options: Mapping[str, str]) -> DataFrame:
        return self.spark.read.format(self.format).options(**options).load()

    @property
    def _settings(self) -> dict[str, str]:
        return {**self.options, "dbtable": self.name}
