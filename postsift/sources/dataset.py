"""A folder of named Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift import schemas
from postsift.functions.times import DateRange, utc_date
from postsift.sources.storage import (
    ROW_GROUP_BYTES,
    require_existing_path,
    repartition_small_scan,
)
from postsift.sources.topics import FileTopic


@dataclass(frozen=True)
class Dataset:
    """The tables defined in ``schemas.TABLES``, each stored at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))

    def texts(self, name: str) -> DataFrame:
        """Read a table for parsing or scoring, repartitioning small inputs for parallelism."""
        return repartition_small_scan(self.table(name), self.path(name))

    def pages(self, name: str = "search_pages") -> DataFrame:
        """Read an HTML table, repartitioning to avoid idle cores since parsing costs far more than shuffling."""
        return repartition_small_scan(
            self.table(name), self.path(name), ROW_GROUP_BYTES
        )

    def topic(self) -> FileTopic:
        return FileTopic(
            self.spark, require_existing_path(self.spark, self.path("topic_messages"))
        )

    def reports(self) -> DataFrame:
        """Read the report history with columns renamed to match the report jobs' output."""
        return self.table("report_history").toDF(*schemas.REPORT_COLUMNS)

    def days(self, name: str, time_column: str) -> DateRange | None:
        """Return the UTC date range of a table, or None if it is empty."""
        min_date, max_date = (
            self.table(name)
            .agg(utc_date(F.min(time_column)), utc_date(F.max(time_column)))
            .first()
        )
        return min_date and DateRange(min_date, max_date)
