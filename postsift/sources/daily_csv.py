"""Crawl output: date-partitioned CSV files with the header ``id,text``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from postsift import schemas
from postsift.functions.times import DateRange
from postsift.operators.messages import post_record
from postsift.sources.storage import exists, glob_paths, empty_df

# Spark's defaults escape with a backslash, trim fields and rewrite line breaks inside quotes.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}
_READ_OPTIONS = {**_DIALECT, "multiLine": True}


@dataclass(frozen=True)
class DailyCsv:
    """Posts stored under ``<folder>/run_date=YYYY-MM-DD/``. Nulls are written as empty strings.

    Multi-line CSV files are not splittable, so a large partition is written as multiple files of
    at most ``records_per_file`` records.
    """

    spark: SparkSession
    folder: str
    records_per_file: int = 500_000

    def write(self, posts: DataFrame) -> None:
        """Overwrite only the date partitions present in ``posts``."""
        writer = self._writer(posts.select("id", "text", "run_date"))
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("run_date").csv(
            self.folder
        )

    def write_empty_day(self, day: date) -> None:
        """Overwrite a partition with a header-only file to record a crawl that found no posts."""
        self._writer(empty_df(self.spark, "id string, text string")).csv(
            self._day_folder(day)
        )

    def dates(self, date_range: DateRange | None = None) -> list[date]:
        """List the existing partition dates, optionally limited to ``date_range``."""
        partition_paths = glob_paths(self.spark, self.folder, "run_date=????-??-??")
        dates = (
            date.fromisoformat(path.rpartition("=")[2]) for path in partition_paths
        )
        return [
            day
            for day in dates
            if date_range is None or date_range.first <= day <= date_range.last
        ]

    def has_day(self, day: date) -> bool:
        return exists(self.spark, self._day_folder(day))

    def read(self, date_range: DateRange | None = None) -> DataFrame:
        """Read ``run_date``, ``id`` and ``text`` without listing or scanning partitions outside ``date_range``."""
        partition_paths = [self._day_folder(day) for day in self.dates(date_range)]
        reader = self.spark.read.schema(schemas.DAILY_POSTS).options(
            **_READ_OPTIONS, basePath=self.folder
        )
        posts = (
            reader.csv(partition_paths)
            if partition_paths
            else empty_df(self.spark, schemas.DAILY_POSTS)
        )
        return posts.select("run_date", "id", "text").fillna("")

    def records(self, date_range: DateRange | None = None) -> DataFrame:
        return self.read(date_range).select("run_date", post_record().alias("record"))

    def _day_folder(self, day: date) -> str:
        return f"{self.folder}/run_date={day.isoformat()}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.mode("overwrite").options(
            **_WRITE_OPTIONS, maxRecordsPerFile=self.records_per_file
        )
