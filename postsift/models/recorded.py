"""Extractor that replays recorded responses instead of calling the service again."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.text import NONE, digest
from postsift.operators.lookup import LookupTable
from postsift.operators.replies import ERROR_COLUMNS, FIELDS, parse_replies
from postsift.session import default_settings


@dataclass(frozen=True)
class RecordedReplies:
    """Looks up the earliest recorded response for each text by exact match, even if that call failed.

    ``answers`` holds one compact row per text. Texts with no recorded call get the outcome ``no_answer``.
    """

    answers: LookupTable

    @classmethod
    def from_calls(cls, calls_df: DataFrame) -> RecordedReplies:
        """Deduplicate and parse a call log once into a lookup table that can be reused across batches."""
        calls_by_text = calls_df.groupBy(digest(F.col("sentence")).alias("_text_key"))
        first_calls_df = calls_by_text.agg(
            F.min_by(F.struct("status", "body"), "reply_id").alias("call")
        )
        parsed_df = parse_replies(
            first_calls_df, "call.status", "call.body", with_faults=True
        ).drop("call")
        # Parsing is expensive relative to row size, so keep AQE from coalescing small partitions.
        with default_settings(
            calls_df.sparkSession,
            {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"},
        ):
            return cls(LookupTable(parsed_df, "_text_key"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RecordedReplies:
        return cls(LookupTable(spark.read.parquet(folder), "_text_key"))

    def save(self, folder: str) -> None:
        """Write the lookup table to a new folder so later runs can skip aggregating and parsing the call log."""
        self.answers.table.write.parquet(folder)

    def extract(self, posts: DataFrame, with_faults: bool = False) -> DataFrame:
        is_unmatched = F.col("outcome").isNull()
        return self.answers.attach(
            posts.withColumn("_text_key", digest(F.col("text")))
        ).select(
            *posts.columns,
            F.coalesce("outcome", F.lit("no_answer")).alias("outcome"),
            *(
                F.when(is_unmatched, NONE).otherwise(F.col(name)).alias(name)
                for name in FIELDS
            ),
            *(ERROR_COLUMNS if with_faults else ()),
        )
