"""Jobs that store tables derived from the topic or from the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.operators import history, trends
from postsift.operators.bags import find_missing_rows
from postsift.operators.disaster_types import DisasterTypes
from postsift.operators.gazetteer import Gazetteer
from postsift.operators.messages import decode_messages, validate_messages
from postsift.sources.storage import glob_paths
from postsift.sources.tables import DailySummary, FileTable
from postsift.sources.versioned import VersionedTable

_ACCEPTED_SCHEMA = "msg_partition int, msg_offset bigint, id string, text string, msg_timestamp timestamp"
_QUARANTINE_SCHEMA = "msg_partition int, msg_offset bigint, msg_timestamp timestamp, reason string, msg_value binary"
_VERSIONS_SCHEMA = "id string, version_no int, text string, valid_from timestamp, valid_to timestamp, messages bigint"
_SKETCHES_SCHEMA = "day date, messages bigint, sketch binary"
_DAILY_COUNTS_SCHEMA = "day date, disaster_type string, country string, reports bigint, posts bigint, mean_confidence double"


def quarantine_messages(
    messages: DataFrame, output_dir: str
) -> tuple[FileTable, FileTable]:
    """Append valid posts to one table and quarantine invalid messages, with raw payload and reason, in another.

    A single partitioned write populates both, so the log is read once and each message lands in exactly one.
    Messages already in the tables are skipped. Returns the accepted and quarantine tables.
    """
    is_rejected = F.col("reason").isNotNull()
    routed = validate_messages(messages).select(
        "msg_partition",
        "msg_offset",
        "msg_timestamp",
        "id",
        "text",
        "reason",
        F.when(is_rejected, F.col("msg_value")).alias("msg_value"),
        F.when(is_rejected, "quarantined").otherwise("accepted").alias("table"),
    )
    if glob_paths(messages.sparkSession, output_dir, "table=*"):
        (earliest_micros,) = messages.agg(F.unix_micros(F.min("msg_timestamp"))).first()
        existing = messages.sparkSession.read.schema(routed.schema).parquet(output_dir)
        is_recent = F.col("msg_timestamp").isNull() | (
            F.col("msg_timestamp") >= F.timestamp_micros(F.lit(earliest_micros))
        )
        routed = find_missing_rows(routed, existing.filter(is_recent))
    routed.write.mode("append").partitionBy("table").parquet(output_dir)
    return (
        FileTable(
            messages.sparkSession, f"{output_dir}/table=accepted", _ACCEPTED_SCHEMA
        ),
        FileTable(
            messages.sparkSession, f"{output_dir}/table=quarantined", _QUARANTINE_SCHEMA
        ),
    )


def store_text_versions(messages: DataFrame, path: str) -> VersionedTable:
    """Rebuild the post edit history table. The previous version remains readable during the rebuild."""
    table = VersionedTable(messages.sparkSession, path, _VERSIONS_SCHEMA)
    table.replace(history.build_text_versions(decode_messages(messages)))
    return table


def store_post_sketches(messages: DataFrame, path: str) -> DailySummary:
    """Store one compact sketch of post ids per day, overwriting the days present in ``messages``."""
    table = DailySummary(messages.sparkSession, path, _SKETCHES_SCHEMA)
    table.replace_days(history.build_daily_id_sketches(decode_messages(messages)))
    return table


def store_daily_counts(
    reports: DataFrame, disaster_types: DisasterTypes, gazetteer: Gazetteer, path: str
) -> DailySummary:
    """Store counts by day, disaster type and country, overwriting the days present in ``reports``."""
    table = DailySummary(reports.sparkSession, path, _DAILY_COUNTS_SCHEMA)
    table.replace_days(trends.compute_daily_counts(reports, disaster_types, gazetteer))
    return table
