"""Streaming jobs that upsert into keyed tables.

Each micro-batch writes only its changed rows, using the batch ID as the table version, so replaying a
batch never double-counts. There is no watermark, so late messages are always included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.text import is_non_empty
from postsift.functions.times import utc_date, utc_hour_start
from postsift.operators.classify import Classifier, classify
from postsift.operators.disaster_types import DisasterTypes
from postsift.operators.gazetteer import Gazetteer
from postsift.operators.incidents import ALERT_KEY, find_confirmed_alerts
from postsift.operators.messages import decode_messages
from postsift.operators.reports import Extractor, to_reports
from postsift.sources.storage import ScratchScope, ObservedMetrics, materialize
from postsift.sources.tables import DatePartitionedTable
from postsift.sources.topics import Topic
from postsift.sources.versioned import VersionedTable
from postsift.streaming.journal import ReportStream
from postsift.streaming.runs import RunSummary, get_checkpoint_path, run_available_now

_LATEST_POSTS_SCHEMA = (
    "id string, text string, prediction int, confidence double, first_seen timestamp, last_seen timestamp, "
    "messages bigint"
)
_HOURLY_COUNTS_SCHEMA = (
    "hour_start timestamp, disaster_type string, reports bigint, max_confidence float"
)
_ALERTS_SCHEMA = "day date, disaster_type string, place_id bigint, confirmed_at timestamp, posts bigint"
_SIGHTINGS_SCHEMA = (
    "day date, disaster_type string, place_id bigint, id string, seen_at timestamp"
)


@dataclass(frozen=True)
class LatestPosts:
    """Maintains each post's latest text and prediction, first and last seen times, and message count.

    Running aggregates are held in Spark's state store. Only posts with new messages are classified
    and written, once per micro-batch regardless of their message count.
    """

    spark: SparkSession
    path: str
    classifier: Classifier

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path, _LATEST_POSTS_SCHEMA, key=["id"])

    def update(self, topic: Topic) -> RunSummary:
        latest_message = F.max(
            F.struct("msg_timestamp", "msg_partition", "msg_offset", "text")
        )
        aggregated_df = (
            decode_messages(topic.read_stream())
            .filter(is_non_empty(F.col("id")))
            .groupBy("id")
            .agg(
                latest_message.text.alias("text"),
                F.min("msg_timestamp").alias("first_seen"),
                latest_message.msg_timestamp.alias("last_seen"),
                F.count("*").alias("messages"),
            )
        )
        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            self._store
        )
        return run_available_now(self.spark, writer, get_checkpoint_path(self.path))

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        with ScratchScope(self.spark):
            self.table.upsert(
                classify(updates_df, self.classifier).drop("status"), batch_id
            )


@dataclass(frozen=True)
class HourlyCounts:
    """Maintains the report count and maximum confidence per UTC hour and disaster type.

    The table has only a few rows per hour, so it serves as the stream's state.
    """

    spark: SparkSession
    path: str
    classifier: Classifier
    extractor: Extractor
    types: DisasterTypes

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            self.path,
            _HOURLY_COUNTS_SCHEMA,
            key=["hour_start", "disaster_type"],
        )

    def update(self, topic: Topic) -> RunSummary:
        stream = ReportStream(
            self.spark,
            get_checkpoint_path(self.path),
            self.classifier,
            self.extractor,
            self._add,
        )
        return stream.run(decode_messages(topic.read_stream()))

    def _add(self, positives: DataFrame, batch_id: int) -> None:
        new_reports = self.types.normalize(to_reports(positives)).select(
            utc_hour_start(F.col("PROCESSING_TIMESTAMP")).alias("hour_start"),
            "disaster_type",
            F.lit(1).alias("reports"),
            F.col("CONFIDENCE").alias("max_confidence"),
            F.lit(True).alias("is_new"),
        )
        combined_df = new_reports.unionByName(
            self.table.read(before=batch_id), allowMissingColumns=True
        )
        counts = combined_df.groupBy(*self.table.key).agg(
            F.sum("reports").alias("reports"),
            F.max("max_confidence").alias("max_confidence"),
            F.bool_or("is_new").alias("has_changed"),
        )
        self.table.upsert(counts.filter("has_changed").drop("has_changed"), batch_id)


@dataclass(frozen=True)
class DisasterAlerts:
    """Maintains one alert per UTC day, disaster type and place with at least ``quorum`` distinct posts.

    State is stored as one row per post and alert rather than a set of IDs per alert, so a hot key is
    spread across all tasks. Each batch appends to that table and recomputes only the affected days.
    """

    spark: SparkSession
    path: str
    classifier: Classifier
    extractor: Extractor
    types: DisasterTypes
    gazetteer: Gazetteer
    quorum: int = 3

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path, _ALERTS_SCHEMA, key=ALERT_KEY)

    @property
    def sightings(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.path}/sightings", _SIGHTINGS_SCHEMA, "seen_at"
        )

    def update(self, topic: Topic) -> RunSummary:
        stream = ReportStream(
            self.spark,
            get_checkpoint_path(self.path),
            self.classifier,
            self.extractor,
            self._add,
        )
        return stream.run(decode_messages(topic.read_stream()))

    def _add(self, positives: DataFrame, batch_id: int) -> None:
        reports = to_reports(positives).filter(is_non_empty(F.col("ID"))).drop("TWEET")
        new_sightings = (
            self.gazetteer.located(self.types.typed(reports))
            .withColumn("day", utc_date(F.col("PROCESSING_TIMESTAMP")))
            .groupBy(*ALERT_KEY, F.col("ID").alias("id"))
            .agg(F.min("PROCESSING_TIMESTAMP").alias("seen_at"))
        )
        metrics = ObservedMetrics(days=F.collect_set("day"))
        new_sightings = materialize(metrics.over(new_sightings))
        if metrics["days"]:
            self.sightings.append_batch(new_sightings, batch_id)
            self.table.upsert(
                find_confirmed_alerts(
                    self.sightings.read_days(metrics["days"]), self.quorum
                ),
                batch_id,
            )
