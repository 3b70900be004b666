"""Message log backed by a Kafka topic or an equivalent Parquet folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, time
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postsift import schemas
from postsift.functions.times import DateRange, utc_date
from postsift.sources.storage import (
    get_max_batch_bytes,
    exists,
    file_stream_options,
    glob_paths,
    empty_df,
    repartition_small_scan,
)
from postsift.sources.tables import append_and_count

DEFAULT_TOPIC = "disaster-posts"

# Maps message column names to their names in Spark's Kafka source.
_KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "topic": "topic",
    "msg_key": "key",
    "msg_value": "value",
    "msg_timestamp": "timestamp",
    "timestamp_type": "timestampType",
}
# Retry failed sends up to three times, and time out each wait for a broker after 30 seconds.
_PRODUCER_OPTIONS = {
    "kafka.retries": "3",
    "kafka.request.timeout.ms": "30000",
    "kafka.max.block.ms": "30000",
}
_TIME_HEADER = "msg_timestamp_micros"
_CREATE_TIME_TYPE = 0
# The Kafka source limits micro-batches by message count, not by bytes.
_TYPICAL_MESSAGE_BYTES = 512


class Topic(Protocol):
    """Message log interface. Reads follow ``schemas.MESSAGES``; writes need ``msg_value`` and ``msg_timestamp``."""

    def read(self, date_range: DateRange | None = None) -> DataFrame:
        """Read all retained messages, or only those with a timestamp in ``date_range``."""

    def read_stream(self) -> DataFrame:
        """Stream all retained messages in micro-batches of bounded size."""

    def append(self, messages: DataFrame) -> int:
        """Publish messages without keys and return the message count. Raises if the write fails."""

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that publishes a stream of messages."""


@dataclass(frozen=True)
class FileTopic:
    """A Parquet-backed message log. ``append`` partitions messages by date to allow partition pruning.

    Kafka partitions and offsets are assigned by a broker, so messages appended here have neither.
    """

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC

    def read(self, date_range: DateRange | None = None) -> DataFrame:
        if not exists(self.spark, self.path):
            return empty_df(self.spark, schemas.MESSAGES)
        messages = self.spark.read.schema(f"{schemas.MESSAGES}, msg_date date").parquet(
            self.path
        )
        if date_range:
            partition_date = F.col("msg_date")
            messages = messages.filter(
                partition_date.isNull() | date_range.hold_date(partition_date)
            )
            messages = messages.filter(date_range.hold_instant(F.col("msg_timestamp")))
        return repartition_small_scan(
            messages.filter(F.col("topic") == self.name).drop("msg_date"), self.path
        )

    def read_stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.MESSAGES).option(
            "recursiveFileLookup", True
        )
        return (
            reader.options(**file_stream_options(self.spark))
            .parquet(self.path)
            .filter(F.col("topic") == self.name)
        )

    def append(self, messages: DataFrame) -> int:
        self._refuse_to_hide("*.parquet")
        output_df = self._entries(messages).withColumn(
            "msg_date", utc_date(F.col("msg_timestamp"))
        )
        return append_and_count(
            output_df,
            "parquet",
            lambda writer: writer.partitionBy("msg_date").save(self.path),
        )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        if not exists(self.spark, f"{self.path}/_spark_metadata"):
            self._refuse_to_hide("[^._]*")
        return (
            self._entries(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _refuse_to_hide(self, pattern: str) -> None:
        """Raise if any path matches ``pattern``, since mixing file layouts would hide existing messages.

        If date partitions exist, Spark reads only those. After a streaming write, it reads only the sink's files.
        """
        if glob_paths(self.spark, self.path, pattern):
            raise ValueError(
                f"{self.path} was filled in another way. Writing to it would hide its messages."
            )

    def _entries(self, messages: DataFrame) -> DataFrame:
        return messages.select(
            F.lit(self.name).alias("topic"),
            F.lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            "msg_timestamp",
            F.lit(_CREATE_TIME_TYPE).alias("timestamp_type"),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    The connector cannot set a record's timestamp, so the producer's timestamp is sent in a header that takes
    precedence on read. The sink is at-least-once: task retries may produce duplicate messages.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, date_range: DateRange | None = None) -> DataFrame:
        messages = self._renamed(
            self.spark.read.format("kafka")
            .options(**self._read_options(date_range))
            .load()
        )
        return (
            messages.filter(date_range.hold_instant(F.col("msg_timestamp")))
            if date_range
            else messages
        )

    def read_stream(self) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": get_max_batch_bytes(self.spark)
            // _TYPICAL_MESSAGE_BYTES
            + 1,
            **self._read_options(),
        }
        return self._renamed(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def append(self, messages: DataFrame) -> int:
        options = self._write_options()
        return append_and_count(
            self._records(messages),
            "kafka",
            lambda writer: writer.options(**options).save(),
        )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self._records(messages)
            .writeStream.format("kafka")
            .options(**self._write_options())
        )

    def _read_options(self, date_range: DateRange | None = None) -> dict[str, str]:
        start_options = {"startingOffsets": "earliest"}
        if date_range:
            # A message is never published before the date of its timestamp, so earlier offsets can be skipped.
            start_millis = (
                int(datetime.combine(date_range.first, time(), UTC).timestamp()) * 1000
            )
            start_options = {
                "startingTimestamp": str(start_millis),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        source_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "includeHeaders": "true",
        }
        return {**source_options, **start_options, **self.options}

    def _write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **_PRODUCER_OPTIONS,
            **self.options,
        }

    @staticmethod
    def _records(messages: DataFrame) -> DataFrame:
        encoded_timestamp = F.unix_micros("msg_timestamp").cast("string").cast("binary")
        header = F.struct(
            F.lit(_TIME_HEADER).alias("key"), encoded_timestamp.alias("value")
        )
        return messages.select(
            F.col("msg_value").alias("value"), F.array(header).alias("headers")
        )

    @staticmethod
    def _renamed(records: DataFrame) -> DataFrame:
        time_header = F.get(
            F.filter("headers", lambda header: header["key"] == _TIME_HEADER), 0
        )
        sent_at = F.timestamp_micros(
            time_header["value"].cast("string").try_cast("bigint")
        )
        timestamped_df = records.withColumn(
            "timestamp", F.coalesce(sent_at, "timestamp")
        )
        return timestamped_df.select(
            *(
                F.col(kafka_name).alias(name)
                for name, kafka_name in _KAFKA_COLUMNS.items()
            )
        )
