"""A many-to-one lookup join that handles skewed join keys.

All of the package's explicit broadcast joins are in this module and use data of a known size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from postsift.session import get_task_count
from postsift.sources.storage import (
    ObservedMetrics,
    materialize,
    require_batch_df,
    stage,
)

BROADCAST_LIMIT_CONF = "spark.postsift.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Hot keys are salted into slices, each a small fraction of one task's input.
_SLICES_PER_TASK = 16
_SAMPLED_ROWS_PER_SLICE = 100
_FIELD_BYTES = 8


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_BYTES)))


def _estimate_total_bytes(schema: StructType) -> Column:
    """Return an aggregate expression that estimates the in-memory size of rows with this schema."""
    row_bytes = F.lit(_FIELD_BYTES * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return F.zeroifnull(F.sum(row_bytes))


class LookupTable:
    """A table with one row per key, materialized and sized once for reuse across joins.

    A table within the broadcast limit is broadcast, which avoids shuffling the other side. A larger
    one uses a shuffle join, with each hot key salted in proportion to its share of the rows.
    Both strategies return the same rows.
    """

    def __init__(self, table: DataFrame, key: str | Sequence[str]):
        self.key = [key] if isinstance(key, str) else list(key)
        metrics = ObservedMetrics(bytes=_estimate_total_bytes(table.schema))
        self.table = materialize(metrics.over(table))
        self.is_small = metrics["bytes"] <= get_broadcast_limit(table.sparkSession)

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the table to ``df`` on the key. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``."""
        require_batch_df(df)
        return (
            df.join(F.broadcast(self.table), self.key, how)
            if self.is_small
            else self._salted_join(df, how)
        )

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Drop unmatched rows if the table can be broadcast. Otherwise return ``df`` as is to avoid a shuffle."""
        return self.attach(df, "semi") if self.is_small else df

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        key_fields = df.select(self.key).schema
        # Stage the input: its keys are read before the join, and recomputing it could rerun model inference.
        metrics = ObservedMetrics(
            rows=F.count("*"), key_bytes=_estimate_total_bytes(key_fields)
        )
        df, table = stage(metrics.over(df)), self.table
        if metrics["key_bytes"] <= get_broadcast_limit(df.sparkSession):
            # Avoid shuffling the whole table for a small input, such as a streaming micro-batch.
            table = table.join(F.broadcast(df.select(self.key)), self.key, "semi")
        hot_keys = F.broadcast(self._hot_keys(df, metrics["rows"]))
        # Cast the join keys, since equal values only hash the same if their types match.
        key_hash = F.xxhash64(
            *(F.col(field.name).try_cast(field.dataType) for field in key_fields)
        )

        def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
            with_salt_counts = input_df.withColumn("_key_hash", key_hash).join(
                hot_keys, "_key_hash", "left"
            )
            return with_salt_counts.withColumn("_salt", salt).drop(
                "_key_hash", "_salts"
            )

        # The staged file name and row index distinguish duplicate rows and are stable across retries.
        hashed_df = df.withColumn(
            "_row_hash", F.xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        has_key = reduce(and_, (F.col(name).isNotNull() for name in self.key))
        num_salts = F.coalesce("_salts", F.lit(1))
        salted_df = add_salt(
            hashed_df.filter(has_key), F.pmod("_row_hash", num_salts)
        ).drop("_row_hash")
        replicated_table = add_salt(
            table, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined = salted_df.join(
            replicated_table.hint("merge"), [*self.key, "_salt"], how
        ).drop("_salt")
        # Rows with a null join key never match, so they skip the shuffle.
        return (
            joined.unionByName(df.filter(~has_key), allowMissingColumns=True)
            if how in ("left", "anti")
            else joined
        )

    def _hot_keys(self, df: DataFrame, row_count: int) -> DataFrame:
        """Return the hash and salt count of each key whose rows exceed one slice.

        There are fewer hot keys than slices, at 16 bytes each. They are estimated from a sample,
        which affects partitioning but never the join result.
        """
        num_slices = _SLICES_PER_TASK * get_task_count(df.sparkSession)
        sample_size = max(1, min(row_count, _SAMPLED_ROWS_PER_SLICE * num_slices))
        sample = df.select(F.xxhash64(*self.key).alias("_key_hash")).sample(
            sample_size / max(1, row_count), seed=0
        )
        salt_counts = sample.groupBy("_key_hash").agg(
            F.ceil(F.count("*") * num_slices / sample_size).alias("_salts")
        )
        return materialize(salt_counts.filter(F.col("_salts") > 1))
