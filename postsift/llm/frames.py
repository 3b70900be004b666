"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.operators.columns import with_column_once
from postsift.operators.lookup import LookupTable
from postsift.session import default_settings, get_task_count
from postsift.sources.storage import stage

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SKEWED_ID_ROWS = 16
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a higher-order function."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array ``[0, 1, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """Return all matches of ``WORD_PATTERN``. Splitting on whitespace costs half as much as regex extraction."""
    return F.array_remove(F.split(empty_if_null(text), r"\s"), "")


def row_key(id_column: str = "doc_id") -> Column:
    """Build a 12-byte surrogate key from the id and text, to distinguish rows with duplicate or null ids."""
    numeric_id = F.coalesce(F.col(id_column).cast("bigint"), F.xxhash64("text"))
    checksum = (
        F.hash("text", F.col("text").isNull()).cast("bigint").bitwiseAND(0xFFFFFFFF)
    )
    return F.unhex(
        F.concat(F.lpad(F.hex(numeric_id), 16, "0"), F.lpad(F.hex(checksum), 8, "0"))
    )


def has_skewed_id(docs: DataFrame) -> bool:
    """Check whether any ``doc_id``, including null, is so frequent that duplicates could skew a ``row_key`` shuffle.

    Only the id column is read.
    """
    return (
        not docs.groupBy("doc_id")
        .count()
        .filter(F.col("count") > _SKEWED_ID_ROWS)
        .isEmpty()
    )


def keep_at_most_two_copies(df: DataFrame) -> DataFrame:
    """Keep at most two copies of each distinct row, which is enough to detect duplicates.

    Duplicates are aggregated map-side, so each task shuffles only one copy of each distinct row.
    """
    counts = df.groupBy(*df.columns).count()
    return materialize(
        counts.withColumn(
            "count", F.explode(index_range(F.least("count", F.lit(2))))
        ).drop("count")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns."""
    name = unique_column_name(df, "_record")
    nested = with_column_once(df, name, struct)
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def attach(
    df: DataFrame, join_key: Column, table: DataFrame, expect_few: bool = True
) -> tuple[DataFrame, str]:
    """Left-join ``df`` on ``join_key`` to a lookup table with columns (key, value) and unique keys.

    Returns the DataFrame with an added value column, null for unmatched keys, and that column's name.
    With ``expect_few``, the table's size is checked and it is broadcast if small. Otherwise ``df`` is
    shuffled by the join key, which should identify documents rather than groups of them to avoid skew.
    """
    key_column = unique_column_name(df, "_key")
    value_column = unique_column_name(df, "_value")
    keyed = df.withColumn(key_column, join_key)
    table = table.toDF(key_column, value_column)
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        lookup = LookupTable(table, key_column) if expect_few else None
    if lookup and lookup.is_small:
        return lookup.attach(keyed).drop(key_column), value_column
    materialized = lookup.table if lookup else materialize(table)
    return (
        keyed.join(materialized.hint("merge"), key_column, "left").drop(key_column),
        value_column,
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and let Spark clean up the upstream shuffle files.

    A job made of several such steps only needs enough disk space for its largest step, and losing an
    executor causes at most one step to be recomputed.
    """
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(df)


def join_skewed_totals(df: DataFrame, totals: DataFrame, join_key: str) -> DataFrame:
    """Inner-join rows to their per-key aggregates on a ``join_key`` that may be heavily skewed.

    Adaptive query execution splits a hot key across tasks only if neither side is aggregated in the join
    stage, so the aggregates are materialized first.
    """
    return df.join(materialize(totals), join_key)


def with_exclusive_prefix_sum(
    df: DataFrame, group: str, order_by: Sequence[str], amount: Column, name: str
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of each group, scaling to groups of any size.

    Groups are range-partitioned. Each partition is summed independently, and only the partition totals
    are combined in a single task. The group column must not be null.
    """

    def sum_preceding(
        value: Column, partition_by: Sequence[str], sort_keys: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(value).over(window))

    partitioned = df.repartitionByRange(
        get_task_count(df.sparkSession), group, *order_by
    )
    with_range_id = materialize(
        partitioned.withColumn("_range", F.spark_partition_id())
    )
    totals = with_range_id.groupBy(group, "_range").agg(F.sum(amount).alias("_total"))
    offsets = totals.select(
        group,
        "_range",
        sum_preceding(F.col("_total"), [group], ["_range"]).alias("_offset"),
    )
    prefix_sum = F.col("_offset") + sum_preceding(amount, [group, "_range"], order_by)
    return (
        with_range_id.join(offsets, [group, "_range"])
        .withColumn(name, prefix_sum)
        .drop("_range", "_offset")
    )
