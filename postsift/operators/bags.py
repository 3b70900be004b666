"""Multiset differences between DataFrames, used by jobs to make writes idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.session import get_task_count

COPIES_PER_CHUNK = 10_000


def count_missing_rows(expected: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows that occur more often in ``expected`` than in ``existing``.

    Rows are compared on their common columns with null-safe equality. Any other columns of ``expected``
    must be functionally dependent on those. Adds the counts ``wanted``, ``present`` and ``missing``.
    Both sides are partially aggregated, so even a billion duplicates shuffle only one row per task.
    """
    common_cols = [name for name in expected.columns if name in existing.columns]
    passthrough_aggs = [
        F.max(name).alias(name) for name in expected.columns if name not in common_cols
    ]
    combined = expected.withColumn("_is_wanted", F.lit(True)).unionByName(
        existing.select(*common_cols, F.lit(False).alias("_is_wanted")),
        allowMissingColumns=True,
    )
    is_expected = F.col("_is_wanted")
    return (
        combined.groupBy(common_cols)
        .agg(
            *passthrough_aggs,
            F.count_if(is_expected).alias("wanted"),
            F.count_if(~is_expected).alias("present"),
        )
        .withColumn("missing", F.col("wanted") - F.col("present"))
        .filter(F.col("missing") > 0)
    )


def repeat_rows(
    df: DataFrame, count_column: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, then drop that column.

    To avoid skew, large counts are split into chunks and repartitioned before they are exploded.
    """
    copies = F.col(count_column)
    chunks = (
        df.filter(copies > chunk)
        .withColumn("_start", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(chunk))))
        .repartition(get_task_count(df.sparkSession), "_start", *df.columns)
        .withColumn(count_column, F.least(copies - F.col("_start"), F.lit(chunk)))
        .drop("_start")
    )
    return (
        df.filter(copies <= chunk)
        .unionByName(chunks)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), copies.cast("int"))))
        .drop("_copy", count_column)
    )


def find_missing_rows(expected: DataFrame, existing: DataFrame) -> DataFrame:
    """Like ``expected.exceptAll(existing)``, but avoids generating all copies of a row in one task."""
    if existing.isEmpty():
        return expected
    return repeat_rows(
        count_missing_rows(expected, existing).drop("wanted", "present"), "missing"
    )
