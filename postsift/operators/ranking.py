"""Select the top rows per group without shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICES_PER_GROUP = 1024


def nulls_last(*names: str) -> list[Column]:
    """Return struct fields that sort by the given columns in ascending order, with nulls last."""
    return [
        field
        for name in names
        for field in (F.col(name).isNull().alias(f"_no_{name}"), F.col(name))
    ]


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return each group's first row in ascending ``order_by`` order, with any extra aggregates appended.

    The remaining columns break ties, so the result is deterministic. Using an aggregate instead of a
    window allows partial aggregation before the shuffle.
    """
    used_columns = {*keys, *df.select(*order_by).columns}
    sort_key = F.struct(
        *order_by, *(name for name in df.columns if name not in used_columns)
    )
    first_rows = df.groupBy(*keys).agg(F.min(sort_key).alias("_first"), *aggregates)
    agg_columns = first_rows.columns[len(keys) + 1 :]
    return first_rows.select(
        *(name if name in keys else f"_first.{name}" for name in df.columns),
        *agg_columns,
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order_by``, ranked from 1. Expects distinct rows.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark keeps only each task's top
    rows before the shuffle. For larger limits, rows are first ranked in hash buckets to the same effect.
    """

    def keep_top_rows(
        candidates: DataFrame, *partition_keys: Column | str
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return candidates.withColumn(rank_column, rank).filter(
            F.col(rank_column) <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_rows(
            df, *keys, F.pmod(F.xxhash64(*df.columns), _SLICES_PER_GROUP)
        )
    return keep_top_rows(df, *keys)
