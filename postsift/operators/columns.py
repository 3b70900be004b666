"""Helpers that prevent Spark from re-evaluating expensive column expressions."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but downstream filters and projections reuse the computed value.

    Spark inlines a column's expression into each filter on it, which would parse a message or run
    a model twice. Generator output cannot be inlined. Unlike marking the expression
    nondeterministic, this still allows predicate pushdown on other columns.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def with_column_from_weights(
    df: DataFrame,
    name: str,
    inputs: Column,
    weights: pa.Array,
    score_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``score_fn(inputs, weights)``, evaluated once per row, using a large shared weights array.

    The array is sent to each task once as a scalar subquery result. A literal would be printed in
    every query plan description, and a joined column would be copied into every row.
    """
    weights_table = pa.table(
        {"weights": pa.ListArray.from_arrays([0, len(weights)], weights)}
    )
    weights_subquery = df.sparkSession.createDataFrame(weights_table).scalar()
    with_weights = with_column_once(df, "_inputs", inputs).withColumn(
        "_weights", weights_subquery
    )
    # Spark avoids materializing a column per row only if it is referenced once, so bind it to a lambda variable.
    scores = F.transform(
        F.array("_weights"),
        lambda bound_weights: score_fn(F.col("_inputs"), bound_weights),
    )
    scored = with_weights.withColumn("_score", scores[0]).drop("_inputs", "_weights")
    return with_column_once(scored, name, F.col("_score")).drop("_score")
