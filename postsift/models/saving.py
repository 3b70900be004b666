"""Model persistence. Each model is a folder with a Parquet vector table and one line of JSON settings."""

from __future__ import annotations

import json
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VECTORS_SCHEMA = "token string, vector array<double>"


def create_vector_table(
    spark: SparkSession, tokens: list[str], vectors: np.ndarray
) -> DataFrame:
    """Create a DataFrame that pairs each token with its row of ``vectors``."""
    columns = {
        "token": pa.array(tokens, pa.string()),
        "vector": pa.array(list(vectors), pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns), VECTORS_SCHEMA)


def save_model(folder: str, vectors_df: DataFrame, settings: dict[str, Any]) -> None:
    """Save to a folder with no existing model. The settings are written last and act as the commit marker."""
    vectors_df.write.parquet(f"{folder}/vectors")
    single_row_df = vectors_df.sparkSession.range(1, numPartitions=1)
    single_row_df.select(F.lit(json.dumps(settings))).write.text(f"{folder}/settings")


def load_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(VECTORS_SCHEMA).parquet(f"{folder}/vectors")


def load_settings(spark: SparkSession, folder: str) -> dict[str, Any]:
    return json.loads(spark.read.text(f"{folder}/settings").first().value)
