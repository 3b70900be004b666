"""Schemas and readers for the corpus tables, each stored at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.sources.storage import ROW_GROUP_BYTES, repartition_small_scan

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_texts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a text table, repartitioning a small one across all cores, as processing costs far more than a shuffle."""
    return repartition_small_scan(
        read_table(spark, folder, name), f"{folder}/{name}.parquet", ROW_GROUP_BYTES
    )


def read_trusted_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return (
        read_table(spark, folder, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
