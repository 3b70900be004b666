"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.decontamination import drop_contaminated
from postsift.llm.frames import materialize
from postsift.llm.jaccard_join import deduplicate_by_similarity
from postsift.llm.packing import pack_sequences
from postsift.llm.quality import fit_quality_model, drop_low_quality_documents
from postsift.llm.secret_scans import redact_secrets
from postsift.llm.shingle_sets import SimilarityConfig
from postsift.llm.tables import read_table, read_texts, read_trusted_doc_ids
from postsift.llm.tokens import token_count
from postsift.sources.storage import ScratchScope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short (including null or empty), repetitive or dissimilar to the trusted set."""
    return drop_low_quality_documents(
        docs, fit_quality_model(docs, read_trusted_doc_ids(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Rows without words are always kept."""
    return deduplicate_by_similarity(docs, SimilarityConfig(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Keep all others, including duplicates and rows without text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` where the text changes. No rows are dropped."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a batch and slot to each sequence of each row. A row without text yields only an end token."""
    return pack_sequences(docs, token_count(spark, F.col("text")))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", remove_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory.

    After each write, the previous result and the stage's intermediate tables are deleted, so the directory
    holds at most two copies of the corpus.
    """
    df = read_texts(spark, sf_dir, "documents")
    with ScratchScope(spark) as scratch:
        for _, stage in STAGES:
            df = materialize(stage(spark, df, sf_dir))
            scratch.keep_only_latest()
    return df
