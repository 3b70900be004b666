"""Queries that apply each corpus operator to a full table, with the signature ``(spark, data_dir)``.

``data_dir`` contains the tables defined in ``postsift.llm.tables``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.chat import format_chats
from postsift.llm.decontamination import find_overlaps
from postsift.llm.frames import total
from postsift.llm.jaccard_join import find_similarity_clusters
from postsift.llm.license_rules import BASE_RULES
from postsift.llm.license_scans import distinct_labels, scan_licenses
from postsift.llm.packing import pack_sequences
from postsift.llm.page_archive import archive_pages, list_archived_pages
from postsift.llm.quality import fit_quality_model, evaluate_quality
from postsift.llm.secret_scans import BASE_SIGNATURES, SIGNATURES, scan_secrets
from postsift.llm.shingle_sets import SimilarityConfig
from postsift.llm.substring_dedup import remove_repeated_substrings
from postsift.llm.tables import read_table, read_texts, read_trusted_doc_ids
from postsift.llm.tokens import token_count
from postsift.llm.url_filters import ALLOW, BLOCK, apply_url_rules, create_rule_table
from postsift.sources.storage import new_folder_path

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles at minimum cost and render it for training."""
    chats = format_chats(read_table(spark, data_dir, "conversations"))
    return chats.withColumn(
        "messages", F.array_join("messages.role", ",")
    ).withColumnRenamed("messages", "roles")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, storing duplicates as revisits, then read the records back."""
    folder = new_folder_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), folder)
    return list_archived_pages(spark, folder)


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and which of the nested rules applied."""
    evaluated = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        create_rule_table(spark, URL_RULES),
    )
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, similarity to trusted documents and pass/fail flags."""
    docs = _read_documents(spark, data_dir)
    evaluated = evaluate_quality(
        docs, fit_quality_model(docs, read_trusted_doc_ids(spark, data_dir))
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", "log_ratio"
    )


def license_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the match positions of the three base rules."""
    base_detections = F.filter(
        "detections", lambda detection: detection.rule < len(BASE_RULES)
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("bigint").alias("n_base"),
        F.array_min(base_detections.start).alias("first_word"),
        F.array_max(base_detections.start).alias("last_word"),
        F.array_join(distinct_labels(base_detections), ",").alias("base_labels"),
        F.array_join(
            F.sort_array(F.array_union(base_detections.label, "licenses")), ","
        ).alias("labels"),
        "score",
        F.array_join("licenses", ",").alias("standing_labels"),
    )


def secret_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of full or partial credentials per document, with counts and a digest for the three base kinds.

    For base kinds the span covers the full match, so an assignment's span starts at the key name.
    """
    base_kinds = [signature.kind for signature in BASE_SIGNATURES]

    def to_span(finding: Column) -> Column:
        start = F.when(finding.kind.isin(base_kinds), finding.match_start).otherwise(
            finding.start
        )
        rank = F.array_position(
            F.lit([signature.kind for signature in SIGNATURES]), finding.kind
        )
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            finding.end.alias("end"),
            finding.kind.alias("kind"),
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    scanned = scan_secrets(_read_documents(spark, data_dir))
    return scanned.withColumn(
        "findings", F.sort_array(F.transform("findings", to_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training sequence a batch and slot, using the length buckets that minimize padding."""
    return pack_sequences(
        _read_documents(spark, data_dir), token_count(spark, F.col("text"))
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated 35-word passages and a digest of the remaining text."""
    deduplicated = remove_repeated_substrings(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap a benchmark item, allowing word substitutions, and list the matched items."""
    item_ids = F.sort_array(F.array_distinct("overlaps.item_id"))
    return find_overlaps(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (F.size("overlaps") > 0).alias("contaminated"),
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.array_join(item_ids.cast("array<string>"), ",").alias("items"),
        total(F.col("overlaps.n_words")).alias("n_overlap_words"),
        total(F.col("overlaps.n_substituted")).alias("n_substituted"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose three-word shingles have a Jaccard similarity of at least 90 percent."""
    return find_similarity_clusters(
        read_table(spark, data_dir, "documents"), SimilarityConfig(words=3, percent=90)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir, "documents").select("doc_id", "text")
