"""Build report table rows from posts, and deduplicate and repair them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import NONE, digest, is_non_empty, is_known
from postsift.functions.times import utc_date
from postsift.operators.classify import Classifier, classify, filter_positive_posts
from postsift.operators.lookup import LookupTable
from postsift.operators.messages import decode_messages, validate_messages
from postsift.operators.ranking import first_per_group, nulls_last
from postsift.operators.replies import parse_replies


class Extractor(Protocol):
    """A backend that extracts the location and disaster type from a post."""

    def extract(self, posts: DataFrame, with_faults: bool = False) -> DataFrame:
        """Add ``outcome``, ``location`` and ``disaster`` for each row's ``text``.

        Every row is kept, even if its extraction fails. Null texts are not sent to the backend.
        ``with_faults`` also adds the columns in ``replies.ERROR_COLUMNS``.
        """


def to_reports(
    extracted: DataFrame, time_column: str = "msg_timestamp", keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the six report columns. Uses event time, never wall-clock time."""
    return extracted.select(
        *keep,
        F.col("id").alias("ID"),
        F.col("text").alias("TWEET"),
        F.col("disaster").alias("DISASTER"),
        F.col("location").alias("LOCATION"),
        F.col("confidence").cast("float").alias("CONFIDENCE"),
        F.col(time_column).alias("PROCESSING_TIMESTAMP"),
    )


def reports_to_posts(reports: DataFrame) -> DataFrame:
    """Return the ``id``, ``text`` and ``msg_timestamp`` of each report's source post."""
    return reports.select("ID", "TWEET", "PROCESSING_TIMESTAMP").toDF(
        "id", "text", "msg_timestamp"
    )


def build_reports(
    messages: DataFrame, classifier: Classifier, extractor: Extractor
) -> DataFrame:
    """Build one report per message classified as a real disaster. Only those messages reach the extractor."""
    return to_reports(
        extractor.extract(filter_positive_posts(decode_messages(messages), classifier))
    )


def compute_stage_counts(
    messages: DataFrame, classifier: Classifier, extractor: Extractor
) -> DataFrame:
    """Count the messages that pass each stage of ``build_reports`` per UTC day, in a single pass."""
    is_positive = F.col("prediction") == 1
    classified = classify(validate_messages(messages), classifier).select(
        utc_date(F.col("msg_timestamp")).alias("day"),
        F.col("text").isNotNull().alias("has_text"),
        (F.col("status") == "blank").alias("is_blank"),
        "prediction",
        F.when(is_positive, F.col("text")).alias("text"),
    )
    return (
        extractor.extract(classified)
        .groupBy("day")
        .agg(
            F.count("*").alias("messages"),
            F.count_if("has_text").alias("with_text"),
            F.count_if(F.col("has_text") & F.col("is_blank")).alias("blank"),
            F.count_if(is_positive).alias("positive"),
            F.count_if(is_positive & (F.col("outcome") != "ok")).alias(
                "extraction_failed"
            ),
            F.count_if(
                is_positive & is_known(F.col("location")) & is_known(F.col("disaster"))
            ).alias("complete"),
        )
    )


def latest_first_order() -> list[Column]:
    """Return sort keys that put a post's latest report first. The order is total, so merges are commutative."""
    negated_timestamp = (-F.unix_micros("PROCESSING_TIMESTAMP")).alias("_age")
    return [
        negated_timestamp,
        *nulls_last("TWEET", "DISASTER", "LOCATION", "CONFIDENCE"),
    ]


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each post with a non-empty id."""
    return first_per_group(
        reports.filter(is_non_empty(F.col("ID"))), ["ID"], latest_first_order()
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the most complete report for each message, with the original row count in ``COPIES``."""
    known_field_count = is_known(F.col("DISASTER")).cast("int") + is_known(
        F.col("LOCATION")
    ).cast("int")
    order = [
        (-known_field_count).alias("_unknown"),
        (-F.col("CONFIDENCE")).alias("_doubt"),
        *nulls_last("DISASTER", "LOCATION"),
    ]
    return first_per_group(
        reports,
        ["ID", "TWEET", "PROCESSING_TIMESTAMP"],
        order,
        F.count("*").alias("COPIES"),
    )


def is_fallback() -> Column:
    """Return a predicate matching reports with the fallback value in both extracted fields."""
    return F.col("DISASTER").eqNullSafe(NONE) & F.col("LOCATION").eqNullSafe(NONE)


def find_repairs(reports: DataFrame, replies: DataFrame) -> LookupTable:
    """For each fallback report's text, find the latest recorded answer with a known location or disaster."""
    is_usable = (F.col("outcome") == "ok") & (
        is_known(F.col("location")) | is_known(F.col("disaster"))
    )
    failed_texts = reports.filter(is_fallback()).select(
        digest(F.col("TWEET")).alias("_text_key")
    )
    failed_keys = LookupTable(failed_texts.distinct(), "_text_key")
    keyed_replies = replies.select(
        digest(F.col("sentence")).alias("_text_key"), "reply_id", "status", "body"
    )
    repairs = (
        parse_replies(failed_keys.attach(keyed_replies, "semi"))
        .filter(is_usable)
        .groupBy("_text_key")
        .agg(F.max_by(F.struct("location", "disaster"), "reply_id").alias("_repair"))
    )
    return LookupTable(repairs, "_text_key")


def apply_repairs(reports: DataFrame, repairs: LookupTable) -> DataFrame:
    """Apply repairs to fallback reports and flag the updated rows as ``REPAIRED``. Other reports skip the join."""
    repair = F.col("_repair")
    failed = reports.filter(is_fallback()).withColumn(
        "_text_key", digest(F.col("TWEET"))
    )
    repaired = repairs.attach(failed).withColumns(
        {
            "DISASTER": F.when(repair.isNull(), NONE).otherwise(repair.disaster),
            "LOCATION": F.when(repair.isNull(), NONE).otherwise(repair.location),
            "REPAIRED": repair.isNotNull(),
        }
    )
    return reports.filter(~is_fallback()).unionByName(
        repaired.drop("_text_key", "_repair")
    )
