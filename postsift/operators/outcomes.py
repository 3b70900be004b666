"""Track classifier and extractor outcomes per post, so failures are not mistaken for negatives or missing places."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.operators.reports import Extractor
from postsift.sources.storage import ObservedMetrics

_FAILURE_DETAILS = {
    "error": "The classifier could not score this text. The executor's log names the error.",
    "no_answer": "The service gave no answer, or no call about this text is on record.",
    "http_error": "The service answered with a status other than 200.",
    "bad_body": "The body of the reply holds no response text.",
    "invalid_json": "The model's answer is not valid JSON.",
}


@dataclass(frozen=True)
class ReportCounts:
    """Counts of reports written, posts that failed classification and reports that failed extraction."""

    reports: int = 0
    classifier_failures: int = 0
    extractor_failures: int = 0


def is_positive() -> Column:
    return F.col("prediction") == 1


def is_unscored() -> Column:
    return F.col("status") == "error"


def extraction_failed() -> Column:
    return is_positive() & (F.col("outcome") != "ok")


def build_outcomes(
    classified: DataFrame, extractor: Extractor, with_faults: bool = False
) -> DataFrame:
    """Return positive posts with their extraction results, plus unscored posts, which skip extraction."""
    text = F.col("text")
    text_columns = {
        "text": F.when(is_positive(), text),
        "_unscored_text": F.when(is_unscored(), text),
    }
    posts = classified.filter(is_positive() | is_unscored()).withColumns(text_columns)
    extracted = (
        extractor.extract(posts, with_faults=True)
        if with_faults
        else extractor.extract(posts)
    )
    return extracted.withColumn("text", F.coalesce(text, "_unscored_text")).drop(
        "_unscored_text"
    )


class OutcomeMetrics(ObservedMetrics):
    """Collects outcome counts during an existing action, avoiding an extra pass over the data."""

    def __init__(self) -> None:
        super().__init__(
            counts=F.array(
                *map(F.count_if, (is_positive(), is_unscored(), extraction_failed()))
            )
        )

    @property
    def counts(self) -> ReportCounts:
        return ReportCounts(*self["counts"])


def build_failure_records(
    outcomes: DataFrame,
    keep: Sequence[str] = ("msg_partition", "msg_offset", "id", "text"),
) -> DataFrame:
    """Return one ``schemas.FAILURES`` row per failed post. Requires outcomes built with ``with_faults=True``."""
    reason = F.when(is_unscored(), F.col("status")).otherwise(F.col("outcome"))
    details = F.map_from_arrays(
        F.lit(list(_FAILURE_DETAILS)), F.lit(list(_FAILURE_DETAILS.values()))
    )
    return outcomes.filter(is_unscored() | extraction_failed()).select(
        *keep,
        F.when(is_unscored(), "classify").otherwise("extract").alias("stage"),
        reason.alias("reason"),
        "http_status",
        "answer",
        F.coalesce(F.try_element_at(details, reason), reason).alias("detail"),
    )
