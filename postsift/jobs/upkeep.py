"""Maintenance jobs for the report table. Each can be interrupted at any point and safely rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift import schemas
from postsift.operators.classify import Classifier, classify
from postsift.operators.reports import apply_repairs, deduplicate_reports, find_repairs
from postsift.sources.storage import ScratchScope, ObservedMetrics, stage
from postsift.sources.tables import FileTable
from postsift.sources.versioned import VersionedTable

COMPACTED_REPORTS_SCHEMA = f"{schemas.REPORTS}, COPIES bigint"
REPAIRABLE_REPORTS_SCHEMA = f"{schemas.REPORTS}, REPAIRED boolean"


def compact_reports(reports: DataFrame, target_table: VersionedTable) -> None:
    """Deduplicate reports to one row per message and overwrite a table with ``COMPACTED_REPORTS_SCHEMA``."""
    target_table.replace(deduplicate_reports(reports))


def repair_reports(table: VersionedTable, replies: DataFrame) -> bool:
    """Use successful calls to backfill reports that fell back to ``None``. Return True if any changed.

    The table uses ``REPAIRABLE_REPORTS_SCHEMA``. The report jobs can keep appending to it.
    """
    reports = table.read().fillna({"REPAIRED": False})
    with ScratchScope(table.spark):
        repairs = find_repairs(reports, replies)
        if repairs.table.isEmpty():
            return False
        table.replace(apply_repairs(reports, repairs))
    return True


def rescore_reports(
    table: VersionedTable, classifier: Classifier, withdrawn_table: FileTable
) -> int:
    """Rescore the stored reports, move the negatives to ``withdrawn_table`` and return the number moved.

    Extraction is not rerun, and reports that the new model fails to score are left unchanged. Withdrawn
    rows keep their old confidence. They are appended under the table's next version before that version
    is written, so a run interrupted between the two writes neither loses nor duplicates them.
    """
    version = table.next_version()
    reports = table.read(before=version)
    is_positive = F.col("prediction") == 1
    with ScratchScope(table.spark):
        rescored = classify(
            reports.withColumnRenamed("CONFIDENCE", "old"), classifier, "TWEET"
        ).withColumns(
            {
                "new": F.when(is_positive, F.col("confidence").cast("float")).otherwise(
                    F.col("old")
                ),
                "stays": is_positive | (F.col("status") == "error"),
            }
        )
        keep = F.col("stays")
        counts = ObservedMetrics(
            withdrawn=F.count_if(~keep),
            updated=F.count_if(~F.col("new").eqNullSafe(F.col("old"))),
        )
        rescored = stage(counts.over(rescored.drop("confidence")))

        def to_report_schema(df: DataFrame, confidence_column: str) -> DataFrame:
            return df.withColumnRenamed(confidence_column, "CONFIDENCE").select(
                reports.columns
            )

        if counts["withdrawn"]:
            withdrawn_table.append_batch(
                to_report_schema(rescored.filter(~keep), "old"), version
            )
        if counts["withdrawn"] or counts["updated"]:
            table.replace(to_report_schema(rescored.filter(keep), "new"), version)
    return counts["withdrawn"]
