"""A write-ahead log that lets a report stream recover from interrupted runs and classifier failures.

Each numbered *unit* of work is either a micro-batch or a retry of posts that could not be scored.
A unit's outcomes are committed to the journal in a single write before its reports go to the sink, so
a restart replays the same reports without calling the models again. Unscored posts stay in the
journal and are retried on every later run until they are scored.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators.classify import Classifier, classify
from postsift.operators.outcomes import (
    OutcomeMetrics,
    ReportCounts,
    is_positive,
    build_outcomes,
)
from postsift.operators.reports import Extractor
from postsift.sources.storage import (
    SUCCESS_MARKER_OPTIONS,
    ScratchScope,
    exists,
    glob_paths,
    make_folder,
)
from postsift.streaming.runs import RunSummary, run_available_now

# A recovery entry's name ends with the number of the last unit whose unscored posts it retries.
_JOURNAL_ENTRY_RE = re.compile(r"(.*/(\d+)-(batch|recovery)-(\d+))/_SUCCESS")
_ENTRIES_PER_RECOVERY = 16


class _JournalEntry(NamedTuple):
    number: int
    kind: str
    source: int
    path: str


@dataclass(frozen=True)
class ReportStream:
    """Runs the classifier and extractor on a stream of posts, with its checkpoint and journal in ``folder``.

    ``deliver`` receives a unit's extracted positive posts and the unit number. It must be idempotent
    for a given number. Once a unit has a ``_DELIVERED`` marker, its ``kind=positive`` partition is
    no longer needed.
    """

    spark: SparkSession
    folder: str
    classifier: Classifier
    extractor: Extractor
    deliver: Callable[[DataFrame, int], object]

    def run(self, posts: DataFrame) -> RunSummary:
        """Recover pending work from previous runs, then process newly arrived posts."""
        committed_units = self._units()
        for unit in committed_units[-1:]:
            self._deliver(unit)
        unit_counts, recovered = self._recover(committed_units, posts.columns)
        committed_batch_ids = {
            unit.source for unit in committed_units if unit.kind == "batch"
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id in committed_batch_ids:
                # Consume the replayed batch so that Spark still updates the stream's state.
                batch_df.write.format("noop").mode("append").save()
            else:
                unit_counts.append(self._work(batch_df, "batch", batch_id))

        summary = run_available_now(
            self.spark, posts.writeStream.foreachBatch(process_batch), self.folder
        )
        return replace(
            summary,
            classifier_failures=sum(
                counts.classifier_failures for counts in unit_counts
            ),
            extractor_failures=sum(counts.extractor_failures for counts in unit_counts),
            recovered=recovered,
        )

    def _recover(
        self, units: list[_JournalEntry], columns: list[str]
    ) -> tuple[list[ReportCounts], int]:
        last_retried = max(
            (unit.source for unit in units if unit.kind == "recovery"), default=-1
        )
        pending = [
            unit
            for unit in units
            if unit.number > last_retried and exists(self.spark, _unscored_path(unit))
        ]
        unit_counts, recovered = [], 0
        for start in range(0, len(pending), _ENTRIES_PER_RECOVERY):
            group = pending[start : start + _ENTRIES_PER_RECOVERY]
            posts = self.spark.read.parquet(*map(_unscored_path, group)).select(columns)
            unit_counts.append(self._work(posts, "recovery", group[-1].number))
            recovered += posts.count() - unit_counts[-1].classifier_failures
        return unit_counts, recovered

    def _work(self, posts: DataFrame, kind: str, source: int) -> ReportCounts:
        used_numbers = [
            int(path.rpartition("/")[2].partition("-")[0])
            for path in glob_paths(self.spark, self.folder, "journal/*")
        ]
        number = max(source, max(used_numbers, default=-1) + 1)
        unit = _JournalEntry(
            number, kind, source, f"{self.folder}/journal/{number:010d}-{kind}-{source}"
        )
        metrics = OutcomeMetrics()
        with ScratchScope(self.spark):
            outcomes = metrics.over(
                build_outcomes(classify(posts, self.classifier), self.extractor)
            )
            labeled_df = outcomes.withColumn(
                "kind", F.when(is_positive(), "positive").otherwise("unscored")
            )
            labeled_df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(
                "kind"
            ).parquet(unit.path)
        self._deliver(unit)
        return metrics.counts

    def _deliver(self, unit: _JournalEntry) -> None:
        positives_path = f"{unit.path}/kind=positive"
        marker_path = f"{unit.path}/_DELIVERED"
        if exists(self.spark, positives_path) and not exists(self.spark, marker_path):
            with ScratchScope(self.spark):
                self.deliver(self.spark.read.parquet(positives_path), unit.number)
        make_folder(self.spark, marker_path)

    def _units(self) -> list[_JournalEntry]:
        """Return the committed journal entries in order."""
        matches = map(
            _JOURNAL_ENTRY_RE.fullmatch,
            glob_paths(self.spark, self.folder, "journal/*/_SUCCESS"),
        )
        return [
            _JournalEntry(int(match[2]), match[3], int(match[4]), match[1])
            for match in matches
        ]


def _unscored_path(unit: _JournalEntry) -> str:
    return f"{unit.path}/kind=unscored"
