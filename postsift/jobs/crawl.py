"""Crawl job that extracts posts from stored pages into daily CSV files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.times import DateRange, utc_date
from postsift.operators.markup import Layout
from postsift.operators.pages import (
    SEARCH_RESULTS_LAYOUT,
    assemble_posts,
    find_wrappers,
)
from postsift.sources.daily_csv import DailyCsv
from postsift.sources.storage import ObservedMetrics


@dataclass(frozen=True)
class CrawlCounts:
    """Counts of wrapper elements found and of non-empty posts written."""

    wrappers: int
    posts: int


def crawl(
    pages: DataFrame,
    output_dir: str,
    days: date | DateRange | None = None,
    layout: Layout = SEARCH_RESULTS_LAYOUT,
) -> CrawlCounts:
    """Extract posts and write them to ``output_dir``, optionally limited to pages fetched on ``days``.

    Each date partition with input pages is fully overwritten. Other partitions are unchanged.
    """
    days = days and DateRange.of(days)
    if days:
        pages = pages.filter(days.hold_instant(F.col("fetched_at")))
    dated_pages = pages.select(utc_date(F.col("fetched_at")).alias("run_date"), "html")
    wrappers = assemble_posts(
        find_wrappers(dated_pages, layout, keep_empty=True), layout.step
    )
    if not days or days.first != days.last:
        # Rebalance to avoid one small file per task per date. Spark splits oversized partitions.
        wrappers = wrappers.hint("rebalance", "run_date")

    has_text = F.col("text") != ""
    metrics = ObservedMetrics(
        wrappers=F.count("pos"),
        posts=F.count_if(has_text),
        empty_days=F.array_except(
            F.collect_set("run_date"),
            F.collect_set(F.when(has_text, F.col("run_date"))),
        ),
    )
    daily_csv = DailyCsv(pages.sparkSession, output_dir)
    daily_csv.write(metrics.over(wrappers).filter(has_text))
    for day in filter(daily_csv.has_day, metrics["empty_days"]):
        daily_csv.write_empty_day(day)
    return CrawlCounts(metrics["wrappers"], metrics["posts"])
