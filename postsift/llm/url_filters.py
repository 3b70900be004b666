"""URL filtering with allowlists and blocklists of any size, using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and the keys that share a prefix form
an interval. These intervals nest. A sweep line over their sorted endpoints maintains a stack of open
intervals, and each URL is matched to the stack at its position in the sort order. The first join finds the
rule hosts that match a URL's host or a parent domain, and the second finds those hosts' matching paths.
Both use only native Spark expressions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.llm.frames import (
    index_range,
    empty_if_null,
    materialize,
    unique_column_name,
    with_struct_fields,
)
from postsift.operators.lookup import LookupTable
from postsift.session import get_task_count
from postsift.sources.storage import ObservedMetrics

ALLOW, BLOCK = "allow", "block"
RULES_PER_RANGE = 20_000
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SPLITTER_BYTES = 256
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from a small set of (verdict, host, path) tuples."""
    rows = [F.struct(*map(F.lit, rule)) for rule in rules]
    rule_array = F.array(*rows).cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_range: int = RULES_PER_RANGE,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the best matching ``rule`` and the ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path follows it, up to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest match wins; ties go to the longer host,
    then to a block rule. If no rule matches, ``rule`` is null and the verdict is ``default``. A null rule
    path is treated as empty, and rules without a host or verdict are ignored. Duplicate URLs are evaluated
    once, but all rows are returned. Either input may be empty.
    """
    valid_rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
    valid_rules = valid_rules.groupBy(
        _ascii_lower(F.col("host")).alias("host"), empty_if_null("path").alias("path")
    )
    metrics = ObservedMetrics(rules=F.count("*"))
    valid_rules = materialize(
        metrics.over(valid_rules.agg(F.max("verdict").alias("verdict")))
    )
    num_ranges = min(
        math.ceil(metrics["rules"] / rules_per_range),
        get_task_count(pages.sparkSession),
    )

    url = F.make_valid_utf8(empty_if_null("url"))
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    parsed = pages.withColumns({"host": host, "path": path})
    distinct_urls = parsed.select("host", "path").distinct()

    host_prefixes = valid_rules.select(
        _host_key("host").alias("key"), F.col("host").alias("entry")
    ).distinct()
    host_matches = _range_join(
        distinct_urls.withColumn("key", _host_key("host")), host_prefixes, num_ranges
    )

    host_path = F.concat("host", "path")
    entry = F.struct(
        F.length(host_path).alias("length"),
        F.length("host").alias("host_length"),
        host_path.alias("rule"),
        "verdict",
    )
    path_prefixes = valid_rules.select(
        _path_key("host").alias("key"), entry.alias("entry")
    )
    matches = _range_join(
        host_matches.select("host", "path", _path_key("entry").alias("key")),
        path_prefixes,
        num_ranges,
    )

    join_key = unique_column_name(parsed, "_key")
    match_col = unique_column_name(parsed, "_winner")
    best_matches = LookupTable(
        matches.groupBy(host_path.alias(join_key)).agg(F.max("entry").alias(match_col)),
        join_key,
    )
    verdict = F.coalesce(F.col(match_col).verdict, F.lit(default))
    decision = F.struct(F.col(match_col).rule.alias("rule"), verdict.alias("verdict"))
    return with_struct_fields(
        best_matches.attach(parsed.withColumn(join_key, host_path)), decision
    ).drop(join_key, match_col)


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host_col: str) -> Column:
    """Map ``www.example.com`` to ``com.example.www.``. The trailing dot stops ``example`` matching ``examples``."""
    return F.concat(
        F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit(".")
    ).cast("binary")


def _path_key(host_col: str) -> Column:
    return F.concat(_host_key(host_col), F.lit(b"/"), F.col("path").cast("binary"))


def _range_join(probes: DataFrame, prefixes: DataFrame, num_ranges: int) -> DataFrame:
    """Join each probe row to the ``entry`` of every prefix of its ``key``. The prefixes must be distinct.

    The key space is partitioned into ranges with roughly equal numbers of prefixes. Each range's probe rows
    are salted into a number of slices proportional to their share of all probe rows, and the range's stacks
    are replicated to each slice, so a skewed host or domain cannot overload a task.
    """
    sample = prefixes.orderBy(F.xxhash64("key")).limit(max(num_ranges - 1, 0))
    splitters = sorted(
        {
            bytes(key)
            for (key,) in sample.select(
                F.substring("key", 1, _SPLITTER_BYTES)
            ).collect()
        }
    )
    probes = materialize(
        probes.withColumn("range", _find_range_index(F.col("key"), splitters))
    )
    probe_counts = dict(probes.groupBy("range").count().collect())
    rows_per_slice = max(
        1, sum(probe_counts.values()) / get_task_count(probes.sparkSession)
    )
    slice_counts = [
        math.ceil(probe_counts.get(range_id, 0) / rows_per_slice)
        for range_id in range(len(splitters) + 1)
    ]
    num_slices = F.lit(slice_counts)[F.col("range")]

    stacks = _build_prefix_stacks(prefixes, splitters).withColumn(
        "slice", F.explode(index_range(num_slices))
    )
    salted_probes = probes.withColumn(
        "slice", F.pmod(F.xxhash64(*probes.columns), num_slices)
    )
    is_probe = F.col("stack").isNull()
    window = (
        Window.partitionBy("range", "slice")
        .orderBy("key", is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = stacks.unionByName(salted_probes, allowMissingColumns=True)
    probes_with_stack = merged.withColumn(
        "active", F.last("stack", ignorenulls=True).over(window)
    ).filter(is_probe)
    return probes_with_stack.select(
        *probes.drop("key", "range").columns, F.explode("active").alias("entry")
    )


def _build_prefix_stacks(prefixes: DataFrame, splitters: list[bytes]) -> DataFrame:
    """For each ``range``, return every interval endpoint ``key`` with the ``stack`` of intervals open after it."""
    start = F.col("key")
    end = F.concat("key", F.lit(_UPPER_BOUND_SENTINEL))
    range_ids = F.sequence(
        _find_range_index(start, splitters), _find_range_index(end, splitters)
    )
    endpoints = [
        F.struct(key.alias("key"), F.lit(step).alias("step"))
        for key, step in ((start, 1), (end, -1))
    ]
    events = prefixes.withColumn("range", F.explode(range_ids)).select(
        "range", "entry", F.inline(F.array(*endpoints))
    )

    window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    metrics = ObservedMetrics(deepest=F.coalesce(F.max("depth"), F.lit(1)))
    events = materialize(
        metrics.over(events.withColumn("depth", F.sum("step").over(window).cast("int")))
    )
    # Each stack level holds the interval most recently pushed at that depth.
    levels = [
        F.last(
            F.when((F.col("step") == 1) & (F.col("depth") == level), F.col("entry")),
            ignorenulls=True,
        ).over(window)
        for level in range(1, metrics["deepest"] + 1)
    ]
    return events.select(
        "range", "key", F.slice(F.array(*levels), 1, F.col("depth")).alias("stack")
    )


def _find_range_index(key: Column, splitters: list[bytes]) -> Column:
    """Return the number of splitters less than or equal to the key, using binary search."""
    if not splitters:
        return F.lit(0)
    steps = F.lit(
        [1 << power for power in reversed(range(len(splitters).bit_length()))]
    )
    bounds = F.array(*map(F.lit, splitters))
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds, acc + step - 1) <= key, acc + step
        ).otherwise(acc),
    )
