"""Build training batches from length buckets whose boundaries minimize padding.

Every sequence is padded to its bucket's length. Boundaries are chosen by dynamic programming over the
length histogram, which has at most one row per possible length regardless of corpus size. Each bucket's
sequences are then ranked in a deterministic pseudorandom order and split into full batches.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.llm.frames import index_range, materialize, with_exclusive_prefix_sum

MAX_LENGTH = 4096
BUCKETS = 16
TOKEN_BUDGET = 65_536


def find_optimal_boundaries(
    histogram: Mapping[int, int], num_buckets: int
) -> list[int]:
    """Return up to ``num_buckets`` bucket lengths that minimize padding, given the sequence count per length.

    Ties are broken in favor of lower boundaries, comparing from the longest bucket down.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    num_buckets = min(num_buckets, len(lengths))
    # min_cost[k, j] is the minimum padded size of the sequences with the j shortest lengths, using k buckets.
    min_cost = np.full((num_buckets + 1, len(cum_counts)), np.iinfo(np.int64).max // 2)
    min_cost[:, 0] = 0
    split_points = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (cum_counts[end] - cum_counts[:end])
        min_cost[1:, end], split_points[1:, end] = costs.min(axis=1), costs.argmin(
            axis=1
        )
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = split_points[num_buckets + 1 - len(boundaries), end]
    return boundaries[::-1]


def pack_sequences(
    docs: DataFrame,
    n_tokens: Column,
    max_length: int = MAX_LENGTH,
    num_buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Split documents into sequences and assign each to a batch of at most ``token_budget`` padded tokens.

    Each document's ``n_tokens`` tokens plus an end token are split into sequences of at most ``max_length``.
    Returns one row per sequence: ``doc_id``, ``first_token``, ``n_tokens``, ``bucket_length``,
    ``n_padding``, ``batch_id`` and ``slot``. Batch ids are consecutive from 0. Each batch draws from a
    single bucket, and only the last batch of a bucket can be partial.

    Null or empty text yields a sequence containing only the end token. Rows with duplicate or null ids are
    all packed, other columns are ignored, and empty input gives an empty result. The result depends only
    on the ids and lengths, not on input partitioning.
    """
    if num_buckets < 1 or not 0 < max_length <= token_budget:
        raise ValueError(
            "Use at least one bucket, and a budget that holds a sequence of the greatest length."
        )
    start, size = F.col("first_token"), F.col("size")
    doc_sizes = docs.select(
        "doc_id",
        F.explode(F.array(F.zeroifnull(n_tokens).cast("bigint") + 1)).alias("size"),
    )
    chunks = doc_sizes.withColumn(
        "first_token", F.explode(F.sequence(F.lit(0), size - 1, F.lit(max_length)))
    )
    sequences = materialize(
        chunks.select(
            "doc_id", start, F.least(size - start, F.lit(max_length)).alias("n_tokens")
        )
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    layout = _build_bucket_layout(
        histogram,
        find_optimal_boundaries(histogram, num_buckets) or [max_length],
        token_budget,
    )

    # Duplicate sequences have no tiebreaker, so rank them as one row that spans several slots.
    distinct = sequences.groupBy(*sequences.columns).agg(F.count("*").alias("copies"))
    bucket = F.size(F.filter(layout, lambda spec: spec.length < F.col("n_tokens")))
    bucketed = distinct.withColumns(
        {"bucket": bucket, "draw": F.xxhash64(*sequences.columns)}
    )
    ranked = with_exclusive_prefix_sum(
        bucketed, "bucket", ["draw", *sequences.columns], F.col("copies"), "earlier"
    )
    spec = layout[F.col("bucket")]
    rank = F.col("earlier") + F.col("copy")
    return ranked.withColumn("copy", F.explode(index_range(F.col("copies")))).select(
        *sequences.columns,
        spec.length.alias("bucket_length"),
        (spec.length - F.col("n_tokens")).alias("n_padding"),
        (spec.first_batch + F.call_function("div", rank, spec.slots)).alias("batch_id"),
        (rank % spec.slots).alias("slot"),
    )


def _build_bucket_layout(
    histogram: Mapping[int, int], boundaries: list[int], token_budget: int
) -> Column:
    """Build an array of per-bucket structs: ``length``, ``slots`` (batch size) and ``first_batch`` (first batch id)."""
    specs, n_batches = [], 0
    for prev_length, length in zip([0, *boundaries], boundaries):
        spec = {
            "length": length,
            "slots": token_budget // length,
            "first_batch": n_batches,
        }
        specs.append(
            F.struct(
                *(
                    F.lit(value).cast("bigint").alias(name)
                    for name, value in spec.items()
                )
            )
        )
        n_batches += math.ceil(
            sum(histogram.get(size, 0) for size in range(prev_length + 1, length + 1))
            / spec["slots"]
        )
    return F.array(*specs)
