"""Benchmark decontamination with spaced seeds, which match a passage even if some words were substituted.

A seed is the hash of the words selected by the ones in a mask such as ``11101111``. The masks are chosen
so that every overlap contains a seed with no substitutions (Kucherov et al., "Multiseed Lossless
Filtration"). Document seeds are joined with benchmark seeds, and the text around each hit is then
verified word by word. The implementation uses only native Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import words
from postsift.llm.frames import (
    attach,
    index_range,
    let,
    row_key,
    total,
    with_struct_fields,
)
from postsift.operators.columns import with_column_once

# The Bloom filter has at most 2**21 rows of two longs (32 MiB), regardless of the benchmark size.
_FILTER_CELL_BITS = 21
_FILTER_BITS_PER_SEED = 4


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` consecutive words of an item that match with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items with fewer than ``min_words`` words
    are ignored because they would match by chance. Masks that could miss an overlap raise ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("11101111", "1111010011", "11010011011")

    def __post_init__(self) -> None:
        if min(map(len, self.masks)) > self.min_words:
            raise ValueError(f"No mask fits into an item of {self.min_words} words.")
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatch_positions}."
                )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``overlaps``: the spans of each document that match an item of ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters and digits, lowercased for comparison and indexed from 0. There is one entry
    per item-to-document alignment that contains an overlap, spanning the first through the last matching
    window. Entries have the fields ``doc_start``, ``item_id``, ``item_start``, ``n_words`` and
    ``n_substituted``, and are sorted by them in that order.

    The array is empty for null or empty texts, and for all texts if the benchmark is empty. Ids may be null
    or duplicated on either side: every document row is returned, and benchmark items are deduplicated.
    """
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("*", row_key("item_id").alias("item"))
    )
    items = items.filter(F.size(words(F.col("text"))) >= rule.min_words)
    item_seeds = _generate_seeds(items, "item", rule.masks).withColumnRenamed(
        "position", "item_position"
    )
    doc_seeds = _generate_seeds(
        docs.select(row_key().alias("doc"), "text"), "doc", rule.masks
    )
    hits = _apply_bloom_filter(doc_seeds, item_seeds).join(item_seeds, "seed")
    joined, candidates_column = attach(
        docs, row_key(), _find_candidate_alignments(hits, items, rule)
    )

    def verify(doc_words: Column) -> Column:
        return F.sort_array(
            F.array_compact(
                F.transform(candidates_column, lambda x: _verify_overlap(doc_words, x))
            )
        )

    overlaps = F.when(
        F.col(candidates_column).isNotNull(), let(words(F.col("text")), verify)
    ).otherwise(F.array())
    return with_struct_fields(joined, F.struct(overlaps.alias("overlaps"))).drop(
        candidates_column
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the documents with no benchmark overlap, keeping their original columns."""
    with_overlaps = find_overlaps(
        docs.select("doc_id", "text", F.struct("*").alias("row")), benchmark, rule
    )
    return with_overlaps.filter(F.size("overlaps") == 0).select("row.*")


def _generate_seeds(texts: DataFrame, key: str, masks: tuple[str, ...]) -> DataFrame:
    """Generate one seed row per word ``position`` and mask. The steps compile to one loop over the word hashes."""
    hashes = F.col("hashes")
    position = F.col("position")
    hashed = with_column_once(
        texts,
        "hashes",
        F.transform(words(F.col("text")), lambda word: F.xxhash64(word)),
    )
    exploded = hashed.select(
        key, hashes, F.posexplode(hashes).alias("position", "word")
    )

    def compute_seed(mask_index: int, mask: str) -> Column:
        seed_hash = F.xxhash64(
            F.lit(mask_index),
            *(hashes[position + offset] for offset in _mask_offsets(mask)),
        )
        return F.when(position + len(mask) <= F.size(hashes), seed_hash)

    seeds = [compute_seed(mask_index, mask) for mask_index, mask in enumerate(masks)]
    return exploded.select(
        key, position, F.explode(F.array(*seeds)).alias("seed")
    ).filter(F.col("seed").isNotNull())


def _apply_bloom_filter(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Keep the seeds found in ``item_seeds``, plus a few false positives, to avoid shuffling all corpus seeds."""
    seed = F.col("seed")
    cell = F.shiftrightunsigned(seed, 64 - _FILTER_CELL_BITS).alias("cell")
    bit_positions = [
        F.shiftright(seed, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_FILTER_BITS_PER_SEED)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = item_seeds.groupBy(cell).agg(F.bit_or(bits).alias("bits"))
    probed = doc_seeds.select("*", cell).join(F.broadcast(bloom_filter), "cell")
    return probed.filter(F.col("bits").bitwiseAND(bits) == bits).drop("cell", "bits")


def _find_candidate_alignments(
    hits: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Collect each document's alignments that have a seed hit, with the item's words up to a window around the hits."""
    shift = (F.col("position") - F.col("item_position")).alias("shift")
    alignments = hits.groupBy("doc", "item", shift).agg(
        F.min("item_position").alias("first_hit"),
        F.max("item_position").alias("last_hit"),
    )
    start = F.greatest(F.col("first_hit") - rule.window, -F.col("shift"), F.lit(0))
    is_short = F.size("words") < rule.window
    candidate = F.struct(
        "item_id",
        start.alias("item_start"),
        (start + F.col("shift")).alias("doc_start"),
        F.slice("words", start + 1, F.col("last_hit") + rule.window - start).alias(
            "words"
        ),
        F.when(is_short, F.size("words")).otherwise(rule.window).alias("window"),
        F.when(is_short, 0).otherwise(rule.substitutions).alias("tolerated"),
    )
    with_words = alignments.join(
        items.select("item", "item_id", words(F.col("text")).alias("words")), "item"
    )
    return with_words.groupBy("doc").agg(F.collect_list(candidate))


def _verify_overlap(doc_words: Column, candidate: Column) -> Column:
    """Return the overlap for a candidate alignment, or null if no window matches."""

    def match_windows(mismatches: Column) -> Column:
        def count_mismatches(start: Column, length: Column) -> Column:
            return total(F.slice(mismatches, start + 1, length))

        def build_overlap(match_starts: Column) -> Column:
            first_start = F.array_min(match_starts)
            length = F.array_max(match_starts) - first_start + candidate.window
            overlap = F.struct(
                (candidate.doc_start + first_start).alias("doc_start"),
                candidate.item_id.alias("item_id"),
                (candidate.item_start + first_start).alias("item_start"),
                length.alias("n_words"),
                count_mismatches(first_start, length)
                .cast("int")
                .alias("n_substituted"),
            )
            return F.when(F.size(match_starts) > 0, overlap)

        starts = index_range(F.size(mismatches) - candidate.window + 1)
        return let(
            F.filter(
                starts,
                lambda i: count_mismatches(i, candidate.window) <= candidate.tolerated,
            ),
            build_overlap,
        )

    aligned_words = F.slice(doc_words, candidate.doc_start + 1, F.size(candidate.words))
    return let(
        F.transform(
            aligned_words, lambda word, i: (word != candidate.words[i]).cast("int")
        ),
        match_windows,
    )
