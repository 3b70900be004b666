"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel).

The corpus is its own reference. Parsing every document against every reference block would be
quadratic, so the corpus is partitioned such that only one block can contain a long match for any position.
Each window of ``min_words`` words has an *anchor*: its minimizer, or smallest n-gram hash. Consecutive
windows with the same anchor form an *excerpt*, and excerpts are partitioned into blocks by anchor. Identical
windows share an anchor, so parsing an excerpt against its own block is equivalent to parsing against all blocks.

Each block is indexed with a suffix array and parsed greedily, comparing words rather than hashes. A skewed
anchor, too frequent for one block, is salted across several. Those blocks emit digests of their windows with
that anchor, and windows with no match in their own block are joined against these digests.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.llm.arrays import (
    Words,
    to_list_array,
    lengths_to_offsets,
    owners,
    iter_chunk_slices,
    concat_ranges,
    run_start_mask,
)
from postsift.llm.frames import (
    keep_at_most_two_copies,
    attach,
    has_skewed_id,
    join_skewed_totals,
    let,
    row_key,
    materialize,
    split_words,
    with_struct_fields,
)
from postsift.session import get_task_count
from postsift.sources.storage import ObservedMetrics

MIN_WORDS = 35
MAX_ANCHOR_COPIES = 1024
_EXCERPTS_PER_BLOCK = 16_384
_PARSED_SCHEMA = "doc binary, doc_id bigint, start int, n_words int, source_doc_id bigint, source_start int, digest binary"


def find_repeated_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_anchor_copies: int = MAX_ANCHOR_COPIES,
) -> DataFrame:
    """Return repeated substrings of at least ``min_words`` words, each with the position of another occurrence.

    The columns are ``doc_id``, ``start``, ``n_words``, ``source_doc_id`` and ``source_start``, with zero-based
    word offsets. These factors may overlap, and together cover exactly what ``remove_repeated_substrings``
    removes. Large groups of rows with the same id and text are reduced to two representatives.
    """
    return _find_factors(docs, min_words, max_anchor_copies).drop("doc")


def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_anchor_copies: int = MAX_ANCHOR_COPIES,
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs at another position.

    All occurrences are removed, including repeats within a document, and windows are matched on the original
    input. Adds ``n_words``, ``n_removed``, ``spans`` (the ``start`` and exclusive ``end`` word offsets of each
    removed span) and ``kept_text``, the remaining words joined by single spaces.

    Words are split on ASCII whitespace and compared without normalization. A null text has no words and an
    empty ``kept_text``. Ids may be null or duplicated: each row is a separate document, so duplicate rows
    match each other. Empty input returns an empty result. ``max_anchor_copies`` limits the block size and
    does not affect the result.
    """
    factors = _find_factors(docs, min_words, max_anchor_copies)
    bounds = F.array("start", F.col("start") + F.col("n_words"))
    bounds_by_doc = factors.groupBy("doc").agg(F.flatten(F.collect_set(bounds)))
    joined_df, bounds_col = attach(docs, row_key(), bounds_by_doc, expect_few=False)

    @F.arrow_udf(
        "n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept_text string"
    )
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, factor_bounds in batches:
            yield from (
                _remove_spans(texts[chunk], factor_bounds[chunk])
                for chunk in iter_chunk_slices(texts)
            )

    return with_struct_fields(joined_df, remove_spans_udf("text", bounds_col)).drop(
        bounds_col
    )


def _find_factors(docs: DataFrame, min_words: int, max_anchor_copies: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("A window needs at least one word.")
    texts = docs.select(row_key().alias("doc"), F.col("doc_id").cast("bigint"), "text")
    if has_skewed_id(texts):
        texts = keep_at_most_two_copies(texts)
    candidates = _find_candidate_excerpts(texts, min_words, max_anchor_copies)
    joined_df, excerpts_col = attach(texts, F.col("doc"), candidates, expect_few=False)

    def extract_excerpts(words: Column) -> Column:
        def with_text(excerpt: Column) -> Column:
            return excerpt.withField(
                "text",
                F.array_join(F.slice(words, excerpt.start + 1, excerpt.words), " "),
            )

        return F.transform(excerpts_col, with_text)

    excerpts = joined_df.filter(F.col(excerpts_col).isNotNull())
    excerpts = excerpts.select(
        "doc", "doc_id", F.inline(let(split_words(F.col("text")), extract_excerpts))
    )
    parsed = materialize(
        excerpts.groupBy("block").applyInArrow(
            lambda block: _parse(block, min_words), _PARSED_SCHEMA
        )
    )
    is_factor = F.col("digest").isNull()
    return (
        parsed.filter(is_factor)
        .drop("digest")
        .unionByName(_match_across_blocks(parsed.filter(~is_factor), min_words))
    )


def _find_candidate_excerpts(
    texts: DataFrame, min_words: int, max_anchor_copies: int
) -> DataFrame:
    """Collect each document's candidate excerpts, those whose anchor occurs more than once.

    Each has a ``start``, a length in ``words``, a ``block``, and ``is_spread``, which is true if its anchor is salted.
    """

    def generate_excerpts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _split_by_anchor(batch[chunk], min_words)
                for chunk in iter_chunk_slices(batch["text"])
            )

    metrics = ObservedMetrics(excerpts=F.count("*"))
    schema = "doc binary, start int, words int, anchor bigint, sightings int"
    excerpts = materialize(
        metrics.over(texts.select("doc", "text").mapInArrow(generate_excerpts, schema))
    )
    num_blocks = max(
        math.ceil(metrics["excerpts"] / _EXCERPTS_PER_BLOCK),
        get_task_count(texts.sparkSession),
    )
    anchor_counts = (
        excerpts.groupBy("anchor")
        .agg(F.sum("sightings").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    num_salts = F.ceil(F.col("copies") / max_anchor_copies)
    block = F.pmod(
        F.xxhash64("anchor", F.pmod(F.xxhash64("doc", "start"), num_salts)), num_blocks
    )
    candidate = F.struct(
        "start", "words", block.alias("block"), (num_salts > 1).alias("is_spread")
    )
    return (
        join_skewed_totals(excerpts, anchor_counts, "anchor")
        .groupBy("doc")
        .agg(F.collect_set(candidate))
    )


def _split_by_anchor(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Split the texts into excerpts. ``sightings`` counts the anchor's occurrences in its excerpt, capped at 2."""
    words = Words.of(batch["text"])
    # Longer n-grams have fewer chance matches; shorter ones produce fewer, longer excerpts.
    ngram_size = math.ceil(min_words / 4)
    ngram_hashes = words.gram_hashes(ngram_size)
    ngrams_per_window = min_words - ngram_size + 1
    windows_per_text = np.maximum(words.counts - min_words + 1, 0)
    positions = concat_ranges(words.bounds[:-1], windows_per_text)
    rows = owners(windows_per_text)
    anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[positions]

    # A run exceeds ngrams_per_window windows only in periodic text. Split such runs to keep excerpts short.
    run_lengths = np.diff(
        np.flatnonzero(run_start_mask(anchors, rows)), append=len(positions)
    )
    excerpt_starts = np.flatnonzero(
        concat_ranges(np.zeros_like(run_lengths), run_lengths) % ngrams_per_window == 0
    )
    window_counts = np.diff(excerpt_starts, append=len(positions))
    positions = positions[excerpt_starts]
    rows = rows[excerpt_starts]
    anchors = anchors[excerpt_starts]

    ngram_counts = window_counts + ngrams_per_window - 1
    is_anchor = ngram_hashes[concat_ranges(positions, ngram_counts)] == np.repeat(
        anchors, ngram_counts
    )
    anchor_counts = np.diff(
        np.searchsorted(np.flatnonzero(is_anchor), lengths_to_offsets(ngram_counts))
    )
    return pa.record_batch(
        {
            "doc": batch["doc"].take(rows),
            "start": (positions - words.bounds[rows]).astype(np.int32),
            "words": (window_counts + min_words - 1).astype(np.int32),
            "anchor": anchors.view(np.int64),
            "sightings": np.minimum(anchor_counts, 2).astype(np.int32),
        }
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


class _SuffixArray:
    """Suffix array over a block's excerpts. Only suffixes of at least ``min_words`` words are indexed."""

    def __init__(self, words: Words, min_words: int):
        counts = words.counts
        max_length = words.counts.max()
        self.per_excerpt = counts - min_words + 1
        self.excerpts = owners(self.per_excerpt)
        self.offsets = concat_ranges(np.zeros_like(counts), self.per_excerpt)
        # Pad each excerpt with a unique negative sentinel so that no match extends past its end.
        padded = np.repeat(
            ~np.arange(len(counts), dtype=np.int32)[:, None], 2 * max_length, axis=1
        )
        padded[owners(counts), concat_ranges(np.zeros_like(counts), counts)] = (
            words.ids()
        )
        self._suffixes = sliding_window_view(padded, max_length + 1, axis=1)[
            self.excerpts, self.offsets
        ]
        self._order = np.argsort(
            self._suffixes.view(f"S{4 * (max_length + 1)}")[:, 0], kind="stable"
        )
        self._ranks = np.argsort(self._order)

    def longest_matches(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each suffix, return the other suffix with the longest common prefix, and that prefix's length."""
        rank_offsets = np.array([[-1], [1]])
        neighbours = self._order[
            (self._ranks[suffixes] + rank_offsets) % len(self._order)
        ]
        # If there is only one suffix, it is compared with itself. With no mismatch, argmax correctly returns 0.
        lengths = np.argmax(
            self._suffixes[neighbours] != self._suffixes[suffixes], axis=2
        )
        return np.where(lengths[0] >= lengths[1], *neighbours), lengths.max(axis=0)

    def distinct_windows(self, excerpt_mask: np.ndarray, width: int) -> np.ndarray:
        """Return one suffix per distinct window in the excerpts selected by ``excerpt_mask``."""
        selected = self._order[excerpt_mask[self.excerpts[self._order]]]
        return selected[run_start_mask(*self._suffixes[selected, :width].T)]


def _parse(block: pa.Table, min_words: int) -> pa.Table:
    """Return the block's long factors, followed by its distinct salted-anchor windows, each with a ``digest``."""
    block = block.sort_by([("doc", "ascending"), ("start", "ascending")])
    words = Words.of(block["text"].combine_chunks())
    index = _SuffixArray(words, min_words)
    factors = _factorize(index, min_words)
    windows = index.distinct_windows(block["is_spread"].to_numpy(), min_words)
    digests = _hash_windows(
        words, words.bounds[index.excerpts[windows]] + index.offsets[windows], min_words
    )
    targets, sources, lengths = np.hstack(
        [factors, [windows, *index.longest_matches(windows)]]
    )
    starts = (block["start"].to_numpy()[index.excerpts] + index.offsets).astype(
        np.int32
    )
    return pa.table(
        {
            "doc": block["doc"].take(index.excerpts[targets]),
            "doc_id": block["doc_id"].take(index.excerpts[targets]),
            "start": starts[targets],
            "n_words": lengths.astype(np.int32),
            "source_doc_id": block["doc_id"].take(index.excerpts[sources]),
            "source_start": starts[sources],
            "digest": pa.array([None] * factors.shape[1] + digests, pa.binary()),
        }
    )


def _factorize(index: _SuffixArray, min_words: int) -> np.ndarray:
    """Greedily parse left to right, vectorized across excerpts. Return rows of suffixes, sources and lengths."""
    bounds = lengths_to_offsets(index.per_excerpt)
    cursors = bounds[:-1]
    ends = bounds[1:]
    factors = []
    while len(cursors):
        sources, lengths = index.longest_matches(cursors)
        is_long_match = lengths >= min_words
        factors.append(np.stack([cursors, sources, lengths])[:, is_long_match])
        # Skipping to the end of a factor would miss matches that start inside it and extend past it.
        # Resume at the first window that the factor does not fully cover.
        cursors = cursors + np.where(is_long_match, lengths - min_words + 1, 1)
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
    return np.hstack(factors)


def _hash_windows(words: Words, places: np.ndarray, width: int) -> list[bytes]:
    hashes = words.gram_hashes(1) if len(places) else None
    return [
        xxhash.xxh3_128_digest(hashes[start : start + width])
        for start in places.tolist()
    ]


def _match_across_blocks(windows: DataFrame, min_words: int) -> DataFrame:
    """Return a factor for each window that has no match in its own block but shares a digest with another block."""
    position = F.struct("doc_id", "start")
    digest_stats = windows.groupBy("digest").agg(
        F.count("*").alias("blocks"),
        F.min(position).alias("one"),
        F.max(position).alias("other"),
    )
    source = F.when(position == F.col("one"), F.col("other")).otherwise(F.col("one"))
    unmatched = windows.filter(F.col("n_words") < min_words)
    return unmatched.join(digest_stats.filter(F.col("blocks") > 1), "digest").select(
        "doc",
        "doc_id",
        "start",
        F.lit(min_words).alias("n_words"),
        source.doc_id.alias("source_doc_id"),
        source.start.alias("source_start"),
    )


def _remove_spans(texts: pa.Array, factor_bounds: pa.ListArray) -> pa.StructArray:
    """Merge each text's factors, given as alternating start and end offsets, into spans and remove their words."""
    words = Words.of(texts)
    positions = factor_bounds.flatten().to_numpy() + np.repeat(
        words.bounds[:-1], factor_bounds.value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(positions[i::2], minlength=len(words.values) + 1) for i in (0, 1)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    rows = owners(words.counts)
    n_removed = np.bincount(rows[is_removed], minlength=len(texts))

    run_starts = np.flatnonzero(run_start_mask(is_removed, rows))
    starts = run_starts[is_removed[run_starts]]
    ends = np.append(run_starts, len(rows))[1:][is_removed[run_starts]]
    text_offsets = words.bounds[rows[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    remaining_words = to_list_array(
        words.values.filter(~is_removed), words.counts - n_removed
    )
    return pa.StructArray.from_arrays(
        [
            words.counts,
            n_removed,
            to_list_array(spans, np.bincount(rows[starts], minlength=len(texts))),
            pc.binary_join(remaining_words, pa.scalar(" ", words.values.type)),
        ],
        ["n_words", "n_removed", "spans", "kept_text"],
    )
