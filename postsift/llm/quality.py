"""Quality filtering with fixed length and repetition thresholds, then a likelihood ratio of hashed n-grams.

Two multinomials over hashed unigrams and bigrams are fitted, one on the trusted documents and one on
the full raw corpus (Xie et al., "Data Selection for Language Models via Importance Resampling").
A document's score is the mean log-ratio of its n-grams. There is no sampling: every document is counted
and compared with the same threshold. Everything runs as native Spark expressions, and scoring
requires no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.llm.frames import (
    WORD_PATTERN,
    attach,
    let,
    empty_if_null,
    split_words,
    total,
    with_struct_fields,
)
from postsift.operators.columns import with_column_once

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL = r"[#*$%&|<>]"
# To pass, a document's typical n-gram must be at least two thirds as likely in trusted text as in raw text.
MIN_LOG_RATIO = math.log(2 / 3)
# Case and punctuation are strong quality signals, so punctuation runs are tokens and case is preserved.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
_MAX_BUCKETS = 1 << 20
_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class QualityModel:
    """Log-ratios of each hash bucket's probability in trusted text to its probability in raw text."""

    log_ratios: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log-ratio of the text's unigrams and bigrams, or 0 if it has none."""
        weights = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")

        def score_tokens(tokens: Column) -> Column:
            def get_weight(token: Column, i: Column) -> Column:
                unigram, bigram = _ngram_buckets(
                    token, F.get(tokens, i - 1), len(self.log_ratios)
                )
                return F.get(weights, unigram) + F.get(weights, bigram)

            total_weight = F.aggregate(
                F.transform(tokens, get_weight),
                F.lit(0.0),
                lambda acc, weight: acc + weight,
            )
            return total_weight / F.greatest(2 * F.size(tokens), F.lit(1))

        return let(_tokenize(text), score_tokens)


def hash_ngrams(docs: DataFrame, buckets: int, *keep: str) -> DataFrame:
    """Return the ``keep`` columns and hash ``bucket`` for each n-gram. Compiles to a single loop over each text's tokens."""
    tokenized = with_column_once(docs, "tokens", _tokenize(F.col("text")))
    exploded = tokenized.select(
        *keep, "tokens", F.posexplode("tokens").alias("at", "token")
    )
    bucket_ids = _ngram_buckets(
        F.col("token"), F.get("tokens", F.col("at") - 1), buckets
    )
    return exploded.select(*keep, F.explode(F.array(*bucket_ids)).alias("bucket"))


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, buckets: int = 16_384, prior: float = 10.0
) -> QualityModel:
    """Fit the model in one pass, counting n-grams in all ``docs`` and in those whose ``doc_id`` is in ``trusted``.

    Each bucket's trusted count is compared with the count expected from the raw corpus. Both are smoothed
    by adding ``prior``, so sparse buckets get weights near 0. Duplicate documents are counted each time,
    duplicate or null trusted ids have no effect, and all weights are 0 if there is no trusted text.
    Only the two counts per bucket are collected to the driver.
    """
    if not 0 < buckets <= _MAX_BUCKETS or buckets.bit_count() > 1 or prior <= 0:
        raise ValueError(
            f"Use a positive prior, and a power of two up to {_MAX_BUCKETS} as the number of buckets."
        )
    trusted_ids = (
        trusted.select("doc_id").distinct().withColumn("is_trusted", F.lit(True))
    )
    labeled, is_trusted = attach(
        docs.select("doc_id", "text"), F.col("doc_id"), trusted_ids
    )
    ngrams = hash_ngrams(labeled, buckets, is_trusted)
    counts = (
        ngrams.groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count(is_trusted).alias("target"))
        .collect()
    )
    trusted_fraction = sum(row.target for row in counts) / max(
        1, sum(row.raw for row in counts)
    )
    log_ratios = [0.0] * buckets
    for bucket, raw_count, trusted_count in counts:
        log_ratios[bucket] = round(
            math.log((trusted_count + prior) / (raw_count * trusted_fraction + prior)),
            4,
        )
    return QualityModel(tuple(log_ratios))


def evaluate_quality(
    docs: DataFrame, model: QualityModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a three-word window that occurs more than once in the text
    - ``base_failed``: there are fewer than 50 words, or more than half of them are repeated
    - ``log_ratio``: the model's score
    - ``kept``: the base rules pass and the score is at least ``min_log_ratio``

    Null text is treated as empty and is not kept. Each row is evaluated independently and in full,
    regardless of id or length, so duplicate rows are preserved and empty input gives an empty result.
    """
    with_metrics = with_struct_fields(
        docs, _compute_metrics(empty_if_null("text"), model)
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    passed = ~base_failed & (F.col("log_ratio") >= min_log_ratio)
    return with_metrics.withColumns({"base_failed": base_failed, "kept": passed})


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with the input columns unchanged."""
    evaluated = evaluate_quality(
        docs.select("text", F.struct("*").alias("row")), model, min_log_ratio
    )
    return evaluated.filter("kept").select("row.*")


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(empty_if_null(text), F.lit(_TOKEN_PATTERN), 0)


def _ngram_buckets(
    token: Column, prev_token: Column, buckets: int
) -> tuple[Column, Column]:
    """Return the buckets of a token's unigram and of the bigram ending at it. ``prev_token`` is null for the first token."""
    return F.hash(token).bitwiseAND(buckets - 1), F.xxhash64(
        prev_token, token
    ).bitwiseAND(buckets - 1).cast("int")


def _compute_metrics(text: Column, model: QualityModel) -> Column:
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": let(
                nonblank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        fields = [count.cast("bigint").alias(name) for name, count in counts.items()]
        return F.struct(*fields, model.score(text).alias("log_ratio"))

    return let(split_words(text), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Sorting makes duplicates adjacent in O(n log n) for any text.

    Integers sort much faster than strings, so windows are first sorted by a truncated hash with the start
    position packed into the low bits. Only windows with matching hashes are then compared by their words.
    """

    def find_duplicates(
        items: Column, is_match: Callable[[Column, Column], Column]
    ) -> Column:
        def select_adjacent_matches(ordered: Column) -> Column:
            indices = F.sequence(F.lit(1), F.greatest(F.size(ordered), F.lit(1)))
            match_indices = F.filter(
                indices,
                lambda i, prev_i: is_match(F.get(ordered, prev_i), F.get(ordered, i)),
            )
            pair_indices = let(
                match_indices,
                lambda matches: F.array_union(
                    matches, F.transform(matches, lambda i: i - 1)
                ),
            )
            return F.transform(pair_indices, lambda i: ordered[i])

        return let(F.sort_array(items), select_adjacent_matches)

    def get_window(start: Column) -> list[Column]:
        return [
            F.get(words, start + offset if offset else start)
            for offset in range(REPEAT_WINDOW)
        ]

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return total(increments)

    def hash_window(last_word: Column, start: Column) -> Column:
        return (
            F.xxhash64(*get_window(start)[:-1], last_word)
            .bitwiseAND(~_POSITION_MASK)
            .bitwiseOR(start)
        )

    hashes = F.transform(F.slice(words, REPEAT_WINDOW, F.size(words)), hash_window)
    candidates = find_duplicates(
        hashes, lambda left, right: left.bitwiseOR(_POSITION_MASK) >= right
    )
    starts = F.transform(
        candidates, lambda packed: packed.bitwiseAND(_POSITION_MASK).cast("int")
    )
    candidate_windows = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        ),
    )
    repeated = find_duplicates(
        candidate_windows, lambda left, right: left.words == right.words
    )
    return let(F.sort_array(repeated.start), count_covered_words)
