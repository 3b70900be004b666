"""Token tagger that extracts the disaster location from a post using context features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.text import strip
from postsift.models.regression import Regression, feature_bucket
from postsift.models.saving import (
    load_settings,
    load_vectors,
    save_model,
    create_vector_table,
)
from postsift.operators.columns import with_column_from_weights, with_column_once

TAGGER_REGRESSION = Regression(penalty=0.1, features=1 << 17)

# A token is a word or any other single non-whitespace character. The full match includes trailing whitespace.
_TOKEN_PATTERN = r"(?U)([\p{L}\p{M}\p{Nd}]++|\S)\s*+"
# Features per token: the lowercased tokens at each of these sets of relative offsets, the
# suffixes of the current and next token, and the current token's capitalization.
_CONTEXT_OFFSETS = ((0,), (-1,), (1,), (-2, -1), (1, 2), (-1, 1), (-3, -2), (2, 3))
_SUFFIX_LENGTH = 3


@dataclass(frozen=True)
class PlaceTagger:
    """Scores each token's log-odds of being part of the place name and selects the highest-scoring span.

    Context, capitalization and suffix features generalize to unseen places. Features are
    hashed into a fixed number of weights, so model size does not grow with the training data.
    """

    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls, examples: DataFrame, regression: Regression = TAGGER_REGRESSION
    ) -> PlaceTagger:
        """Train on the ``text`` and ``place_name`` columns. ``place_name`` is null if no place is mentioned."""
        start = F.col("_start")
        length = F.array_size("_place")
        tokenized_df = with_column_once(
            _with_token_columns(examples), "_place", _tokenize(F.lower("place_name"))
        )
        matches = F.transform(
            "_words",
            lambda _, index: F.slice("_words", index + 1, length) == F.col("_place"),
        )
        tokenized_df = with_column_once(
            tokenized_df, "_start", F.array_position(matches, True) - 1
        )

        position = F.col("position")
        is_place_token = (start >= 0) & position.between(start, start + length - 1)
        training_df = tokenized_df.select(
            "*", F.posexplode("_written").alias("position", "token")
        ).select(
            F.array(*_extract_features(F.col("token"), position)).alias("features"),
            F.when(is_place_token, 1).otherwise(0).alias("label"),
        )
        weights, biases = regression.fit_hashed(training_df, classes=2)
        return cls(weights[:, 1], float(biases[1]))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PlaceTagger:
        return cls(
            np.array(load_vectors(spark, folder).first().vector),
            **load_settings(spark, folder),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        save_model(
            folder,
            create_vector_table(spark, ["weights"], self.weights[None]),
            {"bias": self.bias},
        )

    def predict(
        self, posts: DataFrame, output_col: str = "predicted_place"
    ) -> DataFrame:
        """Add a column with the place name exactly as it appears in ``text``, or null if none is found."""

        def predict_span(tokens: Column, weights: Column) -> Column:
            def score_token(token: Column, position: Column) -> Column:
                weight_sum = sum(
                    weights[feature_bucket(feature, len(self.weights))]
                    for feature in _extract_features(token, position)
                )
                return _make_span(position, F.lit(1), weight_sum + self.bias)

            return _find_best_span(F.transform(tokens, score_token))

        weights = pa.array(self.weights, pa.float64())
        tagged_df = with_column_from_weights(
            _with_token_columns(posts), "_run", F.col("_written"), weights, predict_span
        )
        span_tokens = F.slice(
            F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0),
            F.col("_run.start") + 1,
            F.col("_run.length"),
        )
        return tagged_df.select(
            *posts.columns,
            F.nullif(strip(F.array_join(span_tokens, "")), F.lit("")).alias(output_col),
        )


def _make_span(start: Column, length: Column, log_odds: Column) -> Column:
    return F.struct(
        start.alias("start"), length.alias("length"), log_odds.alias("odds")
    )


def _find_best_span(token_spans: Column) -> Column:
    """Merge adjacent single-token spans with positive log-odds and return the span with the highest sum.

    Ties go to the earliest span. If no token has positive log-odds, the result has length 0.
    """

    def merge_span(acc: Column, token_span: Column) -> Column:
        previous, best = acc.last, acc.best
        extended = _make_span(
            previous.start, previous.length + 1, previous.odds + token_span.odds
        )
        current = F.when(
            token_span.start == previous.start + previous.length, extended
        ).otherwise(token_span)
        return F.struct(
            current.alias("last"),
            F.when(current.odds > best.odds, current).otherwise(best).alias("best"),
        )

    empty_span = _make_span(F.lit(0), F.lit(0), F.lit(0.0))
    positive_spans = F.filter(token_spans, lambda span: span.odds > 0)
    return F.aggregate(
        positive_spans,
        F.struct(empty_span.alias("last"), empty_span.alias("best")),
        merge_span,
    ).best


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 1)


def _with_token_columns(posts: DataFrame) -> DataFrame:
    tokenized_df = with_column_once(posts, "_written", _tokenize(F.col("text")))
    return with_column_once(
        tokenized_df, "_words", F.transform("_written", lambda token: F.lower(token))
    )


def _extract_features(token: Column, position: Column) -> list[Column]:
    words_by_offset = {
        offset: F.get("_words", position + offset)
        for offsets in _CONTEXT_OFFSETS
        for offset in offsets
    }
    feature_values = [
        *(
            [words_by_offset[offset] for offset in offsets]
            for offsets in _CONTEXT_OFFSETS
        ),
        *(
            [F.substring(words_by_offset[offset], -_SUFFIX_LENGTH, _SUFFIX_LENGTH)]
            for offset in (0, 1)
        ),
        [token == words_by_offset[0], token == F.upper(token)],
    ]
    return [
        F.hash(F.lit(feature_index), *values)
        for feature_index, values in enumerate(feature_values)
    ]
