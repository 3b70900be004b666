"""Offline extractors that need no LLM, and a wrapper for using them as a fallback."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import NONE
from postsift.models.place_tagger import PlaceTagger
from postsift.models.type_model import TypeModel
from postsift.operators.dictionary import match_word_lists
from postsift.operators.replies import ERROR_COLUMNS, FIELDS
from postsift.operators.reports import Extractor


def _to_extraction_results(
    df: DataFrame,
    input_cols: list[str],
    location_col: str,
    disaster_col: str,
    with_faults: bool,
) -> DataFrame:
    return df.select(
        *input_cols,
        F.lit("ok").alias("outcome"),
        F.coalesce(location_col, F.lit(NONE)).alias("location"),
        F.coalesce(disaster_col, F.lit(NONE)).alias("disaster"),
        *(
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in ERROR_COLUMNS.items()
            if with_faults
        ),
    )


@dataclass(frozen=True)
class KeywordExtractor:
    """Extracts the first matching disaster term and the first gazetteer name from the text."""

    terms: DataFrame
    places: DataFrame

    def extract(self, posts: DataFrame, with_faults: bool = False) -> DataFrame:
        matches_df = match_word_lists(posts, self.terms, self.places)
        return _to_extraction_results(
            matches_df, posts.columns, "place_name", "disaster_type", with_faults
        )


@dataclass(frozen=True)
class TrainedModelExtractor:
    """Extracts the disaster type and location using two models trained on labelled posts."""

    type_model: TypeModel
    tagger: PlaceTagger

    def extract(self, posts: DataFrame, with_faults: bool = False) -> DataFrame:
        predictions_df = self.tagger.predict(
            self.type_model.predict(posts, "_type"), "_place"
        )
        return _to_extraction_results(
            predictions_df, posts.columns, "_place", "_type", with_faults
        )


@dataclass(frozen=True)
class FallbackExtractor:
    """Falls back to the fields from ``backup`` only for rows where ``primary`` fails.

    ``outcome`` always comes from ``primary``, so its failures can still be counted.
    """

    primary: Extractor
    backup: Extractor

    def extract(self, posts: DataFrame, with_faults: bool = False) -> DataFrame:
        primary_result = F.col("_first")
        failed = primary_result.outcome != "ok"
        primary_df = self.primary.extract(posts, with_faults)
        nested_df = primary_df.select(F.struct("*").alias("_first"))
        return self.backup.extract(
            nested_df.withColumn("text", F.when(failed, primary_result.text))
        ).select(
            [
                (
                    F.when(failed, F.col(name)).otherwise(primary_result[name])
                    if name in FIELDS
                    else primary_result[name]
                ).alias(name)
                for name in primary_df.columns
            ]
        )
