"""Quality checks for language model extractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import (
    extract_place_name,
    folded,
    is_non_empty,
    normalize_answer,
)
from postsift.operators.disaster_types import DisasterTypes
from postsift.operators.ranking import top_per_group
from postsift.operators.reports import Extractor


def filter_typed_disasters(labels: DataFrame) -> DataFrame:
    """Return the rows labelled as a real disaster that have a non-null text and type."""
    return labels.filter(F.col("is_disaster") == 1).dropna(
        subset=["text", "disaster_type"]
    )


def evaluate_extraction(
    labels: DataFrame, extractor: Extractor, types: DisasterTypes
) -> DataFrame:
    """Count successful extractions, correct types and correct places per labelled disaster type."""
    disasters = filter_typed_disasters(labels).select(
        "text", "disaster_type", "place_name"
    )
    extractions = types.normalize(extractor.extract(disasters), "answer_type")
    is_ok = F.col("outcome") == "ok"
    place_name = F.col("place_name")
    return extractions.groupBy("disaster_type").agg(
        F.count("*").alias("labelled"),
        F.count_if(is_ok).alias("answered"),
        F.count_if(is_ok & (F.col("answer_type") == F.col("disaster_type"))).alias(
            "type_right"
        ),
        F.count_if(is_ok & place_name.isNotNull()).alias("with_place"),
        F.count_if(
            is_ok
            & (folded(extract_place_name(F.col("location"))) == folded(place_name))
        ).alias("place_right"),
    )


def find_ungrounded_locations(reports: DataFrame) -> DataFrame:
    """Find reports whose extracted place does not appear in the post and was probably hallucinated."""
    return (
        reports.withColumn(
            "claimed_place", normalize_answer(extract_place_name(F.col("location")))
        )
        .filter(~F.lower("tweet").contains(F.col("claimed_place")))
        .groupBy("id", "tweet", "location", "claimed_place")
        .agg(F.count("*").alias("reports"))
    )


def sample_per_type(
    reports: DataFrame, types: DisasterTypes, size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` distinct posts per disaster type for manual review, with sampling weights.

    Posts are deduplicated and ordered by a seeded hash, so the sample is independent of row order
    and of how often a post is repeated.
    """
    key_cols = ["disaster_type", "id", "tweet"]
    posts = (
        types.normalize(reports.filter(is_non_empty(F.col("id"))))
        .select(key_cols)
        .distinct()
    )
    sampled = top_per_group(
        posts,
        ["disaster_type"],
        [F.xxhash64(F.lit(seed), *key_cols), "id", "tweet"],
        size,
        "draw",
    )
    populations = posts.groupBy("disaster_type").agg(F.count("*").alias("population"))
    population = F.col("population")
    return sampled.join(populations, "disaster_type").select(
        *key_cols,
        population,
        (population / F.least(population, F.lit(size))).alias("weight")
    )
