"""Dictionary-based extraction of disaster types and places, without a language model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import digest, words
from postsift.operators.columns import with_column_once
from postsift.operators.gazetteer import population_desc_order
from postsift.operators.lookup import LookupTable
from postsift.sources.storage import materialize


def match_word_lists(
    posts: DataFrame, terms: DataFrame, places: DataFrame
) -> DataFrame:
    """Add ``disaster_type``, ``place_id`` and ``place_name`` from dictionary entries found in ``text``.

    Matching is case-insensitive and on whole words. The earliest match is used, with ties going to
    the longest. Each distinct text is split into n-grams of the lengths present in the dictionary
    and joined with the entries, so the work per text does not grow with the number of entries.
    """
    entries = LookupTable(_best_entry_per_phrase(terms, places), "phrase")
    ngram_sizes = entries.table.agg(F.collect_set("length")).first()[0]
    posts = materialize(posts.withColumn("_text_key", digest(F.col("text"))))

    start, size = F.col("start"), F.col("size")
    ngrams = (
        with_column_once(
            posts.select("_text_key", "text").distinct(), "words", words(F.col("text"))
        )
        .withColumn("size", F.explode(F.lit(ngram_sizes).cast("array<int>")))
        .filter(size <= F.size("words"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.size("words") - size + 1))
        )
        .select(
            "_text_key",
            start,
            F.array_join(F.slice("words", start, size), " ").alias("phrase"),
        )
    )

    def get_best_match(column: str) -> Column:
        return F.min_by(
            column, F.when(F.col(column).isNotNull(), F.struct(start, -F.col("length")))
        )

    matches = (
        entries.attach(ngrams, "inner")
        .groupBy("_text_key")
        .agg(
            get_best_match("term").disaster_type.alias("disaster_type"),
            get_best_match("place").place_id.alias("place_id"),
            get_best_match("place").place_name.alias("place_name"),
        )
    )
    return LookupTable(matches, "_text_key").attach(posts).drop("_text_key")


def _best_entry_per_phrase(terms: DataFrame, places: DataFrame) -> DataFrame:
    term_entries = terms.select(
        words(F.col("term")).alias("words"),
        F.struct("term", "disaster_type").alias("term"),
    )
    place_entries = places.select(
        words(F.col("place_name")).alias("words"),
        F.struct(*population_desc_order(), "place_name").alias("place"),
    )
    return (
        term_entries.unionByName(place_entries, allowMissingColumns=True)
        .groupBy(
            F.array_join("words", " ").alias("phrase"), F.size("words").alias("length")
        )
        .agg(F.min("term").alias("term"), F.min("place").alias("place"))
        .filter(F.col("length") > 0)
    )
