"""Cluster reports by text similarity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.text import WORD_BUCKETS, digest, hash_words, words
from postsift.operators.lookup import LookupTable
from postsift.operators.ranking import top_per_group
from postsift.sources.storage import materialize

NO_CLUSTER = -1
_TERMS_PER_CLUSTER = 8


def cluster_by_theme(reports: DataFrame, count: int = 30, seed: int = 0) -> DataFrame:
    """Add each report's ``cluster``, that cluster's ``top_terms`` and its size, ``cluster_reports``.

    Runs spherical k-means on hashed TF-IDF vectors of the distinct texts, so duplicate posts do not
    bias the centroids. Produces ``count`` clusters unless there are fewer distinct vectors than that.
    Texts with an all-zero vector are assigned ``NO_CLUSTER``.
    """
    if count < 2:
        raise ValueError("Ask for at least two clusters.")
    terms = F.filter(
        F.array_distinct(words(F.col("tweet"))), lambda word: word.rlike(r"\p{L}")
    )
    text_key = digest(F.col("tweet")).alias("_text_key")
    texts = (
        reports.groupBy("tweet").count().select(text_key, "count", terms.alias("terms"))
    )
    # Initial centroids are sampled by row position, so sort to make the clusters reproducible.
    assigned = materialize(
        _cluster_texts(
            materialize(texts.sortWithinPartitions("_text_key")), count, seed
        )
    )

    cluster_sizes = assigned.groupBy("cluster").agg(
        F.sum("count").alias("cluster_reports")
    )
    cluster_summaries = LookupTable(
        cluster_sizes.join(_compute_top_terms(assigned), "cluster", "left"), "cluster"
    )
    clustered = LookupTable(
        assigned.select("_text_key", "cluster"), "_text_key"
    ).attach(reports.select("*", text_key))
    return cluster_summaries.attach(clustered).select(
        *reports.columns, "cluster", "top_terms", "cluster_reports"
    )


def _cluster_texts(texts: DataFrame, count: int, seed: int) -> DataFrame:
    unclustered = texts.withColumn("cluster", F.lit(NO_CLUSTER))
    if texts.filter(F.size("terms") > 0).isEmpty():
        return unclustered
    hashed = texts.withColumn("buckets", hash_words(F.col("terms")))
    # Centroids are dense vectors, so limit the dimensions to the hash buckets that occur.
    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="present", vocabSize=WORD_BUCKETS
    ).fit(hashed)
    term_counts = vectorizer.transform(hashed)
    tfidf = (
        IDF(inputCol="present", outputCol="features")
        .fit(term_counts)
        .transform(term_counts)
    )
    vectors = materialize(tfidf.drop("buckets", "present"))
    is_nonzero = F.exists(F.unwrap_udt("features")["values"], lambda weight: weight > 0)
    nonzero_vectors = vectors.filter(is_nonzero)
    if nonzero_vectors.isEmpty():
        return unclustered
    model = KMeans(
        k=count, seed=seed, distanceMeasure="cosine", predictionCol="cluster"
    ).fit(nonzero_vectors)
    zero_vectors = vectors.filter(~is_nonzero).withColumn("cluster", F.lit(NO_CLUSTER))
    return model.transform(nonzero_vectors).unionByName(zero_vectors).drop("features")


def _compute_top_terms(texts: DataFrame) -> DataFrame:
    """Return each cluster's top terms by TF-IDF weight."""
    term_counts = (
        texts.select("cluster", F.explode("terms").alias("word"))
        .groupBy("cluster", "word")
        .count()
    )
    doc_freq = F.sum("count").over(Window.partitionBy("word"))
    weighted = term_counts.withColumn(
        "weight", F.col("count") * F.log((texts.count() + 1) / (doc_freq + 1))
    )
    candidates = weighted.filter(
        (F.col("weight") > 0) & (F.col("cluster") != NO_CLUSTER)
    )
    top_terms = top_per_group(
        candidates, ["cluster"], [F.desc("weight"), "word"], _TERMS_PER_CLUSTER, "rank"
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "word"))).word
    return top_terms.groupBy("cluster").agg(
        F.array_join(sorted_terms, ", ").alias("top_terms")
    )
