"""Find hashtags that are frequent or predictive of real disasters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.text import extract_hashtags
from postsift.operators.classify import Classifier, classify
from postsift.sources.storage import ObservedMetrics, materialize


def find_predictive_hashtags(
    posts: DataFrame, classifier: Classifier, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` hashtags by smoothed ratio of positive to negative predictions on distinct texts."""
    texts = posts.filter(F.col("text").contains("#")).select("text").distinct()
    sort_cols = [F.desc("ratio"), F.desc("positives"), "tag"]
    top_tags = (
        classify(texts, classifier)
        .select(
            F.explode(extract_hashtags(F.col("text"))).alias("tag"),
            (F.col("prediction") == 1).alias("positive"),
        )
        .groupBy("tag")
        .agg(
            F.count_if("positive").alias("positives"),
            F.count_if(~F.col("positive")).alias("negatives"),
        )
        .filter(F.col("positives") > 0)
        .withColumn("ratio", (F.col("positives") + 1) / (F.col("negatives") + 1))
        .orderBy(*sort_cols)
        .limit(top_n)
    )
    return top_tags.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("tag_rank"), "*"
    )


def find_frequent_hashtags(posts: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return hashtags found in at least ``min_percent`` of rows, with their count and the ``total`` row count.

    The counts are exact. With partial aggregation, this shuffles about as little data as a
    frequent-items sketch would, and avoids merging sketches in a single task.
    """
    # Append a null tag to every row so that its count gives the total row count.
    tags = F.array_append(extract_hashtags(F.col("text")), F.lit(None).cast("string"))
    metrics = ObservedMetrics(total=F.zeroifnull(F.max("messages")))
    counts = (
        posts.select(F.explode(tags).alias("tag"))
        .groupBy("tag")
        .agg(F.count("*").alias("messages"))
    )
    counts = materialize(metrics.over(counts)).withColumn(
        "total", F.lit(metrics["total"]).cast("bigint")
    )
    return counts.filter(
        F.col("tag").isNotNull()
        & (F.col("messages") * 100 >= F.col("total") * min_percent)
    )
