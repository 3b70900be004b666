"""Aggregations of the report table by time, disaster type and place.

Distinct post counts first include the post id in the grouping key. This avoids skew by spreading a
dominant incident across all tasks, and deduplicates repeated posts within each task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.text import null_if_empty, is_non_empty
from postsift.functions.times import utc_date
from postsift.operators.disaster_types import OTHER, UNKNOWN, DisasterTypes
from postsift.operators.gazetteer import Gazetteer
from postsift.operators.ranking import top_per_group


def _filter_with_id(reports: DataFrame) -> DataFrame:
    return reports.filter(is_non_empty(F.col("id"))).select(
        "id", "disaster", "location"
    )


def compute_daily_counts(
    reports: DataFrame, types: DisasterTypes, gazetteer: Gazetteer
) -> DataFrame:
    """Compute report count, distinct post count and mean confidence by UTC day, disaster type and country."""
    return (
        gazetteer.resolve(types.normalize(reports.drop("tweet")))
        .groupBy(
            utc_date(F.col("processing_timestamp")).alias("day"),
            "disaster_type",
            F.coalesce("place.country", F.lit(UNKNOWN)).alias("country"),
        )
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct(null_if_empty(F.col("id"))).alias("posts"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )


def detect_spikes(
    counts: DataFrame, baseline_days: int = 7, factor: int = 3, min_posts: int = 3
) -> DataFrame:
    """Return the ``compute_daily_counts`` rows whose post count exceeds ``factor`` times the trailing mean.

    The earliest days have an incomplete baseline window and are excluded. ``counts`` is read twice.
    """
    posts = F.col("posts")
    previous = F.col("previous_posts")
    baseline_window = (
        Window.partitionBy("disaster_type", "country")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    start_day = counts.select(F.date_add(F.min("day"), baseline_days)).scalar()
    return (
        counts.filter(
            ~F.col("disaster_type").isin(UNKNOWN, OTHER) & (F.col("country") != UNKNOWN)
        )
        .withColumn("previous_posts", F.zeroifnull(F.sum(posts).over(baseline_window)))
        .filter(
            (posts >= min_posts)
            & (posts * baseline_days > previous * factor)
            & (F.col("day") >= start_day)
        )
        .select(
            "day",
            "disaster_type",
            "country",
            posts,
            previous,
            (previous / baseline_days).alias("baseline"),
        )
    )


def rank_top_places(
    reports: DataFrame, types: DisasterTypes, gazetteer: Gazetteer, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` places by distinct post count for each listed disaster type."""
    place_counts = (
        gazetteer.located(types.typed(_filter_with_id(reports)))
        .groupBy("disaster_type", "place_id", "place_name", "country")
        .agg(F.count_distinct("id").alias("posts"))
    )
    ranked = top_per_group(
        place_counts,
        ["disaster_type"],
        [F.desc("posts"), "place_id"],
        top_n,
        "place_rank",
    )
    return ranked.select(
        "disaster_type", "place_rank", "place_id", "place_name", "country", "posts"
    )


def build_heatmap(
    reports: DataFrame, types: DisasterTypes, gazetteer: Gazetteer
) -> DataFrame:
    """Count distinct posts and places per one-degree grid cell, and find its top disaster type by post count."""
    cell_keys = ["cell_lat", "cell_lon"]
    binned = gazetteer.positioned(
        types.normalize(_filter_with_id(reports))
    ).withColumns(
        {
            "cell_lat": F.floor("latitude").cast("int"),
            "cell_lon": F.floor("longitude").cast("int"),
        }
    )
    # Grouping sets find each cell's distinct posts, places and posts per type in a single pass.
    grouping_sets = [
        [*cell_keys, "id"],
        [*cell_keys, "place_id"],
        [*cell_keys, "disaster_type", "id"],
    ]
    distinct = binned.groupingSets(
        grouping_sets, *cell_keys, "disaster_type", "id", "place_id"
    ).agg(F.grouping_id())
    counts = distinct.groupBy(*cell_keys, "disaster_type").agg(
        F.count("id").alias("posts"), F.count("place_id").alias("places")
    )
    is_cell_total = F.col("disaster_type").isNull()
    top_type = F.min(
        F.when(~is_cell_total, F.struct(-F.col("posts"), "disaster_type", "posts"))
    )
    return counts.groupBy(*cell_keys).agg(
        F.max(F.when(is_cell_total, F.col("posts"))).alias("posts"),
        F.max(F.when(is_cell_total, F.col("places"))).alias("places"),
        top_type.disaster_type.alias("top_type"),
        top_type.posts.alias("top_type_posts"),
    )


def roll_up_by_place(reports: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Count distinct posts per place, both for the place itself and including its descendants."""
    counts = (
        gazetteer.located(_filter_with_id(reports))
        .select("id", F.posexplode("lineage").alias("levels_up", "place_id"))
        .groupBy("place_id", "id")
        .agg((F.min("levels_up") == 0).alias("is_own"))
        .groupBy("place_id")
        .agg(F.count_if("is_own").alias("own_posts"), F.count("*").alias("total_posts"))
    )
    place_attributes = gazetteer.places.select(
        "place_id", "place_name", "kind", F.size("ancestors").alias("depth")
    )
    return place_attributes.join(counts, "place_id")
