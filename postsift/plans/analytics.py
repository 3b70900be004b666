"""Queries that analyze the report history by disaster type, place and time."""

from pyspark.sql import DataFrame, SparkSession

from postsift.jobs.summaries import store_daily_counts
from postsift.operators import incidents, trends
from postsift.plans.inputs import Inputs
from postsift.sources.storage import materialize, new_folder_path


def normalize_disaster_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each report's free-text disaster to a listed disaster type."""
    inputs = Inputs(spark, data_dir)
    reports = inputs.table("report_history").select(
        "id", "processing_timestamp", "disaster"
    )
    return inputs.disaster_types().normalize(reports)


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each distinct reported location to a gazetteer place and country."""
    inputs = Inputs(spark, data_dir)
    resolved = inputs.gazetteer().resolve(
        inputs.table("report_history").select("location").dropna().distinct()
    )
    place_columns = (
        f"place.{name}" for name in ("place_id", "place_name", "kind", "country")
    )
    return resolved.select("location", "candidates", *place_columns)


def daily_disaster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return report and post counts by day, disaster type and country."""
    inputs = Inputs(spark, data_dir)
    path = new_folder_path(spark, "daily-counts")
    return store_daily_counts(
        inputs.table("report_history"),
        inputs.disaster_types(),
        inputs.gazetteer(),
        path,
    ).read()


def disaster_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in daily post counts per country and disaster type, relative to the preceding week."""
    inputs = Inputs(spark, data_dir)
    counts = trends.compute_daily_counts(
        inputs.table("report_history"), inputs.disaster_types(), inputs.gazetteer()
    )
    return trends.detect_spikes(materialize(counts))


def top_places_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 places by post count for each disaster type."""
    inputs = Inputs(spark, data_dir)
    return trends.rank_top_places(
        inputs.table("report_history"), inputs.disaster_types(), inputs.gazetteer()
    )


def report_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per one-degree grid cell, with each cell's top disaster type."""
    inputs = Inputs(spark, data_dir)
    return trends.build_heatmap(
        inputs.table("report_history"), inputs.disaster_types(), inputs.gazetteer()
    )


def place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct posts per place at every level of the gazetteer hierarchy."""
    inputs = Inputs(spark, data_dir)
    return trends.roll_up_by_place(inputs.table("report_history"), inputs.gazetteer())


def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize reports by disaster type and place into episodes with start and end times."""
    inputs = Inputs(spark, data_dir)
    return incidents.sessionize_reports(
        inputs.table("report_history"), inputs.disaster_types(), inputs.gazetteer()
    )


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports across neighbouring places and days, returning one row per incident."""
    inputs = Inputs(spark, data_dir)
    return incidents.cluster_incidents(
        inputs.table("report_history"), inputs.disaster_types(), inputs.gazetteer()
    )
