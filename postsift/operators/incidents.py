"""Group reports into incidents by time and location."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.text import null_if_empty
from postsift.functions.times import MICROS_PER_HOUR, utc_date
from postsift.operators.disaster_types import DisasterTypes
from postsift.operators.gazetteer import Gazetteer
from postsift.operators.graphs import connected_components
from postsift.operators.lookup import LookupTable
from postsift.operators.ranking import top_per_group
from postsift.sources.storage import materialize, stage

EARTH_RADIUS_KM = 6371
ALERT_KEY = ("day", "disaster_type", "place_id")

# Base used to pack a cell's three grid coordinates into a single integer id.
_GRID_BASE = 1 << 20


def sessionize_reports(
    reports: DataFrame, types: DisasterTypes, gazetteer: Gazetteer, gap_hours: int = 24
) -> DataFrame:
    """Sessionize reports by disaster type and place, splitting on gaps longer than ``gap_hours``.

    Reports are bucketed into time slots of ``gap_hours``. Reports in one slot always share a session,
    so the window only processes one row per slot, regardless of how many reports a place has.
    """
    keys = ["disaster_type", "place_id"]
    gap_micros = gap_hours * MICROS_PER_HOUR
    time_range_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    post_stats = materialize(
        gazetteer.located(types.typed(reports.drop("tweet")))
        .groupBy(
            *keys,
            F.floor(F.unix_micros("processing_timestamp") / gap_micros).alias("slot"),
            null_if_empty(F.col("id")).alias("id"),
        )
        .agg(
            F.min("processing_timestamp").alias("started_at"),
            F.max("processing_timestamp").alias("ended_at"),
            F.count("*").alias("reports"),
            F.max("confidence").alias("confidence"),
        )
    )
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    slot_sessions = (
        post_stats.groupBy(*keys, "slot")
        .agg(*time_range_aggs)
        .withColumn(
            "pause",
            F.unix_micros("started_at")
            - F.unix_micros(F.lag("ended_at").over(slot_window)),
        )
        .select(
            *keys,
            "slot",
            F.count_if(F.col("pause") > gap_micros).over(slot_window).alias("episode"),
        )
    )
    return (
        LookupTable(slot_sessions, [*keys, "slot"])
        .attach(post_stats)
        .groupBy(*keys, "episode")
        .agg(
            *time_range_aggs,
            F.sum("reports").alias("reports"),
            F.count_distinct("id").alias("posts"),
            F.max("confidence").alias("max_confidence"),
        )
        .drop("episode")
    )


def cluster_incidents(
    reports: DataFrame,
    types: DisasterTypes,
    gazetteer: Gazetteer,
    radius_km: float = 50,
) -> DataFrame:
    """Build incidents by transitively linking same-type reports within ``radius_km`` and one day.

    Places are indexed on a 3D grid, which has no discontinuity at the poles or the antimeridian. A
    cell's diagonal matches the radius, so places in the same cell are linked without a distance check.
    The graph therefore has one node per type, day and cell, and a bounded number of neighbours per
    node, regardless of the density of reports and places.
    """
    chord = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    node_key = ["disaster_type", "day", "cube"]
    geocoded_posts = materialize(
        gazetteer.positioned(types.typed(reports.drop("tweet")))
        .select(
            "disaster_type",
            utc_date(F.col("processing_timestamp")).alias("day"),
            "place_id",
            "latitude",
            "longitude",
            null_if_empty(F.col("id")).alias("id"),
        )
        .distinct()
        .withColumn("cube", _grid_cell_id(_unit_vector(), side=chord / math.sqrt(3)))
    )
    # Each node collects the distinct gazetteer positions in its cell rather than individual reports.
    nodes = stage(
        geocoded_posts.groupBy(*node_key)
        .agg(F.collect_set(_unit_vector()).alias("positions"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = connected_components(
        nodes.drop("positions"), _build_edges(nodes, chord)
    )
    first_report = F.min(F.struct("day", "place_id"))
    return (
        LookupTable(components, node_key)
        .attach(geocoded_posts)
        .groupBy("disaster_type", "component")
        .agg(
            first_report["day"].alias("first_day"),
            first_report["place_id"].alias("first_place_id"),
            F.max("day").alias("last_day"),
            F.count_distinct("place_id").alias("places"),
            F.count_distinct("id").alias("posts"),
        )
        .drop("component")
    )


def _unit_vector() -> Column:
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return F.array(
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )


def _encode_grid_cell(
    x: Column | int, y: Column | int, z: Column | int
) -> Column | int:
    return (x * _GRID_BASE + y) * _GRID_BASE + z


def _grid_cell_id(position: Column, side: float) -> Column:
    return _encode_grid_cell(*(F.floor(position[axis] / side) for axis in range(3)))


def _build_edges(nodes: DataFrame, chord: float) -> DataFrame:
    """Link each node to same-type nodes on the same or next day with a place within ``chord`` distance."""
    cell_offsets = ", ".join(
        f"{_encode_grid_cell(*offset)}L" for offset in product(range(-2, 3), repeat=3)
    )
    occupied_cells = nodes.select("cube").distinct()
    neighbours = (
        occupied_cells.withColumn("step", F.explode(F.expr(f"array({cell_offsets})")))
        .withColumn("next_cube", F.col("cube") + F.col("step"))
        .join(occupied_cells.toDF("next_cube"), "next_cube", "semi")
        .groupBy("cube")
        .agg(F.collect_list("next_cube").alias("next_cubes"))
    )
    candidates = (
        LookupTable(neighbours, "cube")
        .attach(nodes)
        .withColumn("next_cube", F.explode("next_cubes"))
        .withColumn("next_day", F.explode(F.array("day", F.date_add("day", 1))))
        .filter(
            (F.col("next_day") > F.col("day")) | (F.col("next_cube") > F.col("cube"))
        )
    )
    targets = nodes.withColumnsRenamed(
        {name: f"next_{name}" for name in ("day", "cube", "positions", "node")}
    )

    def is_within_radius(src: Column) -> Column:
        return F.exists(
            "next_positions",
            lambda dst: sum((src[i] - dst[i]) ** 2 for i in range(3)) <= chord**2,
        )

    edges = candidates.join(targets, ["disaster_type", "next_day", "next_cube"]).filter(
        F.exists("positions", is_within_radius)
    )
    return edges.select(F.col("node").alias("a"), F.col("next_node").alias("b"))


def find_confirmed_alerts(observations: DataFrame, quorum: int) -> DataFrame:
    """Return each (day, disaster type, place) reported by at least ``quorum`` distinct posts.

    ``observations`` must have the ``ALERT_KEY`` columns, ``id`` and ``seen_at``. ``confirmed_at`` is
    the first-seen time of the post that completed the quorum.
    """
    posts = observations.groupBy(*ALERT_KEY, "id").agg(
        F.min("seen_at").alias("confirmed_at")
    )
    confirming_posts = top_per_group(
        posts, ALERT_KEY, ["confirmed_at"], quorum, "rank"
    ).filter(F.col("rank") == quorum)
    post_counts = posts.groupBy(*ALERT_KEY).agg(F.count("confirmed_at").alias("posts"))
    return confirming_posts.join(post_counts, list(ALERT_KEY)).select(
        *ALERT_KEY, "confirmed_at", "posts"
    )
