from collections import defaultdict
from random import Random

import pytest

from postsift.operators.disaster_types import DisasterTypes
from postsift.operators.gazetteer import Gazetteer
from postsift.operators.incidents import sessionize_reports
from postsift.plans import analytics, analytics_sql
from tests import brute_force
from tests.helpers import (
    assert_rows,
    may_timestamp,
    make_df,
    collect_rows,
    run_sql,
    write_tables,
)
from tests.odd_tables import PLACES, TERMS


def brute_force_incidents(data_dir):
    post_ids_by_point = defaultdict(set)
    for *point, post_id in collect_rows(
        run_sql(analytics_sql.INCIDENT_POINTS, data_dir)
    ):
        post_ids_by_point[tuple(point)].add(post_id)

    def are_linked(a, b):
        return (
            a[0] == b[0]
            and abs((a[1] - b[1]).days) <= 1
            and brute_force.distance_km(a[3:], b[3:]) <= 50
        )

    for points in brute_force.components(post_ids_by_point, are_linked):
        post_ids = set().union(*(post_ids_by_point[point] for point in points)) - {None}
        yield *min(points)[:3], max(points)[1], len(
            {point[2] for point in points}
        ), len(post_ids)


def test_clusters_match_brute_force(spark, each_dir):
    assert_rows(
        analytics.incident_clusters(spark, each_dir), brute_force_incidents(each_dir)
    )


def test_clusters_match_brute_force_without_broadcasts(spark, odd_dir, no_broadcasts):
    assert_rows(
        analytics.incident_clusters(spark, odd_dir), brute_force_incidents(odd_dir)
    )


@pytest.mark.parametrize(
    ("latitudes", "longitudes"),
    [((-4, 4), (176, 184)), ((85, 90), (0, 360)), ((31, 39), (40, 50))],
)
def test_clusters_at_antimeridian_pole_and_oblique_grid_angles(
    spark, tmp_path, latitudes, longitudes
):
    rng = Random(0)
    positions = [
        (rng.uniform(*latitudes), (rng.uniform(*longitudes) + 180) % 360 - 180)
        for _ in range(500)
    ]
    places = [
        (place_id, f"P{place_id}", "town", None, *position, 1)
        for place_id, position in enumerate(positions)
    ]
    reports = [
        (str(n % 70), "", "flood", f"P{n % 500}", 0.5, may_timestamp(rng.randint(1, 6)))
        for n in range(600)
    ]
    data_dir = write_tables(
        tmp_path, {"places": places, "disaster_terms": TERMS, "report_history": reports}
    )
    assert_rows(
        analytics.incident_clusters(spark, data_dir), brute_force_incidents(data_dir)
    )


def test_sessionize_splits_only_on_gaps_over_one_day(spark):
    timestamps = [
        may_timestamp(1, 6),
        may_timestamp(1, 6),
        may_timestamp(2, 6),
        may_timestamp(3, 6, 0, 0, 1),
    ]
    reports = make_df(
        spark,
        "report_history",
        [("a", "", "flood", "Ash", 0.5, timestamp) for timestamp in timestamps],
    )
    types = DisasterTypes(make_df(spark, "disaster_terms", TERMS))
    gazetteer = Gazetteer(make_df(spark, "places", PLACES))
    episodes = sessionize_reports(reports, types, gazetteer)
    assert_rows(
        episodes.select("started_at", "ended_at", "reports"),
        [(timestamps[0], timestamps[2], 3), (timestamps[3], timestamps[3], 1)],
    )
