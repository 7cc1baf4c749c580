"""Test nearest neighbours, closest pair and proximity clustering against a brute-force all-pairs search."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.geodesy import to_ecef
from tallyhouse.operators.neighbours import find_closest_pair, find_nearest_neighbours
from tallyhouse.operators.proximity import cluster_by_proximity
from tests import brute_force
from tests.support import make_df, collect_sorted

# Degrees of longitude per metre on the equator.
DEGREES_PER_METRE = 180 / math.pi / 6378137


def _make_points(places):
    """Build a DataFrame of ECEF points from (group, lon, lat) tuples, using the list index as the id."""
    df = make_df(
        "id int, group string, lon double, lat double",
        [(n, *place) for n, place in enumerate(places)],
    )
    return df.select("id", "group", to_ecef("lon", "lat").alias("position"))


def _brute_force_distances(places):
    pairs = combinations(enumerate(places), 2)
    return [
        (brute_force.distance(p[1:], q[1:]), a, b)
        for (a, p), (b, q) in pairs
        if p[0] == q[0]
    ]


def _make_gaussian_points(rng, size, lon, lat, stddev, groups="ab"):
    return [
        (rng.choice(groups), rng.gauss(lon, stddev), rng.gauss(lat, stddev))
        for _ in range(size)
    ]


def _make_global_points():
    rng = random.Random(6)
    return [
        *_make_gaussian_points(rng, 150, 60, 57, 1e-6),
        *_make_gaussian_points(rng, 200, 60, 57, 4e-3),
        *_make_gaussian_points(rng, 80, 60, 57, 1),
        *_make_gaussian_points(rng, 25, 40, 0, 25),
        ("a", 179.9999, -17),
        ("a", -179.9999, -17),
        ("b", 10, 89.9998),
        ("b", -160, 89.9997),
        ("alone", 60, 57),
        ("apart", -70, -40),
        ("apart", 80, 35),
    ]


def test_nearest_neighbours_match_brute_force_for_dense_and_global_points(scattered):
    places = _make_global_points() + [("a", 61, 58)] * 3
    distances = {}
    for distance, a, b in _brute_force_distances(places):
        distances.setdefault(a, {})[b] = distances.setdefault(b, {})[a] = distance

    actual = find_nearest_neighbours(_make_points(places)).collect()
    assert sorted(row.id for row in actual) == sorted(distances)
    for row in actual:
        min_distance = pytest.approx(
            min(distances[row.id].values()), abs=1e-6, rel=1e-8
        )
        assert (row.distance, distances[row.id][row.neighbour]) == (
            min_distance,
            min_distance,
        )


@pytest.mark.parametrize(("north", "east"), [(50, 49.76), (2.5, 2.4832790)])
def test_neighbours_use_geodesic_rather_than_chord_distance(north, east):
    places = [("a", 0, 0), ("a", 0, north), ("a", east, 0)]
    positions = _make_points(places).select("position.*").collect()
    assert math.dist(positions[0], positions[1]) < math.dist(positions[0], positions[2])
    assert min(_brute_force_distances(places))[1:] == (0, 2)
    assert (
        find_nearest_neighbours(_make_points(places)).where("id = 0").first().neighbour
        == 2
    )
    assert collect_sorted(
        find_closest_pair(_make_points(places)), "first", "second"
    ) == [(0, 2)]


def test_closest_pair_matches_brute_force(scattered):
    places = _make_global_points()[150:]
    distance, a, b = min(_brute_force_distances(places))
    assert collect_sorted(find_closest_pair(_make_points(places))) == [
        (a, b, places[a][0], pytest.approx(distance, abs=1e-6))
    ]


def test_closest_pair_breaks_ties_by_smallest_ids():
    places = [
        ("a", 9, 9),
        ("b", 2, 2),
        ("a", 1, 1),
        ("a", 1, 1),
        ("b", 2, 2),
        ("b", 2, 2),
    ]
    assert collect_sorted(find_closest_pair(_make_points(places))) == [(1, 4, "b", 0)]


@pytest.mark.parametrize("places", [[], [("a", 1, 1), ("b", 1, 1)]])
def test_no_pairs_when_groups_have_fewer_than_two_points(places):
    assert find_closest_pair(_make_points(places)).isEmpty()
    assert find_nearest_neighbours(_make_points(places)).isEmpty()
    assert cluster_by_proximity(_make_points(places), 100).where(
        "cluster_size = 1"
    ).count() == len(places)


def _assert_clusters_match(places):
    edges = [
        (a, b) for distance, a, b in _brute_force_distances(places) if distance <= 100
    ]
    actual = {
        row.id: (row.cluster, row.cluster_size)
        for row in cluster_by_proximity(_make_points(places), 100).collect()
    }
    assert actual == brute_force.groups(range(len(places)), edges)
    return actual


def test_clusters_match_brute_force_for_dense_and_global_points():
    _assert_clusters_match(_make_global_points())


def test_dense_clusters_merge_only_if_closest_pair_is_within_radius():
    rng, places = random.Random(8), []
    for group, gap in (("linked", 99.99), ("apart", 100.01)):
        for boundary, direction in ((10, -1), (10 + gap, 1)):
            places.append((group, boundary * DEGREES_PER_METRE, 10 * DEGREES_PER_METRE))
            places += _make_gaussian_points(
                rng,
                150,
                (boundary + 3 * direction) * DEGREES_PER_METRE,
                10 * DEGREES_PER_METRE,
                DEGREES_PER_METRE / 2,
                [group],
            )
    assert len(set(_assert_clusters_match(places).values())) == 3


def test_dense_cluster_avoids_all_pairs_comparison(spark):
    coordinate_exprs = ("30 + rand(1) * 1e-5 AS lon", "50 + rand(2) * 1e-5 AS lat")
    dense_df = spark.range(60_000).selectExpr("id", "'a' AS group", *coordinate_exprs)
    points = dense_df.select("id", "group", to_ecef("lon", "lat").alias("position"))
    assert (
        find_nearest_neighbours(points).where(F.col("distance") < 0.05).count()
        == 60_000
    )
    assert collect_sorted(
        cluster_by_proximity(points, 100).select("cluster", "cluster_size").distinct()
    ) == [(0, 60_000)]
