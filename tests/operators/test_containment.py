import math
import random

from tallyhouse.operators.containment import point_in_polygon_join
from tests import brute_force
from tests.support import make_df, collect_sorted

SQUARE = [(0, 0), (8, 0), (8, 8), (0, 8), (0, 0)]


def _run_within_join(points, shapes):
    polygons = make_df(
        "shape string, rings array<array<struct<lon: double, lat: double>>>", shapes
    )
    return collect_sorted(
        point_in_polygon_join(
            make_df("lon double, lat double", points), "lon", "lat", polygons, "rings"
        )
    )


def test_matches_exact_even_odd_rule_on_edges_vertices_and_holes():
    rng = random.Random(5)
    shapes = [
        (
            "hole and exclave",
            [
                SQUARE,
                [(2, 2), (2, 5), (5, 5), (5, 2)],
                [(-6, -6), (-2, -6), (-4, -1)],
                [],
            ],
        ),
        ("twice", [SQUARE[::-1]]),
        ("twice", [SQUARE[::-1]]),
        ("concave", [[(-8, 0), (-1, 0), (-1, 8), (-4, 2), (-8, 8)]]),
        ("huge", [[(-900, -900), (900, -900), (0, 900)]]),
        ("tiny", [[(0.9999, 0.9999), (1.0001, 0.9999), (1, 1.0001)]]),
        ("dot", [[(3, 3)]]),
        *(
            (
                f"tangle {n}",
                [[(rng.randint(-9, 9), rng.randint(-9, 9)) for _ in range(9)]],
            )
            for n in range(5)
        ),
    ]
    points = [(x / 2, y / 2) for x in range(-20, 21) for y in range(-20, 21)]
    expected = [
        (*point, name)
        for point in points
        for name, rings in shapes
        if brute_force.contains(rings, point)
    ]
    assert _run_within_join(points, shapes) == sorted(expected)


def test_null_or_invalid_polygons_and_points_produce_no_matches():
    shapes = [
        ("null", None),
        ("empty", []),
        ("null ring", [SQUARE, None]),
        ("null corner", [[*SQUARE, None]]),
        ("null coordinate", [[*SQUARE, (None, 0)]]),
        ("not a number", [[*SQUARE, (math.nan, 0)]]),
        ("sound", [SQUARE]),
    ]
    assert _run_within_join(
        [(1, 1), (None, 1), (1, math.nan), (math.inf, 1)], shapes
    ) == [(1, 1, "sound")]
