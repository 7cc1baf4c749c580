import random

import pytest

from tallyhouse.functions import geodesy
from tests import brute_force
from tests.support import make_df


def _compute_distances(distance_fn, pairs):
    pairs_df = make_df(
        "lon1 double, lat1 double, lon2 double, lat2 double",
        [(*p, *q) for p, q in pairs],
    )
    ecef_df = pairs_df.withColumns(
        {"a": geodesy.to_ecef("lon1", "lat1"), "b": geodesy.to_ecef("lon2", "lat2")}
    )
    return [row[0] for row in ecef_df.select(distance_fn("a", "b")).collect()]


def test_regional_distance_is_accurate_to_a_millimetre_within_max_range():
    rng, pairs = random.Random(1), []
    for _ in range(3000):
        lon = rng.uniform(-170, 170)
        lat = rng.uniform(-87, 87)
        spread = 10 ** rng.uniform(-3, 0.45)
        pairs.append(
            (
                (lon, lat),
                (
                    lon + rng.uniform(-spread, spread),
                    lat + rng.choice([-spread, spread]),
                ),
            )
        )
    pairs = [
        pair
        for pair in pairs
        if brute_force.distance(*pair) <= geodesy.MAX_REGIONAL_DISTANCE
    ]
    expected = [brute_force.distance(*pair) for pair in pairs]
    assert _compute_distances(geodesy.regional_distance, pairs) == pytest.approx(
        expected, abs=1e-3, rel=0
    )


def test_geodesic_distance_is_accurate_to_a_millimetre_at_any_range():
    rng = random.Random(2)
    pairs = [
        [(rng.uniform(-85, 85), rng.uniform(-90, 90)) for _ in "ab"] for _ in range(300)
    ]
    pairs += [
        ((0, 0), (120, 0)),
        ((0, 1e-7), (120, -1e-9)),
        ((10, 40), (70, 40)),
        ((10, 40), (70, -40)),
        ((5, -30), (5, 60)),
        ((0, 80), (180, 70)),
        ((33, 90), (-100, 10)),
        ((170, 5), (-170, 6)),
    ]
    expected = [brute_force.distance(*pair) for pair in pairs]
    assert _compute_distances(geodesy.geodesic_distance, pairs) == pytest.approx(
        expected, abs=1e-3, rel=0
    )


def test_geodesic_distance_between_nearly_antipodal_points():
    # Two antipodal pairs (half a meridian apart) and the worked example in Karney's "Algorithms for geodesics" (2013).
    pairs = [((0, 0), (180, 0)), ((0, 90), (0, -90)), ((0, -30), (179.8, 29.9))]
    expected = [20_003_931.4586, 20_003_931.4586, 19_989_832.8276]
    assert _compute_distances(geodesy.geodesic_distance, pairs) == pytest.approx(
        expected, abs=1e-3, rel=0
    )
    assert (
        min(_compute_distances(geodesy.regional_distance, pairs))
        > geodesy.MAX_REGIONAL_DISTANCE
    )


def test_equivalent_coordinates_have_zero_distance():
    pairs = [((180, 10), (-180, 10)), ((0, 90), (77, 90)), ((3, 4), (3, 4))]
    assert _compute_distances(geodesy.regional_distance, pairs) == [0, 0, 0]
