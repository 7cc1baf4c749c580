"""Brute-force reference implementations for verifying the Spark geometry and graph algorithms."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable
from fractions import Fraction

LonLat = tuple[float, float]

_A, _F = 6378137.0, 1 / 298.257223563
_SEMI_MINOR_AXIS = _A * (1 - _F)


def distance(p: LonLat, q: LonLat) -> float:
    """Return the distance in metres between two (lon, lat) points on WGS 84, using Vincenty's inverse formula."""
    u1, u2 = (math.atan((1 - _F) * math.tan(math.radians(lat))) for _, lat in (p, q))
    sin1 = math.sin(u1)
    cos1 = math.cos(u1)
    sin2 = math.sin(u2)
    cos2 = math.cos(u2)
    lam = delta_lon = math.radians((q[0] - p[0] + 180) % 360 - 180)
    for _ in range(200):
        sin_sigma = math.hypot(
            cos2 * math.sin(lam), cos1 * sin2 - sin1 * cos2 * math.cos(lam)
        )
        if sin_sigma == 0:
            return 0.0
        cos_sigma = sin1 * sin2 + cos1 * cos2 * math.cos(lam)
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = cos1 * cos2 * math.sin(lam) / sin_sigma
        cos_sq_alpha = 1 - sin_alpha**2
        cos_2sigma_m = (
            cos_sigma - 2 * sin1 * sin2 / cos_sq_alpha if cos_sq_alpha else 0.0
        )
        c = _F / 16 * cos_sq_alpha * (4 + _F * (4 - 3 * cos_sq_alpha))
        prev_lam = lam
        lam = delta_lon + (1 - c) * _F * sin_alpha * (
            sigma
            + c * sin_sigma * (cos_2sigma_m + c * cos_sigma * (2 * cos_2sigma_m**2 - 1))
        )
        if abs(lam - prev_lam) < 1e-15:
            break
    root = math.sqrt(1 + cos_sq_alpha * (_A**2 / _SEMI_MINOR_AXIS**2 - 1))
    k = (root - 1) / (root + 1)
    coef_a = (1 + k * k / 4) / (1 - k)
    coef_b = k * (1 - 3 * k * k / 8)
    inner = cos_sigma * (2 * cos_2sigma_m**2 - 1) - coef_b / 6 * cos_2sigma_m * (
        4 * sin_sigma**2 - 3
    ) * (4 * cos_2sigma_m**2 - 3)
    return (
        _SEMI_MINOR_AXIS
        * coef_a
        * (sigma - coef_b * sin_sigma * (cos_2sigma_m + coef_b / 4 * inner))
    )


def contains(rings: list[list[LonLat]], point: LonLat) -> bool:
    """Test point-in-polygon using the even-odd rule and exact arithmetic. Boundary points count as outside."""
    crossings = 0
    for ring in rings:
        for p, q in zip(ring, ring[1:] + ring[:1]):
            if not min(p[1], q[1]) <= point[1] <= max(p[1], q[1]):
                continue
            x, y, x1, y1, x2, y2 = map(Fraction, (*point, *p, *q))
            if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(
                x1, x2
            ):
                return False
            crossings += (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (
                y2 - y1
            )
    return crossings % 2 == 1


def groups(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, tuple[Hashable, int]]:
    """Map each node to the smallest node in its connected component and the component's size."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = {}
    for start in nodes:
        if start not in components:
            members, frontier = {start}, {start}
            while frontier:
                frontier = (
                    set().union(*(neighbours[node] for node in frontier)) - members
                )
                members |= frontier
            components.update(dict.fromkeys(members, (min(members), len(members))))
    return components
