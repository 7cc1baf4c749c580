"""Distances in metres on the WGS 84 ellipsoid.

A position is a struct of Earth-centred, Earth-fixed (ECEF) ``x``, ``y`` and ``z`` coordinates, which have no
discontinuity at the poles or the antimeridian. The distance functions take the names of such columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AXES = ("x", "y", "z")

EQUATORIAL_RADIUS = 6_378_137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS = EQUATORIAL_RADIUS * (1 - FLATTENING)

# ``regional_distance`` is accurate to a millimetre up to this distance.
MAX_REGIONAL_DISTANCE = 300_000.0

_AXIS_RATIO_SQUARED = (EQUATORIAL_RADIUS / POLAR_RADIUS) ** 2
_MAX_CURVATURE_RADIUS = EQUATORIAL_RADIUS**2 / POLAR_RADIUS
_BISECTION_ITERATIONS = 96


def is_valid_coordinate(lon: str, lat: str) -> Column:
    """Check whether longitude and latitude are valid degrees. Never true for null, NaN or out-of-range values."""
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90)


def to_ecef(lon: str, lat: str) -> Column:
    """Convert longitude and latitude to ECEF. Equivalent coordinates (poles, antimeridian) give the same position."""
    lon_rad = f"radians(CASE WHEN abs({lat}) = 90 THEN 0 WHEN {lon} = -180 THEN 180 ELSE {lon} END)"
    lat_rad = f"radians({lat})"
    normal_radius = f"{EQUATORIAL_RADIUS}D / sqrt(1 - {1 - 1 / _AXIS_RATIO_SQUARED}D * pow(sin({lat_rad}), 2))"
    return F.expr(f"""struct(
        {normal_radius} * cos({lat_rad}) * cos({lon_rad}) AS x,
        {normal_radius} * cos({lat_rad}) * sin({lon_rad}) AS y,
        {normal_radius} * sin({lat_rad}) / {_AXIS_RATIO_SQUARED}D AS z)""")


def _sum_of_squares_sql(a: str, sign: str, b: str, z_weight: float = 1.0) -> str:
    x, y, z = (f"pow({a}.{axis} {sign} {b}.{axis}, 2)" for axis in AXES)
    return f"({x} + {y} + {z_weight}D * {z})"


def chord_distance_sql(a: str, b: str) -> str:
    """Return ``chord_distance`` as a SQL string, for use inside larger expressions."""
    return f"sqrt{_sum_of_squares_sql(a, '-', b)}"


def chord_distance(a: str, b: str) -> Column:
    """Return the Euclidean distance. Up to a kilometre, it is within a micrometre of the geodesic distance."""
    return F.expr(chord_distance_sql(a, b))


def chord_upper_bound(distance: Column) -> Column:
    """Return an upper bound on the chord length between two points at most ``distance`` apart on the surface."""
    return F.sin(distance / (2 * _MAX_CURVATURE_RADIUS)) * (2 * _MAX_CURVATURE_RADIUS)


def regional_distance(a: str, b: str) -> Column:
    """Approximate the geodesic distance by a circular arc with the ellipsoid's curvature at the midpoint.

    Cheap to compute, and accurate at short range.
    """
    curvature = f"""{_sum_of_squares_sql(a, "-", b, _AXIS_RATIO_SQUARED)} / {_sum_of_squares_sql(a, "-", b)} / {EQUATORIAL_RADIUS}D
        * sqrt(({_sum_of_squares_sql(a, "+", b, _AXIS_RATIO_SQUARED)} + 1) / ({_sum_of_squares_sql(a, "+", b, _AXIS_RATIO_SQUARED**2)} + 1))"""
    chord = chord_distance_sql(a, b)
    return F.expr(
        f"if({chord} = 0, 0D, 2 * asin(least(1D, {chord} * ({curvature}) / 2)) / ({curvature}))"
    )


def _let_sql(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _with_geodesic_sql(bearing: str, body: str) -> str:
    """Wrap ``body`` so that ``g`` is the geodesic starting at latitude ``ends.low`` with ``bearing`` from east."""
    heading = f"""struct(
        cos({bearing}) * cos(ends.low) AS east,
        -sin({bearing}) * cos(ends.low) AS north1,
        sqrt(pow(sin({bearing}) * cos(ends.low), 2)
             + sin(ends.low + ends.high) * sin(ends.low - ends.high)) AS north2)"""
    arc1 = "atan2(sin(ends.low), h.north1)"
    arc2 = "atan2(sin(ends.high), h.north2)"
    geodesic = f"""struct(
        {arc2} - {arc1} AS arc,
        cos({arc2} + {arc1}) AS middle,
        atan2(h.east * sin(ends.high), h.north2) - atan2(h.east * sin(ends.low), h.north1) AS turn,
        h.east AS east,
        1 - h.east * h.east AS tilt)"""
    return _let_sql("h", heading, _let_sql("g", geodesic, body))


def geodesic_distance(a: str, b: str) -> Column:
    """Return the geodesic distance, accurate to a millimetre at any range. Slow; intended for distant pairs.

    Uses the series from Vincenty (1975). Vincenty's iteration fails to converge for nearly antipodal points, so the
    bearing is found by bisection instead. The endpoints are put in the canonical form of Karney (2013), in which
    the longitude difference increases monotonically with the bearing.
    """

    def reduced_latitude(position: str) -> str:
        return f"atan2(abs({position}.z) / {1 - FLATTENING}D, hypot({position}.x, {position}.y))"

    latitudes = f"{reduced_latitude(a)}, {reduced_latitude(b)}"
    endpoints = f"""struct(
        -greatest({latitudes}, 1e-12D) AS low,
        least({latitudes}) * if({a}.z * {b}.z > 0, -1, 1) AS high,
        pi() - abs(pi() - abs(atan2({a}.y, {a}.x) - atan2({b}.y, {b}.x))) AS apart)"""

    c = f"({FLATTENING / 16}D * g.tilt * (4 + {FLATTENING}D * (4 - 3 * g.tilt)))"
    delta_lon = f"""g.turn - (1 - {c}) * {FLATTENING}D * g.east * (g.arc + {c} * sin(g.arc)
        * (g.middle + {c} * cos(g.arc) * (2 * g.middle * g.middle - 1)))"""
    bearing = f"""aggregate(sequence(2, {_BISECTION_ITERATIONS}), 0D, (guess, step) ->
        guess + if({_with_geodesic_sql("guess", delta_lon)} < ends.apart, pi(), -pi()) / pow(2, step))"""

    u_sq = f"({_AXIS_RATIO_SQUARED - 1}D * g.tilt)"
    scale = (
        f"1 + {u_sq} / 16384 * (4096 + {u_sq} * (-768 + {u_sq} * (320 - 175 * {u_sq})))"
    )
    delta_sigma = _let_sql(
        "r",
        f"{u_sq} / 1024 * (256 + {u_sq} * (-128 + {u_sq} * (74 - 47 * {u_sq})))",
        """r * sin(g.arc) * (g.middle + r / 4 * (cos(g.arc) * (2 * g.middle * g.middle - 1)
            - r / 6 * g.middle * (4 * pow(sin(g.arc), 2) - 3) * (4 * g.middle * g.middle - 3)))""",
    )
    distance = f"{POLAR_RADIUS}D * ({scale}) * (g.arc - {delta_sigma})"
    return F.expr(
        _let_sql(
            "ends",
            endpoints,
            _let_sql("bearing", bearing, _with_geodesic_sql("bearing", distance)),
        )
    )
