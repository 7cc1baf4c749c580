"""Exact geodesic nearest-neighbour search within groups, with no fixed search radius and no cross join.

Each point has a unique ``id``, a non-null ``group`` and a ``position`` (see ``functions.geodesy``).

1. Points with the same position are deduplicated into one site, and are each other's neighbours.
2. Sites are sorted along a Z-order curve. The closer of a site's two neighbours on the curve gives its
   search radius (``reach``), within which the true nearest site must lie.
3. Each site probes the at most eight grid cells that its radius overlaps, in a grid sized to that radius.

A site has a large radius only if it is alone in a large cell. So however dense a cell is, only a bounded number
of sites probe it, and the candidate count is linear in the number of sites. Dense cells are salted across tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import geodesy
from tallyhouse.functions.geodesy import AXES
from tallyhouse.operators.ranking import top_k_per_key
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.scratch import materialize, materialize_with_aggregate

# The Earth's curvature varies by a percent, so the nearest site by surface distance may have a slightly longer
# chord than another. The search radius is scaled by this factor, plus a margin in metres for coordinate rounding.
_SLACK, _MARGIN = 1.02, 1e-8
_EARTH_DIAMETER = 2 * geodesy.EQUATORIAL_RADIUS
_CELL_COLUMNS = [f"cell_{axis}" for axis in AXES]


def _deduplicate_positions(points: DataFrame) -> DataFrame:
    """Return one row per group and position, with the smallest ``id`` and the second smallest, if any, as ``twin``."""
    first_two = top_k_per_key(points, ["group", "position"], [F.asc("id")], 2, "place")
    return first_two.groupBy("group", "position").agg(
        F.min("id").alias("id"),
        F.min(F.when(F.col("place") == 2, F.col("id"))).alias("twin"),
    )


def _z_order_keys() -> dict[str, Column]:
    """Return three sort keys that interleave the 54 bits of each coordinate, at about nanometre resolution."""

    def spread_bits(axis: str, shift: int) -> str:
        bits = f"shiftright(floor((position.{axis} + pow(2, 23)) * pow(2, 30)), {shift}) & {2**18 - 1}"
        # Parsing binary digits as octal inserts two zero bits between them.
        return f"bigint(conv(bin({bits}), 8, 10))"

    return {
        f"curve_{shift}": F.expr(
            f"4 * {spread_bits('x', shift)} + 2 * {spread_bits('y', shift)} + {spread_bits('z', shift)}"
        )
        for shift in (36, 18, 0)
    }


def _tighten_gap_bounds(sites: DataFrame, *partition_cols: str) -> DataFrame:
    """Cap ``gap`` at the chord distance to each site's Z-order neighbours, and flag each partition's first and last site."""
    window = Window.partitionBy(*partition_cols).orderBy(*_z_order_keys())
    with_adjacent = sites.withColumns(
        {
            "before": F.lag("position").over(window),
            "after": F.lead("position").over(window),
        }
    )
    gap = F.least(
        geodesy.chord_distance("position", "before"),
        geodesy.chord_distance("position", "after"),
        "gap",
    )
    return with_adjacent.withColumns(
        {"gap": gap, "is_end": F.isnull("before") | F.isnull("after")}
    ).drop("before", "after")


def _gaps_within_ranges(sites: DataFrame) -> DataFrame:
    """Add ``gap``, an upper bound on the chord distance to the nearest site, computed per Z-order range partition."""
    z_order_keys = _z_order_keys()
    partitioned = sites.withColumns(z_order_keys).repartitionByRange(
        "group", *z_order_keys
    )
    with_initial_gap = partitioned.withColumns(
        {"range": F.spark_partition_id(), "gap": F.lit(_EARTH_DIAMETER)}
    )
    return _tighten_gap_bounds(with_initial_gap, "range", "group")


def _with_search_radius(sites: DataFrame) -> DataFrame:
    """Add the search radius as ``reach``. Boundary sites are also compared across partitions, so none is isolated."""
    gaps = materialize(_gaps_within_ranges(sites))
    merged_gaps = gaps.where("NOT is_end").unionByName(
        _tighten_gap_bounds(gaps.where("is_end"), "group")
    )
    return merged_gaps.select(
        *sites.columns, (F.col("gap") * _SLACK + _MARGIN).alias("reach")
    )


def _search_within_radius(
    probes: DataFrame,
    sites: DataFrame,
    distance: Callable[[str, str], Column],
    sparse: bool,
) -> DataFrame:
    """Return the nearest other site by ``distance`` for each probe that has one within its ``reach``.

    Set ``sparse`` to skip salting only if no radius is much larger than the smallest gap, so that no cell can be dense.
    """
    sized_probes = probes.select(
        "id",
        "group",
        "position",
        "reach",
        F.expr("pow(4, ceil(log(4, 2 * reach))) AS size"),
    )
    probe_cells, cell_sizes = materialize_with_aggregate(
        sized_probes, F.collect_set("size")
    )
    for axis, cell_col in zip(AXES, _CELL_COLUMNS):
        first_cell, last_cell = (
            f"floor((position.{axis} {sign} reach) / size)" for sign in "-+"
        )
        probe_cells = probe_cells.withColumn(
            cell_col, F.expr(f"explode(sequence({first_cell}, {last_cell}))")
        )

    targets = _assign_grid_cells(sites, cell_sizes)
    join_key = ["group", "size", *_CELL_COLUMNS]
    joined = (
        targets.join(probe_cells, join_key)
        if sparse
        else salted_join(targets, probe_cells, join_key, F.col("neighbour"), "inner")
    )
    candidates = joined.where(
        (F.col("id") != F.col("neighbour"))
        & (geodesy.chord_distance("position", "there") <= F.col("reach"))
    )
    nearest = F.min(
        F.struct(
            distance("position", "there").alias("distance"),
            "neighbour",
            "there",
            "position",
        )
    )
    return (
        candidates.groupBy("id", "group")
        .agg(nearest.alias("best"))
        .select("id", "group", "best.*")
    )


def _assign_grid_cells(sites: DataFrame, cell_sizes: Sequence[float]) -> DataFrame:
    """Assign every site to its cell in each grid. Cell sizes are powers of four, so there are fewer than thirty grids."""
    cell_size = F.explode(F.lit(list(cell_sizes)).cast("array<double>")).alias("size")
    targets = sites.select(
        "group",
        F.col("id").alias("neighbour"),
        F.col("position").alias("there"),
        cell_size,
    )
    return targets.withColumns(
        {
            cell_col: F.expr(f"floor(there.{axis} / size)")
            for axis, cell_col in zip(AXES, _CELL_COLUMNS)
        }
    )


def _find_nearest_sites(
    probes: DataFrame, sites: DataFrame, sparse: bool = False
) -> DataFrame:
    """Search with the cheap regional distance, then repeat with the exact geodesic distance for the few remote probes."""
    is_far = F.col("distance") > geodesy.MAX_REGIONAL_DISTANCE
    matches, any_far = materialize_with_aggregate(
        _search_within_radius(probes, sites, geodesy.regional_distance, sparse),
        F.bool_or(is_far),
    )
    if any_far:
        radius = (
            geodesy.chord_upper_bound(geodesy.geodesic_distance("position", "there"))
            + 1
        )
        far_matches = _search_within_radius(
            matches.where(is_far).withColumn("reach", radius),
            sites,
            geodesy.geodesic_distance,
            sparse,
        )
        matches = matches.where(~is_far).unionByName(far_matches)
    return matches.select("id", "group", "neighbour", "distance")


def find_nearest_neighbours(points: DataFrame) -> DataFrame:
    """Return ``id``, ``group``, ``neighbour`` and ``distance`` for every point that is not alone in its group.

    Ties are broken by the smallest id. ``points`` is read twice.
    """
    sites, has_duplicates = materialize_with_aggregate(
        _deduplicate_positions(points), F.bool_or(F.isnotnull("twin"))
    )
    nearest = _find_nearest_sites(
        _with_search_radius(sites).where(F.isnull("twin")), sites
    )
    if not has_duplicates:
        return nearest
    shared_sites = sites.where(F.isnotnull("twin")).withColumnRenamed("id", "first")
    neighbour_id = F.when(F.col("id") == F.col("first"), F.col("twin")).otherwise(
        F.col("first")
    )
    colocated_points = points.join(shared_sites, ["group", "position"])
    return nearest.union(
        colocated_points.select("id", "group", neighbour_id, F.lit(0.0))
    )


def find_closest_pair(points: DataFrame) -> DataFrame:
    """Return the single closest pair within any group, as ``first``, ``second``, ``group`` and ``distance``.

    ``first`` is the smaller id, and ties are broken by the smallest ids. The result is empty if no group has two points.
    """
    sites, has_duplicates = materialize_with_aggregate(
        _deduplicate_positions(points), F.bool_or(F.isnotnull("twin"))
    )
    if has_duplicates:
        shared_sites = sites.where(F.isnotnull("twin"))
        pairs = shared_sites.withColumns(
            {"neighbour": F.col("twin"), "distance": F.lit(0.0)}
        )
    else:
        min_gap = _gaps_within_ranges(sites).agg(F.min("gap")).first()[0] or 0.0
        pairs = _find_nearest_sites(
            sites.withColumn("reach", F.lit(min_gap * _SLACK + _MARGIN)),
            sites,
            sparse=True,
        )
    first = F.least("id", "neighbour").alias("first")
    second = F.greatest("id", "neighbour").alias("second")
    return (
        pairs.select(first, second, "group", "distance")
        .orderBy("distance", "first", "second")
        .limit(1)
    )
