"""Single-linkage clustering of points within a distance threshold, without enumerating all nearby pairs.

Each point has a unique ``id``, a non-null ``group`` and a ``position`` (see ``functions.geodesy``).
Space is divided into cubes small enough that all points in a cube are linked (Gan and Tao, 2015). It then remains
to decide, for each pair of nearby cubes, whether any of their points are within the radius. A small sample from each
cube (``witnesses``) resolves the pair immediately if the samples are linked or contain every point. Otherwise both
cubes are subdivided into smaller boxes, and the test is repeated for the boxes whose bounds are close enough.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.geodesy import AXES, chord_distance_sql
from tallyhouse.operators.components import label_groups
from tallyhouse.operators.ranking import top_k_per_key
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_aggregate,
    scratch_table,
)

# Distances are chord lengths, which are within a millimetre of the surface distance up to this radius.
MAX_RADIUS = 9_000.0

_MAX_SAMPLE_POINTS = 16
# Cubes are joined on blocks of this many cubes per side, so that each cube probes at most eight blocks.
_BLOCK_SIZE = 6
# In boxes of this size in metres, a sample point approximates every point to well within a millimetre.
_MIN_BOX_SIZE = 1e-4

# The minimum possible distance between a point in box ``a`` and a point in box ``b``.
_BOX_DISTANCE_SQL = "sqrt({})".format(
    " + ".join(
        f"pow(greatest(a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis}, 0), 2)"
        for axis in AXES
    )
)


def _box_id_sql(box_size: float) -> str:
    """Return SQL for the id of the box of this size that contains a point, scoped to the point's group."""
    return f"concat_ws(' ', {', '.join(f'floor(position.{axis} / {box_size}D)' for axis in AXES)}, `group`)"


def _build_boxes(points: DataFrame, box_size: float) -> DataFrame:
    """Return one ``box`` struct per non-empty box: its id, cube, bounds, sample and whether the sample is complete."""
    key = ["group", "cube", "parent", "name"]
    with_box_ids = points.withColumns(
        {
            "name": F.expr(_box_id_sql(box_size)),
            "parent": F.expr(_box_id_sql(2 * box_size)),
        }
    )
    bounds = with_box_ids.groupBy(*key).agg(
        F.struct(*(F.min(f"position.{axis}").alias(axis) for axis in AXES)).alias(
            "low"
        ),
        F.struct(*(F.max(f"position.{axis}").alias(axis) for axis in AXES)).alias(
            "high"
        ),
        (F.count("*") <= _MAX_SAMPLE_POINTS).alias("complete"),
    )
    sampled_points = top_k_per_key(
        with_box_ids.withColumn("draw", F.xxhash64("id")),
        key,
        [F.asc("draw")],
        _MAX_SAMPLE_POINTS,
        "place",
    )
    samples = sampled_points.groupBy(*key).agg(
        F.collect_list("position").alias("witnesses")
    )
    box = F.struct("name", "cube", "low", "high", "complete", "witnesses")
    return bounds.join(samples, key).select("group", "parent", box.alias("box"))


def _candidate_cube_pairs(
    cubes: DataFrame, cube_size: float, radius: float
) -> DataFrame:
    """Return each unordered pair ``(a, b)`` of distinct cubes that may be within the radius, exactly once."""
    block_width = _BLOCK_SIZE * cube_size
    probes = cubes.select("group", F.col("box").alias("a"))
    targets = cubes.select("group", F.col("box").alias("b"))
    for axis in AXES:
        # A cube is indexed by the block of its low corner, which may be one cube size further away than its nearest point.
        lower_bound = f"a.low.{axis} - {radius + cube_size}D"
        upper_bound = f"a.high.{axis} + {radius}D"
        blocks_sql = f"sequence(floor(({lower_bound}) / {block_width}D), floor(({upper_bound}) / {block_width}D))"
        probes = probes.withColumn(axis, F.explode(F.expr(blocks_sql)))
        targets = targets.withColumn(
            axis, F.expr(f"floor(b.low.{axis} / {block_width}D)")
        )
    return probes.join(targets, ["group", *AXES]).where("a.name < b.name")


def _subdivide_box_pairs(pairs: DataFrame, boxes: DataFrame) -> DataFrame:
    """Replace each pair of boxes with all pairs ``(a, b)`` of their child boxes, at most eight per box."""
    for side in "ab":
        children = boxes.select(
            F.col("parent").alias(f"{side}_name"), F.col("box").alias(side)
        )
        pairs = pairs.drop(side).join(children, f"{side}_name")
    return pairs


def _classify_box_pairs(pairs: DataFrame, radius: float) -> DataFrame:
    """Return the box pairs that are ``linked`` or still unresolved, with their cubes as ``a`` and ``b``."""
    is_linked_sql = f"exists(a.witnesses, p -> exists(b.witnesses, q -> {chord_distance_sql('p', 'q')} <= {radius}D))"
    # Exploding drops the pairs known to be unlinked; a filter would compare their samples a second time.
    status_sql = f"CASE WHEN {is_linked_sql} THEN array(true) WHEN NOT (a.complete AND b.complete) THEN array(false) END"
    return pairs.where(f"{_BOX_DISTANCE_SQL} <= {radius}D").selectExpr(
        "a.cube AS a",
        "b.cube AS b",
        "a.name AS a_name",
        "b.name AS b_name",
        f"explode({status_sql}) AS linked",
    )


def _find_linked_cubes(points: DataFrame, box_size: float, radius: float) -> DataFrame:
    """Return the cube pairs ``(a, b)`` with points within the radius. Each pass halves the size of unresolved boxes."""
    any_unresolved = ~F.bool_and("linked")
    pairs = _candidate_cube_pairs(
        materialize(_build_boxes(points, box_size)), box_size, radius
    )
    classified, has_unresolved = materialize_with_aggregate(
        _classify_box_pairs(pairs, radius), any_unresolved
    )
    links = classified.where("linked").select("a", "b")
    while has_unresolved and box_size > _MIN_BOX_SIZE:
        unresolved_pairs = classified.where("NOT linked").join(
            links, ["a", "b"], "left_anti"
        )
        unresolved_box_ids = unresolved_pairs.select(
            F.explode(F.array("a_name", "b_name")).alias("wanted")
        ).distinct()
        points = scratch_table(
            points.join(
                prepare_for_skew_join(unresolved_box_ids),
                F.expr(f"{_box_id_sql(box_size)} = wanted"),
                "left_semi",
            )
        )
        box_size /= 2
        pairs = _subdivide_box_pairs(
            unresolved_pairs, scratch_table(_build_boxes(points, box_size))
        )
        classified, has_unresolved = materialize_with_aggregate(
            _classify_box_pairs(pairs, radius), any_unresolved, scratch_table
        )
        links = links.union(classified.where("linked").select("a", "b").distinct())
    return links


def cluster_by_proximity(points: DataFrame, radius: float) -> DataFrame:
    """Return each point's ``id``, ``group``, ``cluster`` (the smallest id in the cluster) and ``cluster_size``.

    Points in the same group are linked if they are at most ``radius`` metres apart, with a tolerance of a millimetre.
    """
    if not 0 < radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be positive and at most {MAX_RADIUS} metres")
    cube_size = radius / math.sqrt(3)
    points = materialize(points.withColumn("cube", F.expr(_box_id_sql(cube_size))))
    clusters = label_groups(
        points.drop("position"),
        "cube",
        _find_linked_cubes(points, cube_size, radius),
        "id",
    )
    return clusters.select(
        "id",
        "group",
        F.col("group_label").alias("cluster"),
        F.col("group_size").alias("cluster_size"),
    )
