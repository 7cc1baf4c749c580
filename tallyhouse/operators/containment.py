"""Point-in-polygon join in planar coordinates, implemented as an equi-join on grid cells.

Each polygon is indexed on a grid scaled to its own size, so neither huge nor tiny polygons cause a row explosion.
A cell stores only the edges that cross its grid row, since a horizontal ray cannot intersect any others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize_with_aggregate

_CELLS_PER_SIDE = 8
_MIN_CELL_SIZE = 1e-9

# Orient every edge upward so that a ring's winding order cannot affect floating-point rounding.
_EDGES_SQL = """flatten(transform(_rings, ring -> zip_with(
    ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)),
    (p, q) -> if(p.lat <= q.lat,
                 struct(p.lon AS x1, p.lat AS y1, q.lon AS x2, q.lat AS y2),
                 struct(q.lon AS x1, q.lat AS y1, p.lon AS x2, p.lat AS y2)))))"""

_IS_FINITE_SQL = (
    """forall(flatten(_rings), p -> abs(p.lon) + abs(p.lat) < double('Infinity'))"""
)

_CROSS_PRODUCT_SQL = "(e.x2 - e.x1) * (_y - e.y1) - (_x - e.x1) * (e.y2 - e.y1)"

# Ray casting: the number of edges that an eastward ray crosses, or null if the point lies on an edge.
_RAY_CROSSINGS_SQL = f"""aggregate(_edges, 0, (n, e) -> n + CASE
    WHEN _y < e.y1 OR _y > e.y2 THEN 0
    WHEN {_CROSS_PRODUCT_SQL} = 0 AND _x >= least(e.x1, e.x2) AND _x <= greatest(e.x1, e.x2) THEN NULL
    ELSE int(_y < e.y2 AND {_CROSS_PRODUCT_SQL} > 0) END)"""


def _prepare_polygons(polygons: DataFrame) -> DataFrame:
    """Drop empty or non-finite polygons and add edges, a bounding box and a cell size to the rest."""
    vertices = F.flatten("_rings")
    with_bounds = (
        polygons.where(F.size(vertices) > 0)
        .where(_IS_FINITE_SQL)
        .withColumns(
            {
                "_edges": F.expr(_EDGES_SQL),
                "_west": F.array_min(vertices["lon"]),
                "_east": F.array_max(vertices["lon"]),
                "_south": F.array_min(vertices["lat"]),
                "_north": F.array_max(vertices["lat"]),
            }
        )
    )
    target_size_sql = f"greatest(greatest(_east - _west, _north - _south) / {_CELLS_PER_SIDE}, {_MIN_CELL_SIZE}D)"
    return with_bounds.withColumn(
        "_size", F.expr(f"pow(4, ceil(log(4, {target_size_sql})))")
    ).drop("_rings")


def point_in_polygon_join(
    points: DataFrame, lon_col: str, lat_col: str, polygons: DataFrame, rings_col: str
) -> DataFrame:
    """Join each point to every polygon row that contains it, keeping all columns except ``rings_col``.

    Containment follows the even-odd rule, which supports holes and exclaves; points on an edge are outside.
    Open rings are closed implicitly. Geometry that is empty or contains a null matches no points.
    """
    prepared_polygons = _prepare_polygons(
        polygons.withColumnRenamed(rings_col, "_rings")
    )
    prepared_polygons, cell_sizes = materialize_with_aggregate(
        prepared_polygons, F.collect_set("_size")
    )
    row_edges_sql = "filter(_edges, e -> floor(e.y1 / _size) <= _row AND floor(e.y2 / _size) >= _row)"
    polygon_cells = (
        prepared_polygons.withColumn(
            "_row",
            F.expr("explode(sequence(floor(_south / _size), floor(_north / _size)))"),
        )
        .withColumn("_edges", F.expr(row_edges_sql))
        .withColumn(
            "_column",
            F.expr("explode(sequence(floor(_west / _size), floor(_east / _size)))"),
        )
    )
    point_cells = (
        points.withColumns({"_x": F.col(lon_col), "_y": F.col(lat_col)})
        .withColumn("_size", F.explode(F.lit(list(cell_sizes)).cast("array<double>")))
        .withColumns(
            {
                "_row": F.expr("floor(_y / _size)"),
                "_column": F.expr("floor(_x / _size)"),
            }
        )
    )
    in_bounds_sql = "_x >= _west AND _x <= _east AND _y >= _south AND _y <= _north"
    matches = point_cells.join(polygon_cells, ["_size", "_row", "_column"]).where(
        f"{in_bounds_sql} AND {_RAY_CROSSINGS_SQL} % 2 = 1"
    )
    return matches.select(*points.columns, *polygons.drop(rings_col).columns)
