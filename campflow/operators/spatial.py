"""Spatial joins expressed as equi-joins on grid keys.

* ``area_edges`` turns (multi)polygon rows into one row per ring edge.
* ``points_in_areas`` is a point-in-polygon join: points meet the ring edges of
  their horizontal band, an even-odd ray count decides inside, an exact
  on-segment test keeps border points.  Work per point is the number of edges
  in its band, never the whole boundary.
* ``lines_touching_areas`` keeps lines with a vertex inside an area or a segment
  meeting one of its rings (segments meet ring edges on shared grid cells).
* ``nearest_lines`` is a k-nearest join within a radius: segments are listed
  under every grid cell they pass through, points look in their 3x3 block.

Callers should run these on distinct points (a few thousand ZIP or facility
locations), then join the answer back to the large fact table by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campflow.functions import geometry as G
from campflow.sources.tables import keep_table

DEFAULT_BAND_M = 20000.0
EPS = 1e-6


def area_edges(areas: DataFrame, geom_col: str = "geom", id_col: str = "area_id") -> DataFrame:
    """One row per ring edge: ``area_id, poly, ring, ax, ay, bx, by`` (ring 0 is the outer ring)."""
    parsed = areas.select(F.col(id_col).alias("area_id"), G.wkt_polygon_rings(geom_col).alias("polys"))
    rings = (parsed.select("area_id", F.posexplode("polys").alias("poly", "rings"))
             .select("area_id", "poly", F.posexplode("rings").alias("ring", "pts")))
    return (rings.select("area_id", "poly", "ring", F.explode(G.segments("pts")).alias("s"))
            .select("area_id", "poly", "ring", F.col("s.ax").alias("ax"), F.col("s.ay").alias("ay"),
                    F.col("s.bx").alias("bx"), F.col("s.by").alias("by")))


def points_in_areas(points: DataFrame, key_cols: list[str], x_col: str, y_col: str,
                    edges: DataFrame, band_m: float = DEFAULT_BAND_M) -> DataFrame:
    """Rows ``key_cols + [area_id]`` for every area that holds the point (border included).

    A polygon holds a point inside or on its outer ring and not strictly inside a
    hole (a hole's rim counts as held); a multipolygon holds it if any part does.
    """
    banded_edges = edges.select(
        "area_id", "poly", "ring", "ax", "ay", "bx", "by",
        F.explode(F.sequence(F.floor(F.least("ay", "by") / band_m),
                             F.floor(F.greatest("ay", "by") / band_m))).alias("band"))
    pts = (points.select(*key_cols, F.col(x_col).alias("_px"), F.col(y_col).alias("_py"))
           .where(F.col("_px").isNotNull() & F.col("_py").isNotNull())
           .withColumn("band", F.floor(F.col("_py") / band_m)))
    px, py = F.col("_px"), F.col("_py")
    ax, ay, bx, by = F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")
    straddles = (ay > py) != (by > py)
    crosses = straddles & (px < ax + (py - ay) * (bx - ax) / (by - ay))
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    on_edge = ((cross == 0) & (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
               & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by)))
    per_ring = (pts.join(banded_edges, "band")
                .where((py >= F.least(ay, by)) & (py <= F.greatest(ay, by)))
                .groupBy(*key_cols, "area_id", "poly", "ring")
                .agg((F.sum(crosses.cast("int")) % 2 == 1).alias("odd"),
                     F.max(on_edge).alias("on")))
    per_poly = (per_ring.groupBy(*key_cols, "area_id", "poly")
                .agg(F.max((F.col("ring") == 0) & (F.col("odd") | F.col("on"))).alias("in_outer"),
                     F.max((F.col("ring") > 0) & F.col("odd") & ~F.col("on")).alias("in_hole")))
    return (per_poly.where(F.col("in_outer") & ~F.col("in_hole"))
            .select(*key_cols, "area_id").distinct())


def segment_cells(ax, ay, bx, by, cell_m: float):
    """Array of ``struct<cx, cy>`` grid cells that segment ab passes through (a superset)."""
    ax, ay, bx, by = map(G._col, (ax, ay, bx, by))
    minx, maxx = F.least(ax, bx), F.greatest(ax, bx)
    c = F.lit(cell_m)

    def column_cells(cx):
        xl = F.greatest(minx, cx * c)
        xr = F.least(maxx, (cx + 1) * c)
        vertical = bx == ax
        yl = F.when(vertical, F.least(ay, by)).otherwise(ay + (xl - ax) * (by - ay) / (bx - ax))
        yr = F.when(vertical, F.greatest(ay, by)).otherwise(ay + (xr - ax) * (by - ay) / (bx - ax))
        lo = F.floor((F.least(yl, yr) - EPS) / c)
        hi = F.floor((F.greatest(yl, yr) + EPS) / c)
        return F.transform(F.sequence(lo, hi), lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))
    cols = F.sequence(F.floor((minx - EPS) / c), F.floor((maxx + EPS) / c))
    return F.flatten(F.transform(cols, column_cells))


def explode_segments_to_cells(df: DataFrame, line_col: str, keep: list[str], cell_m: float) -> DataFrame:
    """One row per (row, segment, cell): ``keep + [i, ax, ay, bx, by, cx, cy]``."""
    segs = df.select(*keep, F.explode(G.segments(line_col)).alias("s")).select(
        *keep, "s.i", "s.ax", "s.ay", "s.bx", "s.by")
    return (segs.select("*", F.explode(segment_cells("ax", "ay", "bx", "by", cell_m)).alias("c"))
            .select(*keep, "i", "ax", "ay", "bx", "by", F.col("c.cx").alias("cx"),
                    F.col("c.cy").alias("cy")))


def lines_touching_areas(lines: DataFrame, id_col: str, line_col: str, edges: DataFrame,
                         band_m: float = DEFAULT_BAND_M, cell_m: float = 25000.0) -> DataFrame:
    """Rows ``(id_col, area_id)`` for each area a line touches: a vertex inside or on
    the border, or a segment meeting a ring edge.  Lines are kept whole.

    A line none of whose segments meets a ring edge lies wholly inside or wholly
    outside each area, so only its first vertex needs the point-in-area test; the
    other vertices are covered by the segment test.
    """
    vertices = (lines.where(F.size(line_col) > 0)
                .select(F.col(id_col).alias("_lid"), F.col(line_col)[0]["x"].alias("vx"),
                        F.col(line_col)[0]["y"].alias("vy")))
    # Test each distinct position once, then map back to the lines.
    positions = vertices.select("vx", "vy").distinct()
    inside_pos = points_in_areas(positions, ["vx", "vy"], "vx", "vy", edges, band_m)
    by_vertex = vertices.join(inside_pos, ["vx", "vy"]).select("_lid", "area_id")

    road_cells = explode_segments_to_cells(lines.withColumnRenamed(id_col, "_lid"), line_col,
                                           ["_lid"], cell_m)
    edge_cells = (edges.select("area_id", "ax", "ay", "bx", "by",
                               F.explode(segment_cells("ax", "ay", "bx", "by", cell_m)).alias("c"))
                  .select("area_id", F.col("ax").alias("ex1"), F.col("ay").alias("ey1"),
                          F.col("bx").alias("ex2"), F.col("by").alias("ey2"),
                          F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy")))
    by_crossing = (road_cells.join(edge_cells, ["cx", "cy"])
                   .where(G.segments_intersect("ax", "ay", "bx", "by", "ex1", "ey1", "ex2", "ey2"))
                   .select("_lid", "area_id"))
    return by_vertex.unionByName(by_crossing).distinct().withColumnRenamed("_lid", id_col)


def nearest_lines(points: DataFrame, key_cols: list[str], x_col: str, y_col: str,
                  lines: DataFrame, line_id: str, line_col: str, payload: list[str],
                  radius_m: float = 100000.0) -> DataFrame:
    """For each point, the line nearest to it within ``radius_m`` (ties to the lower
    line id).  Returns ``key_cols + [line_id] + payload + [distance_m]``; points with
    no line in reach get NULLs (left join semantics on the points).

    The search starts with small cells, where few lines meet a point, and widens only
    for points that have no line within a cell's side."""
    pts = points.select(*key_cols, F.col(x_col).alias("_px"), F.col(y_col).alias("_py"))
    left = pts.where(F.col("_px").isNotNull() & F.col("_py").isNotNull()).distinct()
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    dist = G.point_segment_distance("_px", "_py", "ax", "ay", "bx", "by")
    found = None
    for reach in (radius_m / 16, radius_m / 4, radius_m):
        probe = (left.select("*", F.explode(offsets).alias("o"))
                 .select(*key_cols, "_px", "_py",
                         (F.floor(F.col("_px") / reach) + F.col("o.dx")).alias("cx"),
                         (F.floor(F.col("_py") / reach) + F.col("o.dy")).alias("cy")))
        best = keep_table(
            explode_segments_to_cells(lines, line_col, [line_id] + payload, reach)
            .join(probe, ["cx", "cy"])
            .select(*key_cols, F.struct(dist.alias("d"), line_id, *payload).alias("b"))
            .where(F.col("b.d") <= reach)
            .groupBy(*key_cols).agg(F.min("b").alias("b"))
            .select(*key_cols, *[F.col("b." + c).alias(c) for c in [line_id] + payload],
                    F.col("b.d").alias("distance_m")), "nearest")
        found = best if found is None else found.unionByName(best)
        left = keep_table(left.join(best.select(*key_cols), key_cols, "left_anti"), "not-near")
        if left.isEmpty():
            break
    return pts.select(*key_cols).join(found, key_cols, "left")
