"""Geometry as plain columns.

Points are ``struct<x:double,y:double>``; lines are arrays of points.  All measures
are planar, in metres of the spherical Lambert azimuthal equal-area projection.
Everything here is a built-in column expression, so it stays inside whole-stage
code generation (or the interpreted higher-order functions for arrays); the one
exception is the EWKB decoder, an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import math
import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spherical Lambert azimuthal equal-area: sphere radius in metres and the
# projection centre (longitude, latitude) in degrees.
EARTH_RADIUS_M = 6370997.0
CENTRE_LON_DEG = -100.0
CENTRE_LAT_DEG = 45.0

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(POINT)
MULTILINE = T.ArrayType(LINE)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_xy(lon, lat) -> tuple[Column, Column]:
    """Project longitude/latitude degrees to metres (x, y); NULL in gives NULL out."""
    lon, lat = _col(lon), _col(lat)
    phi = F.radians(lat)
    delta = F.radians(lon - F.lit(CENTRE_LON_DEG))
    s0 = math.sin(math.radians(CENTRE_LAT_DEG))
    c0 = math.cos(math.radians(CENTRE_LAT_DEG))
    k = F.sqrt(F.lit(2.0) / (F.lit(1.0) + F.lit(s0) * F.sin(phi) + F.lit(c0) * F.cos(phi) * F.cos(delta)))
    x = F.lit(EARTH_RADIUS_M) * k * F.cos(phi) * F.sin(delta)
    y = F.lit(EARTH_RADIUS_M) * k * (F.lit(c0) * F.sin(phi) - F.lit(s0) * F.cos(phi) * F.cos(delta))
    return x, y


def project_point(lon, lat) -> Column:
    """A projected point struct, NULL unless both coordinates are present."""
    lon, lat = _col(lon), _col(lat)
    x, y = project_xy(lon, lat)
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(x.alias("x"), y.alias("y")))


def project_line(lonlat_line) -> Column:
    """Project every vertex of a longitude/latitude line to metres."""
    def one(p):
        x, y = project_xy(p["x"], p["y"])
        return F.struct(x.alias("x"), y.alias("y"))
    return F.transform(_col(lonlat_line), one)


_NUM = r"([-+0-9.eEnNaAiIfFtTyY]+)"


def wkt_point_x(wkt) -> Column:
    return F.regexp_extract(_col(wkt), r"POINT\s*\(\s*" + _NUM + r"\s+" + _NUM + r"\s*\)", 1).cast("double")


def wkt_point_y(wkt) -> Column:
    return F.regexp_extract(_col(wkt), r"POINT\s*\(\s*" + _NUM + r"\s+" + _NUM + r"\s*\)", 2).cast("double")


def wkt_polygon_rings(wkt) -> Column:
    """Parse a WKT POLYGON or MULTIPOLYGON into ``array<array<array<point>>>``:
    polygons, then rings (outer first), then points."""
    body = F.regexp_replace(F.trim(_col(wkt)), r"^[A-Za-z]+\s*", "")
    # Strip the outermost parentheses of the MULTIPOLYGON / POLYGON body.
    is_multi = F.upper(F.trim(_col(wkt))).startswith("MULTIPOLYGON")
    inner = F.regexp_replace(F.regexp_replace(body, r"^\(\s*", ""), r"\s*\)$", "")
    polys = F.when(is_multi, F.split(inner, r"\)\s*\)\s*,\s*\(\s*\(")).otherwise(F.array(inner))

    def parse_poly(p):
        cleaned = F.regexp_replace(F.regexp_replace(p, r"^[\s(]+", ""), r"[\s)]+$", "")
        rings = F.split(cleaned, r"\)\s*,\s*\(")

        def parse_ring(r):
            pts = F.split(F.trim(r), r"\s*,\s*")
            return F.transform(pts, lambda s: F.struct(
                F.split(F.trim(s), r"\s+")[0].cast("double").alias("x"),
                F.split(F.trim(s), r"\s+")[1].cast("double").alias("y")))
        return F.transform(rings, parse_ring)
    return F.transform(polys, parse_poly)


def line_length(line) -> Column:
    """Planar length of a line: sum of distances between consecutive vertices."""
    g = _col(line)
    return F.when(F.size(g) < 2, F.lit(0.0)).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.size(g) - 1), F.lit(0.0),
                    lambda acc, i: acc + F.hypot(g[i]["x"] - g[i - 1]["x"], g[i]["y"] - g[i - 1]["y"])))


def segments(line) -> Column:
    """``array<struct<i, ax, ay, bx, by>>`` of a line's consecutive vertex pairs (i from 0)."""
    g = _col(line)
    return F.when(F.size(g) < 2, F.array().cast(
        "array<struct<i:int,ax:double,ay:double,bx:double,by:double>>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.size(g) - 1), lambda i: F.struct(
            (i - 1).alias("i"), g[i - 1]["x"].alias("ax"), g[i - 1]["y"].alias("ay"),
            g[i]["x"].alias("bx"), g[i]["y"].alias("by"))))


def point_segment_distance(px, py, ax, ay, bx, by) -> Column:
    """Least planar distance from point p to segment ab (a degenerate segment is a point)."""
    px, py, ax, ay, bx, by = map(_col, (px, py, ax, ay, bx, by))
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - ax) * dx + (py - ay) * dy) / len2)))
    return F.hypot(px - (ax + t * dx), py - (ay + t * dy))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def segments_intersect(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """True when closed segments ab and cd share at least one point."""
    ax, ay, bx, by, cx, cy, dx, dy = map(_col, (ax, ay, bx, by, cx, cy, dx, dy))
    o1 = _orient(ax, ay, bx, by, cx, cy)
    o2 = _orient(ax, ay, bx, by, dx, dy)
    o3 = _orient(cx, cy, dx, dy, ax, ay)
    o4 = _orient(cx, cy, dx, dy, bx, by)

    def on_box(px, py, qx, qy, rx, ry):
        return ((rx >= F.least(px, qx)) & (rx <= F.greatest(px, qx))
                & (ry >= F.least(py, qy)) & (ry <= F.greatest(py, qy)))
    proper = (F.signum(o1) * F.signum(o2) < 0) & (F.signum(o3) * F.signum(o4) < 0)
    touching = (((o1 == 0) & on_box(ax, ay, bx, by, cx, cy))
                | ((o2 == 0) & on_box(ax, ay, bx, by, dx, dy))
                | ((o3 == 0) & on_box(cx, cy, dx, dy, ax, ay))
                | ((o4 == 0) & on_box(cx, cy, dx, dy, bx, by)))
    return proper | touching


def _fmt(v: Column) -> Column:
    # Plain decimal with three places (millimetres): never an exponent.
    return F.regexp_replace(F.format_number(v, 3), ",", "")


def line_wkt(line) -> Column:
    """``LINESTRING(x y,x y,...)`` with plain decimal numbers."""
    g = _col(line)
    return F.concat(F.lit("LINESTRING("),
                    F.array_join(F.transform(g, lambda p: F.concat(_fmt(p["x"]), F.lit(" "), _fmt(p["y"]))), ","),
                    F.lit(")"))


def _decode_one(buf) -> list | None:
    if buf is None:
        return None
    b = bytes(buf)
    if len(b) < 9:
        return None
    order = "<" if b[0] == 1 else ">"
    gtype = struct.unpack_from(order + "I", b, 1)[0]
    off = 5
    if gtype & 0x20000000:
        off += 4
    dims = 2 + (1 if gtype & 0x80000000 else 0) + (1 if gtype & 0x40000000 else 0)
    base = gtype & 0x0FFFFFFF
    if base % 1000 not in (2,):
        return None
    n = struct.unpack_from(order + "I", b, off)[0]
    off += 4
    arr = np.frombuffer(b, dtype=np.dtype(order + "f8"), count=n * dims, offset=off).reshape(n, dims)
    return arr[:, :2].reshape(-1).tolist()


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def ewkb_line_coords(wkb: pd.Series) -> pd.Series:
    """Flat ``[lon0, lat0, lon1, lat1, ...]`` of an (E)WKB LineString, any byte order."""
    return wkb.map(_decode_one)


def pairs_to_line(flat) -> Column:
    """``[x0, y0, x1, y1, ...]`` to a line of points.

    The flat array must already be a column (a Python UDF result cannot be
    used inside a higher-order function), see ``decode_ewkb_lines``.
    """
    flat = _col(flat)
    return F.transform(F.sequence(F.lit(0), (F.size(flat) / 2).cast("int") - 1),
                       lambda i: F.struct(flat[i * 2].alias("x"), flat[i * 2 + 1].alias("y")))


def decode_ewkb_lines(df, wkb_col: str, out_col: str):
    """Add ``out_col``: the (E)WKB LineString of ``wkb_col`` as (longitude, latitude) points."""
    return (df.withColumn("_flat_coords", ewkb_line_coords(F.col(wkb_col)))
            .withColumn(out_col, pairs_to_line("_flat_coords")).drop("_flat_coords"))
