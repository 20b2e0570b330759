import math
import struct

import pytest
from pyspark.sql import functions as F

from campflow.functions import geometry as G


def test_projection_known_points(spark):
    rows = [(-100.0, 45.0, 0.0, 0.0),
            (-105.0, 40.0, -425985.938, -542933.706),
            (-74.0, 40.7, 2148235.549, -133957.882),
            (-122.4, 37.8, -1942796.874, -536666.211)]
    df = spark.createDataFrame(rows, "lon double, lat double, ex double, ey double")
    x, y = G.project_xy("lon", "lat")
    for r in df.select(x.alias("x"), y.alias("y"), "ex", "ey").collect():
        assert r.x == pytest.approx(r.ex, abs=1e-3)
        assert r.y == pytest.approx(r.ey, abs=1e-3)


def test_projection_null_in_null_out(spark):
    df = spark.createDataFrame([(None, 45.0)], "lon double, lat double")
    assert df.select(G.project_point("lon", "lat").alias("p")).first().p is None


def _ewkb(points, srid=4326, big_endian=False):
    order = ">" if big_endian else "<"
    head = struct.pack(order + "BI", 0 if big_endian else 1, 2 | 0x20000000) + struct.pack(order + "i", srid)
    body = struct.pack(order + "I", len(points)) + b"".join(struct.pack(order + "dd", *p) for p in points)
    return head + body


def test_ewkb_round_trip_both_byte_orders(spark):
    pts = [(-100.25, 45.5), (-100.0, 45.75), (-100.0, 45.75)]
    df = spark.createDataFrame([(1, bytearray(_ewkb(pts))), (2, bytearray(_ewkb(pts, big_endian=True)))],
                               "id int, wkb binary")
    out = G.decode_ewkb_lines(df, "wkb", "line").orderBy("id").collect()
    for r in out:
        assert [(p.x, p.y) for p in r.line] == pts


def test_line_length_and_zero_length(spark):
    df = spark.createDataFrame([([(0.0, 0.0), (3.0, 4.0), (3.0, 4.0)],), ([(1.0, 1.0), (1.0, 1.0)],)],
                               "g array<struct<x:double,y:double>>")
    assert [r.n for r in df.select(G.line_length("g").alias("n")).collect()] == [5.0, 0.0]


def test_wkt_has_no_exponent(spark):
    df = spark.createDataFrame([([(12345678.9, -0.0001), (1e7, 2.5)],)], "g array<struct<x:double,y:double>>")
    text = df.select(G.line_wkt("g").alias("w")).first().w
    assert text == "LINESTRING(12345678.900 -0.000,10000000.000 2.500)"
    assert "E" not in text[len("LINESTRING"):]


def test_segments_intersect_cases(spark):
    cases = [((0, 0, 10, 0, 5, -5, 5, 5), True),     # crossing
             ((0, 0, 10, 0, 10, 0, 20, 5), True),     # touching at an end
             ((0, 0, 10, 0, 0, 1, 10, 1), False),     # parallel
             ((0, 0, 10, 0, 5, 0, 15, 0), True),      # collinear overlap
             ((0, 0, 1, 1, 2, 2, 3, 3), False)]       # collinear, apart
    df = spark.createDataFrame([tuple(float(v) for v in c) + (e,) for c, e in cases],
                               "ax double, ay double, bx double, by double, cx double, cy double, "
                               "dx double, dy double, e boolean")
    got = df.select(G.segments_intersect("ax", "ay", "bx", "by", "cx", "cy", "dx", "dy").alias("g"), "e").collect()
    assert all(r.g == r.e for r in got)


def test_point_segment_distance(spark):
    df = spark.createDataFrame([(990.0, 10.0, 0.0, 0.0, 1000.0, 0.0), (-3.0, 4.0, 0.0, 0.0, 1000.0, 0.0)],
                               "px double, py double, ax double, ay double, bx double, by double")
    d = [r.d for r in df.select(G.point_segment_distance("px", "py", "ax", "ay", "bx", "by").alias("d")).collect()]
    assert d[0] == pytest.approx(10.0)
    assert d[1] == pytest.approx(5.0)


def test_polygon_parse_multipolygon(spark):
    wkt = "MULTIPOLYGON (((0 0, 10 0, 10 10, 0 0)), ((20 20, 30 20, 30 30, 20 20), (21 21, 22 21, 22 22, 21 21)))"
    df = spark.createDataFrame([(wkt,)], "geom string")
    polys = df.select(G.wkt_polygon_rings("geom").alias("p")).first().p
    assert len(polys) == 2
    assert len(polys[1]) == 2
    assert (polys[1][1][0].x, polys[1][1][0].y) == (21.0, 21.0)
    assert not math.isnan(polys[0][0][-1].y)
