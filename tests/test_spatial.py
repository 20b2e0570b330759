import random

from pyspark.sql import functions as F

from campflow.operators import spatial

SQUARE_WITH_HOLE = "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"
# A concave shape with a notch, plus an island inside the hole of the first row.
CONCAVE = ("POLYGON ((0 0, 100 0, 100 60, 60 60, 60 30, 40 30, 40 60, 0 60, 0 0), "
           "(10 10, 30 10, 30 20, 10 20, 10 10))")
ISLAND = "MULTIPOLYGON (((12 12, 18 12, 18 18, 12 18, 12 12)), ((200 200, 210 200, 205 210, 200 200)))"


def _areas(spark, *wkts):
    return spark.createDataFrame([(i + 1, f"a{i}", w) for i, w in enumerate(wkts)],
                                 "area_id bigint, name string, geom string")


def _points(spark, pts):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)],
                                 "pid int, x double, y double")


def test_square_with_hole_border_counts(spark):
    edges = spatial.area_edges(_areas(spark, SQUARE_WITH_HOLE))
    pts = _points(spark, [(1, 1), (0, 5), (5, 5), (11, 5), (4, 5), (10, 10)])
    got = {r.pid for r in spatial.points_in_areas(pts, ["pid"], "x", "y", edges, band_m=3.0).collect()}
    # inside, on the outer border, in the hole, outside, on the hole's rim, on a corner
    assert got == {0, 1, 4, 5}


def _ring_contains(ring, x, y):
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            inside = not inside
    return inside


def _on_ring(ring, x, y):
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if cross == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return True
    return False


def _brute_area(polys, x, y):
    for rings in polys:
        outer, holes = rings[0], rings[1:]
        if not (_ring_contains(outer, x, y) or _on_ring(outer, x, y)):
            continue
        if any(_ring_contains(h, x, y) and not _on_ring(h, x, y) for h in holes):
            continue
        return True
    return False


def test_points_in_areas_matches_brute_force(spark):
    concave = [[[(0, 0), (100, 0), (100, 60), (60, 60), (60, 30), (40, 30), (40, 60), (0, 60), (0, 0)],
                [(10, 10), (30, 10), (30, 20), (10, 20), (10, 10)]]]
    island = [[[(12, 12), (18, 12), (18, 18), (12, 18), (12, 12)]],
              [[(200, 200), (210, 200), (205, 210), (200, 200)]]]
    rnd = random.Random(7)
    pts = [(rnd.randint(-10, 110), rnd.randint(-10, 70)) for _ in range(400)]
    pts += [(50, 30), (40, 45), (60, 60), (10, 15), (15, 15), (205, 205), (100, 30)]
    edges = spatial.area_edges(_areas(spark, CONCAVE, ISLAND))
    got = {(r.pid, r.area_id) for r in
           spatial.points_in_areas(_points(spark, pts), ["pid"], "x", "y", edges, band_m=7.0).collect()}
    want = set()
    for i, (x, y) in enumerate(pts):
        if _brute_area(concave, x, y):
            want.add((i, 1))
        if _brute_area(island, x, y):
            want.add((i, 2))
    assert got == want


def test_line_crossing_area_is_kept_whole(spark):
    edges = spatial.area_edges(_areas(spark, SQUARE_WITH_HOLE))
    lines = spark.createDataFrame([(1, [(-5.0, 1.0), (15.0, 1.0)]), (2, [(-5.0, -5.0), (-1.0, -1.0)]),
                                   (3, [(5.0, 5.0), (5.0, 7.0)]), (4, [(5.0, 4.5), (5.5, 5.5)])],
                                  "id bigint, geom array<struct<x:double,y:double>>")
    got = {r.id for r in spatial.lines_touching_areas(lines, "id", "geom", edges, band_m=3.0, cell_m=4.0).collect()}
    # line 3 starts in the hole and crosses its rim into the area; line 4 stays
    # strictly inside the hole, so it does not touch the area
    assert got == {1, 3}


def test_nearest_lines_rule_and_radius(spark):
    roads = spark.createDataFrame([(7, [(0.0, 0.0), (1000.0, 0.0)], 1, 2)],
                                  "id bigint, geom array<struct<x:double,y:double>>, source bigint, target bigint")
    pts = spark.createDataFrame([("a", 990.0, 10.0), ("b", 0.0, 100001.0)], "k string, x double, y double")
    got = {r.k: r.source for r in spatial.nearest_lines(pts, ["k"], "x", "y", roads, "id", "geom",
                                                      ["source"], 100000.0).collect()}
    assert got == {"a": 1, "b": None}


def test_nearest_lines_matches_brute_force(spark):
    rnd = random.Random(3)
    lines = []
    for i in range(60):
        x, y = rnd.uniform(0, 5000), rnd.uniform(0, 5000)
        pts = [(x, y)]
        for _ in range(rnd.randint(1, 3)):
            x, y = x + rnd.uniform(-400, 400), y + rnd.uniform(-400, 400)
            pts.append((x, y))
        lines.append((i, pts))
    probes = [(f"p{i}", rnd.uniform(-500, 5500), rnd.uniform(-500, 5500)) for i in range(80)]
    roads = spark.createDataFrame(lines, "id bigint, geom array<struct<x:double,y:double>>")
    got = {r.k: (r.id, r.distance_m) for r in spatial.nearest_lines(
        spark.createDataFrame(probes, "k string, x double, y double"), ["k"], "x", "y", roads, "id", "geom",
        [], 700.0).collect()}

    def dist(px, py, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        l2 = dx * dx + dy * dy
        t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - a[0]) * dx + (py - a[1]) * dy) / l2))
        return ((px - a[0] - t * dx) ** 2 + (py - a[1] - t * dy) ** 2) ** 0.5
    for k, px, py in probes:
        best = min(((min(dist(px, py, a, b) for a, b in zip(p, p[1:])), i) for i, p in lines))
        if best[0] <= 700.0:
            assert got[k][0] == best[1]
            assert abs(got[k][1] - best[0]) < 1e-6
        else:
            assert got[k][0] is None


def test_segment_cells_cover_the_segment(spark):
    df = spark.createDataFrame([(0.0, 0.0, 95.0, 37.0)], "ax double, ay double, bx double, by double")
    cells = {(c.cx, c.cy) for c in df.select(F.explode(spatial.segment_cells("ax", "ay", "bx", "by", 10.0))
                                             .alias("c")).select("c.*").collect()}
    for k in range(0, 1001):
        t = k / 1000
        x, y = 95.0 * t, 37.0 * t
        assert (int(x // 10), int(y // 10)) in cells


def _segments_meet(a, b, c, d):
    def orient(p, q, r):
        return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])

    def on_box(p, q, r):
        return min(p[0], q[0]) <= r[0] <= max(p[0], q[0]) and min(p[1], q[1]) <= r[1] <= max(p[1], q[1])
    o1, o2, o3, o4 = orient(a, b, c), orient(a, b, d), orient(c, d, a), orient(c, d, b)
    if o1 * o2 < 0 and o3 * o4 < 0:
        return True
    return ((o1 == 0 and on_box(a, b, c)) or (o2 == 0 and on_box(a, b, d))
            or (o3 == 0 and on_box(c, d, a)) or (o4 == 0 and on_box(c, d, b)))


def test_lines_touching_areas_matches_brute_force(spark):
    concave = [[[(0, 0), (100, 0), (100, 60), (60, 60), (60, 30), (40, 30), (40, 60), (0, 60), (0, 0)],
                [(10, 10), (30, 10), (30, 20), (10, 20), (10, 10)]]]
    island = [[[(12, 12), (18, 12), (18, 18), (12, 18), (12, 12)]],
              [[(200, 200), (210, 200), (205, 210), (200, 200)]]]
    rnd = random.Random(11)
    lines = []
    for i in range(300):
        x, y = rnd.randint(-20, 220), rnd.randint(-20, 220)
        pts = [(float(x), float(y))]
        for _ in range(rnd.randint(0, 4)):
            x, y = x + rnd.randint(-25, 25), y + rnd.randint(-25, 25)
            pts.append((float(x), float(y)))
        lines.append((i, pts))
    lines.append((1000, [(20.0, 15.0), (22.0, 16.0)]))   # wholly inside a hole
    lines.append((1001, [(50.0, 45.0), (50.0, 50.0)]))   # wholly in the notch, outside
    lines.append((1002, [(-5.0, 65.0), (105.0, 65.0)]))  # passes above, never touching
    edges = spatial.area_edges(_areas(spark, CONCAVE, ISLAND))
    df = spark.createDataFrame(lines, "id bigint, geom array<struct<x:double,y:double>>")
    got = {(r.id, r.area_id) for r in
           spatial.lines_touching_areas(df, "id", "geom", edges, band_m=9.0, cell_m=13.0).collect()}
    want = set()
    for i, pts in lines:
        for area_id, polys in ((1, concave), (2, island)):
            rings = [ring for poly in polys for ring in poly]
            held = any(_brute_area(polys, x, y) for x, y in pts)
            meets = any(_segments_meet(a, b, c, d) for a, b in zip(pts, pts[1:])
                        for ring in rings for c, d in zip(ring, ring[1:]))
            if held or meets:
                want.add((i, area_id))
    assert got == want
