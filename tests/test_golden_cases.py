"""Small hand-built cases for the rules each job states: vertex merging, least-cost
paths, driving days, day cuts, simplification, line merging, cluster centres and
daily positions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campflow.operators import clustering, flows, roads, routes, routing, topology

LINE = "array<struct<x:double,y:double>>"


def _roads(spark, rows):
    return spark.createDataFrame(rows, f"id bigint, geom {LINE}")


def test_vertices_merge_within_tolerance_in_road_order(spark):
    # Ends in order at x = 0, 140, 280: 140 joins the vertex at 0, 280 is 280 m from
    # the only vertex, so it founds a second one.
    r = _roads(spark, [(1, [(0.0, 0.0), (140.0, 0.0)]), (2, [(280.0, 0.0), (280.0, 500.0)])])
    assigned, vertices = topology.assign_vertices(r)
    got = {(a.id, a.end): a.vertex_id for a in assigned.collect()}
    assert got == {(1, 0): 1, (1, 1): 1, (2, 0): 2, (2, 1): 3}
    v = {row.vertex_id: (row.x, row.y) for row in vertices.collect()}
    assert v == {1: (0.0, 0.0), 2: (280.0, 0.0), 3: (280.0, 500.0)}
    ends = {row.vertex_id: row.ends for row in topology.vertex_table(assigned, vertices).collect()}
    assert ends == {1: 2, 2: 1, 3: 1}


def test_vertex_chain_follows_founding_order(spark):
    # 0, 100, 200, 300 in road order: 100 joins 0; 200 is 200 m from vertex 1 so it
    # founds; 300 joins 200.  A plain "merge everything within 150 m" would give one vertex.
    r = _roads(spark, [(1, [(0.0, 0.0), (100.0, 0.0)]), (2, [(200.0, 0.0), (300.0, 0.0)])])
    assigned, _ = topology.assign_vertices(r)
    got = {(a.id, a.end): a.vertex_id for a in assigned.collect()}
    assert got == {(1, 0): 1, (1, 1): 1, (2, 0): 2, (2, 1): 2}


def test_nearest_existing_vertex_wins(spark):
    # The end at 120 is within 150 m of both vertices (0 and 200); the nearer one wins.
    r = _roads(spark, [(1, [(0.0, 0.0), (0.0, 1000.0)]), (2, [(200.0, 0.0), (200.0, 1000.0)]),
                       (3, [(120.0, 0.0), (120.0, -1000.0)])])
    assigned, _ = topology.assign_vertices(r)
    got = {(a.id, a.end): a.vertex_id for a in assigned.collect()}
    assert got[(3, 0)] == got[(2, 0)]


def _network(spark, rows):
    return spark.createDataFrame(rows, "id bigint, source bigint, target bigint, travel_cost double")


@pytest.mark.parametrize("roads_per_tile", [1, 100])
def test_shortest_paths_undirected_least_cost(spark, roads_per_tile):
    roads = _network(spark, [(1, 1, 2, 1.0), (2, 2, 3, 1.0), (3, 1, 3, 3.0)])
    pairs = spark.createDataFrame([("a", 1, 3), ("b", 3, 1), ("c", 1, 1), ("d", 1, 4)],
                                  "trip_id string, origin bigint, destination bigint")
    steps = routing.shortest_paths(roads, pairs, roads_per_tile).collect()
    by_trip = {}
    for s in steps:
        by_trip.setdefault(s.trip_id, []).append(s)
    assert set(by_trip) == {"a", "b"}
    for trip, (o, d) in {"a": (1, 3), "b": (3, 1)}.items():
        rows = sorted(by_trip[trip], key=lambda s: s.path_seq)
        assert [s.path_seq for s in rows] == list(range(1, len(rows) + 1))
        assert rows[0].node == o and rows[-1].node == d
        assert rows[-1].edge == -1 and rows[-1].cost == 0.0
        assert rows[-1].agg_cost == pytest.approx(2.0)
        assert [s.edge for s in rows[:-1]] == ([1, 2] if trip == "a" else [2, 1])


def test_parallel_roads_cheapest_counts(spark):
    roads = _network(spark, [(1, 1, 2, 5.0), (2, 2, 1, 2.0)])
    pairs = spark.createDataFrame([("a", 1, 2)], "trip_id string, origin bigint, destination bigint")
    rows = sorted(routing.shortest_paths(roads, pairs).collect(), key=lambda s: s.path_seq)
    assert rows[0].edge == 2 and rows[-1].agg_cost == pytest.approx(2.0)


def test_travel_times_include_same_vertex(spark):
    roads = _network(spark, [(1, 1, 2, 1.0), (2, 2, 3, 1.0), (3, 7, 8, 1.0)])
    o = spark.createDataFrame([(1,), (3,)], "origin bigint")
    d = spark.createDataFrame([(3,), (8,)], "destination bigint")
    got = {(r.origin, r.destination): r.hours for r in routing.travel_times(roads, o, d).collect()}
    assert got == {(1, 3): 2.0, (3, 3): 0.0}


def test_driving_days_bounds(spark):
    df = spark.createDataFrame([(8.99,), (9.0,), (18.0,), (27.0,), (80.0,)], "agg_cost double")
    got = [r.d for r in df.select(routes.driving_days("agg_cost").alias("d")).collect()]
    assert got == [1, 2, 3, 4, 4]


def test_split_by_day_cuts_at_fixed_fractions(spark):
    df = spark.createDataFrame([("t", [(0.0, 0.0), (1000000.0, 0.0)], 3)],
                               f"trip_id string, geom_simple {LINE}, num_days_driving int")
    pieces = sorted(routes.split_by_day(df).collect(), key=lambda r: r.segment)
    xs = [[p.x for p in r.geom] for r in pieces]
    assert [r.segment for r in pieces] == [1, 2, 3]
    assert xs[0] == pytest.approx([0.0, 330000.0])
    assert xs[1] == pytest.approx([330000.0, 660000.0])
    assert xs[2] == pytest.approx([660000.0, 1000000.0])


def test_split_by_day_keeps_inner_vertices_and_length(spark):
    line = [(0.0, 0.0), (300.0, 400.0), (300.0, 1000.0), (1000.0, 1000.0)]
    df = spark.createDataFrame([("t", line, 4)], f"trip_id string, geom_simple {LINE}, num_days_driving int")
    pieces = sorted(routes.split_by_day(df).collect(), key=lambda r: r.segment)

    def length(pts):
        return sum(((b.x - a.x) ** 2 + (b.y - a.y) ** 2) ** 0.5 for a, b in zip(pts, pts[1:]))
    lengths = [length(r.geom) for r in pieces]
    assert lengths == pytest.approx([450.0] * 4)
    for a, b in zip(pieces, pieces[1:]):
        assert (a.geom[-1].x, a.geom[-1].y) == pytest.approx((b.geom[0].x, b.geom[0].y))


@pytest.mark.parametrize("h,kept", [(150000.0, 3), (50000.0, 2)])
def test_simplify_tolerance(spark, h, kept):
    df = spark.createDataFrame([("t", 1.0, [(0.0, 0.0), (500000.0, h), (1000000.0, 0.0)])],
                               f"trip_id string, agg_cost double, geom {LINE}")
    row = routes.simplify_routes(df).first()
    assert len(row.geom_simple) == kept
    assert len(row.geom) == 3


def test_merge_orients_pieces_and_drops_repeated_joints(spark):
    paths = spark.createDataFrame([("t", 1, 1, 10, 1.0, 0.0), ("t", 2, 2, 11, 1.0, 1.0), ("t", 3, 3, -1, 0.0, 2.0)],
                                  "trip_id string, path_seq int, node bigint, edge bigint, cost double, agg_cost double")
    net = spark.createDataFrame([(10, [(0.0, 0.0), (1.0, 0.0)], 1, 2), (11, [(2.0, 0.0), (1.0, 0.0)], 3, 2)],
                                f"id bigint, geom {LINE}, source bigint, target bigint")
    rts = spark.createDataFrame([("t", 2.0)], "trip_id string, agg_cost double")
    row = routes.merge_route_lines(paths, net, rts).first()
    assert [(p.x, p.y) for p in row.geom] == [(0.0, 0.0), (1.0, 0.0), (2.0, 0.0)]


def test_centroids_use_distinct_points_and_means_use_rows(spark):
    labels = spark.createDataFrame([("a", 0, 0.0, 0.0), ("b", 0, 0.0, 0.0), ("c", 0, 3.0, 3.0)],
                                   "facilityid string, k_clusters int, facil_x double, facil_y double")
    c = clustering.cluster_centroids(labels, "facil_x", "facil_y").first()
    assert (c.x, c.y, c.sites) == (1.5, 1.5, 3)
    m = clustering.cluster_means(labels, "facil_x", "facil_y").first()
    assert (m.facil_x, m.facil_y) == (1.0, 1.0)


def test_travel_cost_one_hour_of_motorway(spark):
    df = spark.createDataFrame([(1, [(0.0, 0.0), (120701.0, 0.0)], "motorway"), (2, [(5.0, 5.0), (5.0, 5.0)], None)],
                               f"id bigint, geom {LINE}, highway string")
    got = {r.id: (r.estimated_speed, r.travel_cost) for r in roads.add_travel_cost(df).collect()}
    assert got == {1: (120701, 1.0), 2: (64373, 0.0)}


def test_daily_positions_two_driving_days(spark):
    master = spark.createDataFrame(
        [(1, "t", "f", "z", dt.date(2020, 6, 10), dt.date(2020, 6, 12), 2, 3)],
        "row_number bigint, trip_id string, facilityid string, customerzip string, startdate date, "
        "enddate date, num_days_driving int, numberofpeople int")
    got = sorted((r.day, r.position, r.segment) for r in flows.daily_positions(master).collect())
    assert got == [(dt.date(2020, 6, 7), "origin", None), (dt.date(2020, 6, 8), "transit", 1),
                   (dt.date(2020, 6, 9), "transit", 2), (dt.date(2020, 6, 10), "destination", None),
                   (dt.date(2020, 6, 11), "destination", None)]


def test_occupancy_fills_defaults_and_short_stays(spark):
    clean = spark.createDataFrame(
        [("f", dt.date(2020, 6, 10), None, None), ("f", dt.date(2020, 6, 10), dt.date(2020, 6, 9), 0),
         ("f", dt.date(2020, 6, 10), dt.date(2020, 6, 12), 4)],
        "facilityid string, startdate date, enddate date, numberofpeople int")
    got = sorted((r.day, r.people, r.reservations) for r in flows.facility_occupancy(clean).collect())
    assert got == [(dt.date(2020, 6, 10), 5, 3), (dt.date(2020, 6, 11), 4, 1)]


def test_kmeans_reaches_a_fixed_point(spark):
    import random
    rnd = random.Random(5)
    pts = [(f"s{i}", rnd.gauss(c * 1000.0, 300.0), rnd.gauss(0.0, 300.0)) for i in range(300) for c in [i % 4]]
    sites = spark.createDataFrame(pts, "k string, x double, y double")
    labelled = clustering.cluster_sites(sites, ["k"], "x", "y", 7, 1234).collect()
    assert sorted({r.k_clusters for r in labelled}) == list(range(7))
    groups = {}
    for r in labelled:
        groups.setdefault(r.k_clusters, []).append((r.x, r.y))
    means = {k: (sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v)) for k, v in groups.items()}
    for r in labelled:
        own = (r.x - means[r.k_clusters][0]) ** 2 + (r.y - means[r.k_clusters][1]) ** 2
        best = min((r.x - m[0]) ** 2 + (r.y - m[1]) ** 2 for m in means.values())
        assert own <= best * (1 + 1e-9) + 1e-9


def test_edge_load_person_hours_law(spark):
    master = spark.createDataFrame([("t", 3, 2.0), ("t", 1, 2.0)], "trip_id string, numberofpeople int, agg_cost double")
    edges = spark.createDataFrame([("t", 1, 10, 0.5), ("t", 2, 11, 1.5)],
                                  "trip_id string, path_seq int, edge bigint, cost double")
    got = flows.road_edge_load(master, edges).agg(F.sum("person_hours")).first()[0]
    assert got == pytest.approx(4 * 2.0)
