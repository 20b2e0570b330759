"""Laws the composed pipeline must obey on the real tables (no fixed answer exists
for labels and tied paths, so the tests check the rules instead)."""

import os

import pytest
from pyspark.sql import functions as F

from campflow.plans import queries as q


@pytest.fixture(scope="module")
def data_dir(data_root):
    q.reset_shared_runs()
    return os.path.join(data_root, "sf0.001")


def _fixed_point(labelled, x, y):
    rows = labelled.collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.k_clusters, []).append((r[x], r[y]))
    means = {k: (sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v)) for k, v in groups.items()}
    for r in rows:
        mx, my = means[r.k_clusters]
        own = (r[x] - mx) ** 2 + (r[y] - my) ** 2
        best = min((r[x] - a) ** 2 + (r[y] - b) ** 2 for a, b in means.values())
        assert own <= best * (1 + 1e-9) + 1e-6
    return groups


def test_zip_clusters_are_a_fixed_point(spark, data_dir):
    labels = q.cluster_zip_sites(spark, data_dir)
    sites = q.distinct_zip_sites(spark, data_dir).count()
    groups = _fixed_point(labels, "zip_x", "zip_y")
    k = min(300, labels.select("zip_x", "zip_y").distinct().count())
    assert sorted(groups) == list(range(k))
    assert labels.count() == sites


def test_facility_clusters_are_a_fixed_point(spark, data_dir):
    labels = q.cluster_facility_sites(spark, data_dir)
    groups = _fixed_point(labels, "facil_x", "facil_y")
    k = min(110, labels.select("facil_x", "facil_y").distinct().count())
    assert sorted(groups) == list(range(k))


def test_drop_reasons_reconcile(spark, data_dir):
    reasons = {r.reason: r.reservations for r in q.cleaning_drop_reasons(spark, data_dir).collect()}
    raw = q.type_reservations(spark, data_dir).count()
    assert sum(reasons.values()) == raw
    assert reasons.get("kept", 0) == q.clean_reservations(spark, data_dir).count()


def test_clean_row_numbers_are_dense(spark, data_dir):
    clean = q.clean_reservations(spark, data_dir)
    stats = clean.agg(F.min("row_number"), F.max("row_number"), F.count_distinct("row_number"),
                      F.count(F.lit(1))).first()
    assert tuple(stats) == (1, stats[3], stats[3], stats[3])


def test_paths_are_contiguous_and_costs_add_up(spark, data_dir):
    net = {r.id: (r.source, r.target, r.travel_cost)
           for r in q.build_road_network(spark, data_dir).select("id", "source", "target", "travel_cost").collect()}
    steps = {}
    for s in q.shortest_paths(spark, data_dir).collect():
        steps.setdefault(s.trip_id, []).append(s)
    assert steps
    for trip, rows in steps.items():
        rows.sort(key=lambda s: s.path_seq)
        agg = 0.0
        for a, b in zip(rows, rows[1:]):
            src, dst, cost = net[a.edge]
            assert {a.node, b.node} == {src, dst}
            assert a.cost == pytest.approx(cost)
            assert a.agg_cost == pytest.approx(agg)
            agg += cost
        assert rows[-1].edge == -1 and rows[-1].agg_cost == pytest.approx(agg)


def test_route_costs_match_the_time_matrix(spark, data_dir):
    snapped = q.snap_to_network(spark, data_dir)
    routed = q.route_cluster_trips(spark, data_dir).select("trip_id", "agg_cost")
    times = q.cluster_travel_times(spark, data_dir)
    joined = (snapped.join(routed, "trip_id")
              .join(times, ["origin", "destination"], "left").collect())
    assert joined
    for r in joined:
        assert r.hours == pytest.approx(r.agg_cost, rel=1e-9)
    # Every connected, distinct pair is routed: nothing is skipped.
    reachable = (snapped.join(times, ["origin", "destination"])
                 .where(F.col("origin") != F.col("destination")).select("trip_id"))
    assert reachable.join(routed, "trip_id", "left_anti").count() == 0


def test_route_geometry_costs_sum_to_agg_cost(spark, data_dir):
    edges = q.path_edges(spark, data_dir)
    per_trip = edges.groupBy("trip_id").agg(F.sum("cost").alias("c"))
    routed = q.route_cluster_trips(spark, data_dir)
    for r in per_trip.join(routed, "trip_id").collect():
        assert r.c == pytest.approx(r.agg_cost)
        assert len(r.geom) > 0


def test_day_pieces_add_up_to_the_simplified_line(spark, data_dir):
    lines = q.simplify_routes(spark, data_dir)
    pieces = q.split_by_day(spark, data_dir)

    def length(pts):
        return sum(((b.x - a.x) ** 2 + (b.y - a.y) ** 2) ** 0.5 for a, b in zip(pts, pts[1:]))
    total = {r.trip_id: length(r.geom_simple) for r in lines.collect()}
    sums = {}
    for p in pieces.collect():
        sums[p.trip_id] = sums.get(p.trip_id, 0.0) + length(p.geom)
    for trip, want in total.items():
        assert sums[trip] == pytest.approx(want, rel=1e-9, abs=1e-6)


def test_resume_is_idempotent(spark, data_dir):
    first = q.resume_route_batches(spark, data_dir)
    n = first.count()
    assert first.select("trip_id").distinct().count() == n
    again = q.resume_route_batches(spark, data_dir)
    assert again.count() == n


def test_daily_flow_frames_match_their_parts(spark, data_dir):
    frames = q.daily_flow_frames(spark, data_dir)
    kinds = {r.kind: r.people for r in frames.groupBy("kind").agg(F.sum("people").alias("people")).collect()}
    occ = q.facility_occupancy(spark, data_dir).agg(F.sum("people")).first()[0]
    assert kinds["facility"] == occ
    assert frames.groupBy("day", "kind", "place", "segment").count().where("count > 1").count() == 0


def test_unrouted_by_facility_reconciles(spark, data_dir):
    rep = q.unrouted_reservations_by_facility(spark, data_dir)
    totals = rep.agg(F.sum("reservations"), F.sum("routed"), F.sum("unrouted")).first()
    clean = q.clean_reservations(spark, data_dir)
    assert totals[0] == clean.count()
    assert totals[0] == totals[1] + totals[2]
    # Every clean row kept by the master table has a routed trip, and no other.
    assert totals[1] == q.build_trip_master(spark, data_dir).select("row_number").distinct().count()


def test_vertices_match_the_sequential_rule(spark, data_dir):
    net = q.build_road_network(spark, data_dir).select("id", "geom", "source", "target").collect()
    ends = []
    for r in sorted(net, key=lambda r: r.id):
        ends.append((r.id, 0, r.geom[0].x, r.geom[0].y))
        ends.append((r.id, 1, r.geom[-1].x, r.geom[-1].y))
    vertices, want = [], {}
    for rid, end, x, y in ends:
        best = None
        for vid, (vx, vy) in enumerate(vertices, start=1):
            d = ((x - vx) ** 2 + (y - vy) ** 2) ** 0.5
            if d <= 150.0 and (best is None or d < best[0]):
                best = (d, vid)
        if best is None:
            vertices.append((x, y))
            want[(rid, end)] = len(vertices)
        else:
            want[(rid, end)] = best[1]
    got = {}
    for r in net:
        got[(r.id, 0)] = r.source
        got[(r.id, 1)] = r.target
    assert got == want
    listed = {r.vertex_id: (r.x, r.y) for r in q.road_vertices(spark, data_dir).collect()}
    assert listed == {i: p for i, p in enumerate(vertices, start=1)}


def test_snapping_matches_a_full_scan(spark, data_dir):
    roads = q.build_road_network(spark, data_dir).select("id", "geom", "source", "target").collect()

    def seg_dist(px, py, a, b):
        dx, dy = b.x - a.x, b.y - a.y
        l2 = dx * dx + dy * dy
        t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - a.x) * dx + (py - a.y) * dy) / l2))
        return ((px - a.x - t * dx) ** 2 + (py - a.y - t * dy) ** 2) ** 0.5

    def nearest(px, py):
        best = None
        for r in roads:
            g = r.geom
            d = min(seg_dist(px, py, a, b) for a, b in zip(g, g[1:])) if len(g) > 1 else \
                ((px - g[0].x) ** 2 + (py - g[0].y) ** 2) ** 0.5
            if d <= 100000.0 and (best is None or (d, r.id) < best[0]):
                best = ((d, r.id), r)
        return None if best is None else best[1]
    pairs = {r.trip_id: r for r in q.unique_cluster_pairs(spark, data_dir).collect()}
    for s in q.snap_to_network(spark, data_dir).collect():
        p = pairs[s.trip_id]
        o = nearest(p.zip_cent_x, p.zip_cent_y) if p.zip_cent_x is not None else None
        d = nearest(p.facil_cent_x, p.facil_cent_y) if p.facil_cent_x is not None else None
        assert s.origin == (o.source if o else None)
        assert s.destination == (d.target if d else None)


def test_batch_numbers_follow_trip_id_text_order(spark, data_dir):
    ids = sorted(r.trip_id for r in q.snap_to_network(spark, data_dir).select("trip_id").collect())
    routed = {r.trip_id for r in q.route_cluster_trips(spark, data_dir).select("trip_id").collect()}
    got = {r.trip_id: r.row_number for r in q.route_trip_batch(spark, data_dir).collect()}
    want = {t: n for n, t in enumerate(ids, start=1) if 20 <= n < 40 and t in routed}
    assert got.keys() == want.keys()
    assert all(got[t] == want[t] for t in want)


def test_every_snapped_pair_is_routed_or_explained(spark, data_dir):
    snapped = {r.trip_id: r for r in q.snap_to_network(spark, data_dir).collect()}
    routed = {r.trip_id for r in q.route_cluster_trips(spark, data_dir).select("trip_id").collect()}
    unrouted = {r.trip_id: r.reason for r in q.unrouted_trips(spark, data_dir).collect()}
    assert routed.isdisjoint(unrouted) and routed | set(unrouted) == set(snapped)
    for trip, reason in unrouted.items():
        s = snapped[trip]
        first = ("no_origin" if s.origin is None else "no_destination" if s.destination is None
                 else "same_vertex" if s.origin == s.destination else "unreachable")
        assert reason == first


def test_segment_wkt_format(spark, data_dir):
    import re
    number = r"-?[0-9]+\.[0-9]{3}"
    pattern = re.compile(rf"^LINESTRING\({number} {number}(,{number} {number})*\)$")
    rows = q.route_segments_wkt(spark, data_dir).collect()
    assert rows
    for r in rows:
        assert len(r.travel_segments) == r.num_days_driving
        assert all(pattern.match(w) for w in r.travel_segments)


def test_travel_times_are_symmetric(spark, data_dir):
    times = {(r.origin, r.destination): r.hours for r in q.cluster_travel_times(spark, data_dir).collect()}
    assert times
    both = [(a, b) for (a, b) in times if (b, a) in times]
    for a, b in both:
        assert times[(a, b)] == pytest.approx(times[(b, a)], rel=1e-9)
    assert all(h == 0.0 for (a, b), h in times.items() if a == b)
