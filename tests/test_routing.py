"""Routing over map tiles against a plain search of the whole network, for several tile sizes."""

import heapq
import random

import pytest

from pyspark.sql import functions as F

from campflow.operators import routing, trips

SIDE = 9


@pytest.fixture(scope="module")
def roads():
    """A made-up street grid with gaps, loops, parallel roads, free roads and an island."""
    chance = random.Random(2)
    rows = []

    def add(a, b, cost=None):
        x, y = (a - 1) % SIDE, (a - 1) // SIDE
        rows.append((len(rows) + 1, a, b, chance.choice([0.0, *(chance.uniform(0.1, 2) for _ in range(9))]) if cost is None else cost,
                     [(float(x), float(y))]))

    for v in range(1, SIDE * SIDE + 1):
        if v % SIDE and chance.random() < 0.85:
            add(v, v + 1)
        if v + SIDE <= SIDE * SIDE and chance.random() < 0.85:
            add(v + SIDE, v)
    for v in (5, 20, 33):
        add(v, v)
        add(v, v + 1)
    add(90, 91)
    add(95, 95)
    add(1, SIDE * SIDE, -1.0)
    add(1, SIDE * SIDE, float("nan"))
    return rows


def least_hours(roads, start):
    hours, heap = {start: 0.0}, [(0.0, start)]
    while heap:
        so_far, at = heapq.heappop(heap)
        for _, a, b, cost, _ in roads:
            if cost >= 0 and at in (a, b):
                to = b if at == a else a
                if so_far + cost < hours.get(to, float("inf")):
                    hours[to] = so_far + cost
                    heapq.heappush(heap, (hours[to], to))
    return hours


@pytest.mark.parametrize("roads_per_tile", [12, 1000])
def test_paths_and_times_equal_a_search_of_the_whole_network(spark, roads, roads_per_tile):
    net = spark.createDataFrame(roads, "id long, source long, target long, travel_cost double, geom array<struct<x:double,y:double>>")
    chance = random.Random(roads_per_tile)
    vertices = [*range(1, SIDE * SIDE + 1), 90, 91, 95, 1000]
    pairs = [(f"t{i}", chance.choice(vertices), chance.choice(vertices)) for i in range(120)]
    pairs += [("same", 7, 7), ("none", None, 5), ("nor", 5, None), ("again", *pairs[0][1:]), ("island", 90, 91)]
    table = spark.createDataFrame(pairs, "trip_id string, origin long, destination long")
    by_id = {r[0]: r for r in roads}
    steps = {}
    for s in routing.shortest_paths(net, table, roads_per_tile).collect():
        steps.setdefault(s.trip_id, []).append(s)
    plain = {o: least_hours(roads, o) for _, o, _ in pairs if o}
    assert set(steps) == {t for t, o, d in pairs if o and d and o != d and d in plain[o]}
    for trip, origin, destination in pairs:
        path = sorted(steps.get(trip, []), key=lambda s: s.path_seq)
        if path:
            assert [s.path_seq for s in path] == list(range(1, len(path) + 1))
            assert (path[0].node, path[-1].node, path[-1].edge, path[-1].cost) == (origin, destination, -1, 0)
            assert path[-1].agg_cost == pytest.approx(plain[origin][destination])
            so_far = 0.0
            for a, b in zip(path, path[1:]):
                assert {a.node, b.node} == set(by_id[a.edge][1:3]) and a.cost == by_id[a.edge][3]
                assert a.agg_cost == pytest.approx(so_far, abs=1e-9)
                so_far += a.cost
    times = routing.travel_times(net, table.select("origin"), table.select("destination"), roads_per_tile).collect()
    known = {v for _, a, b, cost, _ in roads if cost >= 0 for v in (a, b)}
    wanted = {(o, d): h for o in plain if o in known for d, h in plain[o].items() if d in {p[2] for p in pairs}}
    assert len(times) == len(wanted)
    assert {(r.origin, r.destination): r.hours for r in times} == pytest.approx(wanted)


def test_tiles_hold_about_equally_many_roads(spark):
    chance = random.Random(1)
    made_up = [(i, i, i + 1, 1.0, [(chance.random() ** 4, chance.random())]) for i in range(2000)]
    net = spark.createDataFrame(made_up, "id long, source long, target long, travel_cost double, geom array<struct<x:double,y:double>>")
    sizes = [r["count"] for r in routing.cut_into_tiles(net, 100).groupBy("tile").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 110


def test_no_roads_and_no_pairs(spark, roads):
    net = spark.createDataFrame(roads, "id long, source long, target long, travel_cost double, geom array<struct<x:double,y:double>>")
    pairs = spark.createDataFrame([("a", 1, 2)], "trip_id string, origin long, destination long")
    assert routing.shortest_paths(net.where("id < 0"), pairs).count() == 0
    assert routing.shortest_paths(net, pairs.where("origin > 5")).count() == 0


def test_every_trip_takes_the_quickest_of_its_points(spark, roads):
    net = spark.createDataFrame(roads, "id long, source long, target long, travel_cost double, geom array<struct<x:double,y:double>>")
    # Made up for the test: each site lies on a road of its own, one facility at two of them, one ZIP out of reach.
    start = {"a": 1, "b": 40, "c": 75}
    end = {"f": [60], "g": [10, 100], "h": [1]}
    by_id = {r[0]: r for r in roads}
    place = {i: (10_000.0 * i, 0.0) for i in by_id}
    net = net.withColumn("geom", F.array(F.struct((F.col("id") * 10_000.0).alias("x"), F.lit(0.0).alias("y")),
                                         F.struct((F.col("id") * 10_000.0).alias("x"), F.lit(9.0).alias("y"))))
    clean = [(z, f, *place[r], *place[t]) for z, r in start.items() for f, roads_ in end.items() for t in roads_]
    clean += [("far", "f", 9e9, 0.0, *place[60]), clean[0]]
    found = trips.route_every_trip(spark.createDataFrame(
        clean, "customerzip string, facilityid string, zip_x double, zip_y double, facil_x double, facil_y double"), net, 100_000.0, 30).collect()
    wanted = {}
    for z, r in start.items():
        hours = least_hours(roads, by_id[r][1])
        for f, at in end.items():
            costs = [hours[by_id[t][2]] for t in at if by_id[t][2] != by_id[r][1] and by_id[t][2] in hours]
            if costs:
                wanted[z, f] = min(costs)
    assert len(found) == len(wanted)
    assert {(r.customerzip, r.facilityid): r.agg_cost for r in found} == pytest.approx(wanted)
    for r in found:
        assert sum(by_id[e][3] for e in r.edges) == pytest.approx(r.agg_cost, abs=1e-9)
        at = by_id[start[r.customerzip]][1]
        for e in r.edges:
            assert at in by_id[e][1:3]
            at = sum(by_id[e][1:3]) - at
        assert at in {by_id[t][2] for t in end[r.facilityid]}


@pytest.mark.parametrize("side, rounds", [(2, 9), (8, 2)])
def test_rounds_follow_the_regions_and_not_the_tiles(spark, monkeypatch, side, rounds):
    """A row of 16 roads in four by four tiles; with regions of two by two, the way changes region seven times."""
    written = []
    keep = routing.keep_table
    monkeypatch.setattr(routing, "keep_table", lambda df, label: written.append(label) or keep(df, label))
    monkeypatch.setattr(routing, "TILES_PER_REGION_SIDE", side)
    net = spark.createDataFrame([(i, i, i + 1, 1.0, [(float(i), float(i % 4))]) for i in range(16)],
                                "id long, source long, target long, travel_cost double, geom array<struct<x:double,y:double>>")
    pairs = spark.createDataFrame([("there", 0, 16), ("back", 13, 3)], "trip_id string, origin long, destination long")
    steps = routing.shortest_paths(net, pairs, 1).orderBy("trip_id", "path_seq").collect()
    assert [s.node for s in steps if s.trip_id == "there"] == list(range(17))
    assert [s.node for s in steps if s.trip_id == "back"] == list(range(13, 2, -1))
    assert [s.agg_cost for s in steps if s.trip_id == "there"] == list(range(17))
    assert written.count("hours") <= rounds
