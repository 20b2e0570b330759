"""Least-travel-time routing for whole tables of origin-destination pairs.

The map is cut into tiles that hold about equally many roads.  Tasks search inside one
tile only and write shortcuts: least hours from each origin, and from each vertex that
tiles share, to the tile's shared vertices and destinations.  Blocks of neighbouring tiles
form regions.  Tasks carry each origin's least hours over the shortcuts of one region, and
rounds of joins carry them from region to region until nothing improves.  A path is walked
back over the shortcuts that it took, and each of these is filled in with its roads.
No task reads more than the roads of one tile or the shortcuts of one region, at any size of
the network.

The network is undirected: each road links source and target both ways at its
travel cost, of parallel roads the cheapest counts, self-loops and negative
costs are ignored.  Pairs with a missing end, equal ends or no path give no rows.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campflow.sources.tables import keep_table

ROADS_PER_TILE = 2500
TILES_PER_REGION_SIDE = 8
ORIGINS_PER_TASK = 1000

PATH_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("path_seq", T.IntegerType()),
    T.StructField("node", T.LongType()),
    T.StructField("edge", T.LongType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("agg_cost", T.DoubleType()),
])

STEPS = "array<struct<node:bigint,edge:bigint,cost:double,before:double>>"


def cut_into_tiles(roads: DataFrame, roads_per_tile: int = ROADS_PER_TILE) -> DataFrame:
    """``tile, region, id, source, target, cost`` of the roads that a path can use.

    Strips of equal counts from west to east are each cut into equal counts from south
    to north, by a road's first point.  Roads without lines are cut by their vertex numbers.
    A region is a square block of tiles.
    """
    first = (F.col("geom")[0]["x"], F.col("geom")[0]["y"]) if "geom" in roads.columns else ("source", "target")
    usable = (roads.where((F.col("source") != F.col("target")) & (F.col("travel_cost") >= 0) & ~F.isnan("travel_cost"))
              .select("id", "source", "target", F.col("travel_cost").alias("cost"),
                      *(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)).cast("double").alias(n) for c, n in zip(first, "xy"))))
    side = math.ceil(math.sqrt(usable.count() / roads_per_tile)) or 1
    shares = [i / side for i in range(1, side)]
    if not shares:
        return usable.select(F.lit(0).alias("tile"), F.lit(0).alias("region"), "id", "source", "target", "cost")

    def place(cuts, value):
        return F.size(F.filter(cuts, lambda c: c < F.col(value)))

    west = F.array(*map(F.lit, usable.agg(F.percentile_approx("x", shares)).first()[0]))
    strips = usable.withColumn("strip", place(west, "x"))
    south = strips.groupBy("strip").agg(F.percentile_approx("y", shares).alias("cuts"))  # one row per strip
    row = place(F.col("cuts"), "y")
    region = F.floor(F.col("strip") / TILES_PER_REGION_SIDE) * side + F.floor(row / TILES_PER_REGION_SIDE)
    return strips.join(F.broadcast(south), "strip").select(
        (F.col("strip") * side + row).alias("tile"), region.cast("int").alias("region"), "id", "source", "target", "cost")


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` into a fixed number of partitions.

    Tiles and pairs are few bytes but long work, so adaptive execution would merge them
    into one task.  A repartition with an explicit count is never merged, and the
    grouping that follows reuses it.  Columns get new identities, so that two tables made
    from the same one can be grouped together.
    """
    df = df.select(*[F.col(c).alias(c) for c in df.columns])
    context = df.sparkSession.sparkContext
    shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(context.defaultParallelism, shuffle), *keys)


class _Tile:
    """The roads of one tile, searched from one vertex at a time."""

    def __init__(self, roads: pa.Table):
        source, target = roads["source"].to_numpy(), roads["target"].to_numpy()
        self.vertices, ends = np.unique(np.concatenate([source, target]), return_inverse=True)
        self.roads: list[list[tuple]] = [[] for _ in self.vertices]
        half = len(source)
        for road, cost, a, b in zip(roads["id"].to_pylist(), roads["cost"].to_pylist(), ends[:half].tolist(), ends[half:].tolist(), strict=True):
            self.roads[a].append((b, cost, road))
            self.roads[b].append((a, cost, road))

    def places(self, vertices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.vertices, vertices)

    def search(self, start: int) -> tuple[list[float], list[tuple | None]]:
        """Least hours to every vertex, and the vertex, road and cost that lead there."""
        hours, before = [math.inf] * len(self.roads), [None] * len(self.roads)
        hours[start] = 0.0
        heap = [(0.0, start)]
        while heap:
            so_far, at = heapq.heappop(heap)
            if so_far > hours[at]:
                continue
            for to, cost, road in self.roads[at]:
                if so_far + cost < hours[to]:
                    hours[to] = so_far + cost
                    before[to] = (at, road, cost)
                    heapq.heappush(heap, (hours[to], to))
        return hours, before


def _shortcuts(roads: pa.Table, ports: pa.Table) -> pa.Table:
    """Least hours inside a tile from each start to all ends that it reaches."""
    rows = []
    if roads.num_rows and ports.num_rows:
        tile = _Tile(roads)
        vertices, starts, ends = (ports[c].to_numpy(zero_copy_only=False) for c in ("vertex", "is_start", "is_end"))
        targets = vertices[ends]
        places = tile.places(targets)
        for start, place in zip(vertices[starts], tile.places(vertices[starts]), strict=True):
            hours = np.array(tile.search(int(place))[0])[places]
            reached = np.isfinite(hours) & (targets != start)
            rows.append((roads["tile"][0].as_py(), roads["region"][0].as_py(), start, targets[reached], hours[reached]))
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
        (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())))], ["tile", "region", "start", "ends", "hours"])


def _cross_region(entered: pa.Table, shortcuts: pa.Table) -> pa.Table:
    """Least hours of each origin at a region's ends, given those at the vertices where it enters."""
    names = ["origin", "vertex", "hours", "pred", "tile", "region"]
    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int32(), pa.int32())
    if not entered.num_rows or not shortcuts.num_rows:
        return pa.table([pa.array([], k) for k in kinds], names)
    shortcuts = shortcuts.sort_by("start")
    starts, tiles = shortcuts["start"].to_numpy(), shortcuts["tile"].to_numpy()
    ends, costs = shortcuts["ends"].combine_chunks(), shortcuts["hours"].combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(ends.value_lengths().fill_null(0).to_numpy())])
    origins, column = np.unique(entered["origin"].to_numpy(), return_inverse=True)
    vertices = np.unique(np.concatenate([starts, ends.flatten().to_numpy(), entered["vertex"].to_numpy(), origins]))
    ends, costs = np.searchsorted(vertices, ends.flatten().to_numpy()), costs.flatten().to_numpy()

    best = np.full((len(vertices), len(origins)), np.inf)
    over = np.full(best.shape, -1, np.int32)  # the shortcut that led there
    is_new = np.zeros(best.shape, bool)
    best[np.searchsorted(vertices, origins), np.arange(len(origins))] = 0.0
    at = np.searchsorted(vertices, entered["vertex"].to_numpy()), column
    best[at], is_new[at] = entered["hours"].to_numpy(), True
    leaving, first = np.unique(starts, return_index=True)
    first = np.append(first, len(starts))
    leaving = np.searchsorted(vertices, leaving)
    while (waiting := np.flatnonzero(is_new[leaving].any(axis=1))).size:
        nearest = np.where(is_new[leaving[waiting]], best[leaving[waiting]], np.inf).min(axis=1)
        for i in waiting[np.argsort(nearest, kind="stable")]:
            moved = np.flatnonzero(is_new[leaving[i]])
            is_new[leaving[i]] = False
            for cut in range(first[i], first[i + 1]):
                here = slice(bounds[cut], bounds[cut + 1])
                cells = np.ix_(ends[here], moved)
                offer = costs[here, None] + best[leaving[i], moved]
                row, col = np.nonzero(offer < best[cells])
                better = ends[here][row], moved[col]
                best[better], over[better], is_new[better] = offer[row, col], cut, True
    i, j = np.nonzero(over >= 0)
    cut = over[i, j]
    region = np.full(len(i), shortcuts["region"][0].as_py(), np.int32)
    return pa.table([origins[j], vertices[i], best[i, j], starts[cut], tiles[cut], region], names)


def _least_hours(tiles: DataFrame, origins: DataFrame, destinations: DataFrame) -> DataFrame:
    """``origin, vertex, hours, pred, tile, region``: least hours to each shared vertex and destination.

    ``pred`` is the shared vertex (or origin) from which the last tile was crossed.
    """
    corners = tiles.select("tile", "region", F.explode(F.array("source", "target")).alias("vertex")).distinct()
    shared = keep_table(corners.groupBy("vertex").agg(F.count("*").alias("tiles"), F.collect_set("region").alias("regions")).where("tiles > 1"), "shared-vertices")
    ports = (corners.join(shared.select("vertex", F.lit(True).alias("is_shared")), "vertex", "left")
             .join(origins.select(F.col("origin").alias("vertex"), F.lit(True).alias("is_origin")), "vertex", "left")
             .join(destinations.select(F.col("destination").alias("vertex"), F.lit(True).alias("is_destination")), "vertex", "left")
             .select("tile", "vertex", F.coalesce("is_shared", "is_origin", F.lit(False)).alias("is_start"),
                     F.coalesce("is_shared", "is_destination", F.lit(False)).alias("is_end"))
             .where("is_start or is_end"))
    shortcuts = keep_table(
        spread_by(tiles, "tile").groupBy("tile").cogroup(spread_by(ports, "tile").groupBy("tile"))
        .applyInArrow(_shortcuts, "tile int, region int, start bigint, ends array<bigint>, hours array<double>"), "shortcuts")

    # Few regions are searched by several tasks each, for a part of the origins.
    tasks = -(-tiles.sparkSession.sparkContext.defaultParallelism // (tiles.select("region").distinct().count() or 1))
    parts = max(-(-origins.count() // ORIGINS_PER_TASK), tasks)
    crossings = spread_by(shortcuts.join(shared.select(F.col("vertex").alias("start")), "start", "left_semi")
                          .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), "region", "part")
    labels = keep_table(
        shortcuts.join(origins.withColumnRenamed("origin", "start"), "start", "left_semi")
        .select(F.col("start").alias("origin"), "tile", "region", F.explode(F.arrays_zip("ends", "hours")).alias("end"))
        .groupBy("origin", F.col("end.ends").alias("vertex"))
        .agg(F.min(F.struct(F.col("end.hours").alias("hours"), F.lit(1).alias("is_new"), F.col("origin").alias("pred"), "tile", "region")).alias("best"))
        .select("origin", "vertex", "best.*"), "hours")
    others = F.col("regions")  # the first hours have yet to be carried through their own region
    while True:
        # What improved at a shared vertex enters that vertex's other regions.
        entered = (labels.where("is_new = 1").join(shared, "vertex")
                   .select("origin", "vertex", "hours", F.explode(others).alias("region"),
                           F.pmod(F.xxhash64("origin"), F.lit(parts)).cast("int").alias("part")))
        offers = (spread_by(entered, "region", "part").groupBy("region", "part").cogroup(crossings.groupBy("region", "part"))
                  .applyInArrow(_cross_region, "origin bigint, vertex bigint, hours double, pred bigint, tile int, region int"))
        labels = keep_table(
            labels.withColumn("is_new", F.lit(0)).unionByName(offers.withColumn("is_new", F.lit(1)))
            .groupBy("origin", "vertex").agg(F.min(F.struct("hours", "is_new", "pred", "tile", "region")).alias("best"))
            .select("origin", "vertex", "best.*"), "hours")
        others = F.array_remove("regions", F.col("region"))
        if labels.where("is_new = 1").join(shared.where("size(regions) > 1"), "vertex", "left_semi").isEmpty():
            return labels.drop("is_new")


def _walk_back(at: pa.Table, labels: pa.Table) -> pa.Table:
    """The shortcuts that paths took last, back to where they entered a region."""
    names = ["origin", "destination", "hop", "hours", "tile", "start", "end", "next_region"]
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.int32(), pa.int64(), pa.int64(), pa.int32())
    found = [[] for _ in names]
    if at.num_rows and labels.num_rows:
        region = at["region"][0].as_py()
        origins, row = np.unique(labels["origin"].to_numpy(), return_inverse=True)
        vertices, column = np.unique(labels["vertex"].to_numpy(), return_inverse=True)
        key = row * len(vertices) + column
        order = np.argsort(key)
        key = key[order]
        hours, tile, pred, following = (labels[c].to_numpy()[order] for c in ("hours", "tile", "pred", "next_region"))
        origin, destination, vertex, hop = (at[c].to_numpy() for c in ("origin", "destination", "vertex", "hop"))
        while len(origin):
            i = np.searchsorted(key, np.searchsorted(origins, origin) * len(vertices) + np.searchsorted(vertices, vertex))
            for column, values in zip(found, (origin, destination, hop, hours[i], tile[i], pred[i], vertex, following[i]), strict=True):
                column.append(values)
            stays = following[i] == region
            origin, destination, vertex, hop = origin[stays], destination[stays], pred[i][stays], hop[stays] - 1
    return pa.table([pa.array(np.concatenate(c) if c else [], k) for c, k in zip(found, kinds, strict=True)], names)


def _fill_in(roads: pa.Table, taken: pa.Table) -> pa.Table:
    """The roads behind each shortcut of a tile that some path takes."""
    rows = []
    if roads.num_rows and taken.num_rows:
        tile = _Tile(roads)
        number = taken["tile"][0].as_py()
        starts, ends = taken["start"].to_numpy(), taken["end"].to_numpy()
        last, found = None, None
        for i in np.argsort(starts, kind="stable"):
            if starts[i] != last:
                last = starts[i]
                found = tile.search(int(tile.places(last)))
            hours, before = found
            steps, at = [], int(tile.places(ends[i]))
            total = hours[at]
            while before[at] is not None:
                at, road, cost = before[at]
                steps.append({"node": int(tile.vertices[at]), "edge": road, "cost": cost, "before": hours[at] - total})
            rows.append((number, int(last), int(ends[i]), steps[::-1]))
    step = pa.struct([("node", pa.int64()), ("edge", pa.int64()), ("cost", pa.float64()), ("before", pa.float64())])
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
        (pa.int32(), pa.int64(), pa.int64(), pa.list_(step)))], ["tile", "start", "end", "steps"])


def least_paths(roads: DataFrame, pairs: DataFrame, roads_per_tile: int = ROADS_PER_TILE) -> DataFrame:
    """``origin, destination, hours, steps`` for every distinct pair of different, connected vertices.

    A step holds the vertex it starts from, its road, the road's cost and the hours before it.
    """
    wanted = keep_table(pairs.where(F.col("origin") != F.col("destination")).select("origin", "destination").distinct(), "pairs")
    tiles = keep_table(cut_into_tiles(roads, roads_per_tile), "tiles")
    labels = _least_hours(tiles, wanted.select("origin").distinct(), wanted.select("destination").distinct())

    # Walk back over the shortcuts of each path, through one region per round.  A path's first shortcut has no region before it.
    part = F.pmod(F.xxhash64("origin"), F.lit(tiles.sparkSession.sparkContext.defaultParallelism)).cast("int").alias("part")
    before = labels.select("origin", F.col("vertex").alias("pred"), F.col("region").alias("next_region"))
    links = keep_table(labels.join(before, ["origin", "pred"], "left").where("vertex <> origin")
                       .withColumn("next_region", F.when(F.col("pred") != F.col("origin"), F.col("next_region")).otherwise(-1))
                       .withColumn("part", part), "links")
    at = (wanted.join(labels.select("origin", F.col("vertex").alias("destination"), "region"), ["origin", "destination"])
          .select("origin", "destination", F.col("destination").alias("vertex"), "region", F.lit(0).alias("hop"), part))
    hops = []
    while True:
        hop = keep_table(spread_by(at, "region", "part").groupBy("region", "part")
                         .cogroup(spread_by(links, "region", "part").groupBy("region", "part"))
                         .applyInArrow(_walk_back, "origin bigint, destination bigint, hop int, hours double, tile int, start bigint, "
                                                   "end bigint, next_region int"), "hops")
        if hops and hop.isEmpty():
            break
        hops.append(hop)
        # Where a path leaves the region, it goes on from the shortcut before.
        at = (hop.groupBy("origin", "destination").agg(F.min_by(F.struct("start", "next_region", "hop"), "hop").alias("last"))
              .where("last.next_region >= 0")
              .select("origin", "destination", F.col("last.start").alias("vertex"), F.col("last.next_region").alias("region"),
                      (F.col("last.hop") - 1).alias("hop"), part))
    taken = hops[0]
    for hop in hops[1:]:
        taken = taken.unionByName(hop)
    filled = (spread_by(tiles, "tile").groupBy("tile")
              .cogroup(spread_by(taken.select("tile", "start", "end").distinct(), "tile").groupBy("tile"))
              .applyInArrow(_fill_in, f"tile int, start bigint, end bigint, steps {STEPS}"))
    steps = F.transform("steps", lambda s: s.withField("before", s["before"] + F.col("hours")))
    return (taken.join(filled, ["tile", "start", "end"]).withColumn("steps", steps)
            .groupBy("origin", "destination")
            .agg(F.max("hours").alias("hours"), F.array_sort(F.collect_list(F.struct("hop", "steps"))).alias("hops"))
            .select("origin", "destination", "hours", F.flatten(F.transform("hops", lambda h: h["steps"])).alias("steps")))


def shortest_paths(roads: DataFrame, pairs: DataFrame, roads_per_tile: int = ROADS_PER_TILE) -> DataFrame:
    """One row per path step for every routable pair ``trip_id, origin, destination``.

    ``roads`` has ``id, source, target, travel_cost``, and ``geom`` to cut the map by.
    """
    closing = F.array(F.struct(F.col("destination").alias("node"), F.lit(-1).cast("bigint").alias("edge"),
                               F.lit(0.0).alias("cost"), F.col("hours").alias("before")))
    return (pairs.select("trip_id", "origin", "destination").join(least_paths(roads, pairs, roads_per_tile), ["origin", "destination"])
            .select("trip_id", F.posexplode(F.concat("steps", closing)).alias("at", "step"))
            .select("trip_id", (F.col("at") + 1).alias("path_seq"), "step.node", "step.edge", "step.cost",
                    F.col("step.before").alias("agg_cost")))


def travel_times(roads: DataFrame, origins: DataFrame, destinations: DataFrame,
                 roads_per_tile: int = ROADS_PER_TILE) -> DataFrame:
    """Least hours from every origin vertex to every destination vertex that it reaches."""
    o = keep_table(origins.select(F.col("origin").cast("bigint")).where("origin is not null").distinct(), "origins")
    d = keep_table(destinations.select(F.col("destination").cast("bigint")).where("destination is not null").distinct(), "destinations")
    found = (_least_hours(keep_table(cut_into_tiles(roads, roads_per_tile), "tiles"), o, d)
             .join(d, F.col("vertex") == F.col("destination")).select("origin", "destination", "hours"))
    # A vertex reaches itself, also one with only a road back to itself.
    vertices = roads.where("travel_cost >= 0 and not isnan(travel_cost)").select(F.explode(F.array("source", "target")).alias("origin")).distinct()
    itself = o.join(d, F.col("origin") == F.col("destination")).join(vertices, "origin", "left_semi")
    return found.unionByName(itself.select("origin", "destination", F.lit(0.0).alias("hours")))
